"""Shards: balance, gapless slots, equal texts together, and odd rows."""

import zlib
from collections import defaultdict

from assayflow.llm.sharding import balanced_shards, shard_documents


def test_shards_are_even_and_slots_gapless(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    rows = shard_documents(spark, sf_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "bytes")
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[texts[r.doc_id]].add(r.shard)
    assert set(sizes) == set(range(8)) and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_splits_a_group_beyond_a_whole_shard_and_keeps_odd_rows(spark):
    rows = [(i, "the same text") for i in range(400)] + [(i, f"text {i}") for i in range(400, 700)]
    rows += [(None, None), (None, ""), (5, "the same text"), (5, "the same text")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, shard int")
    got = balanced_shards(table, 4).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r["size"]
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert balanced_shards(table.limit(0)).count() == 0


def test_a_group_that_fits_into_a_shard_stays_whole(spark):
    rows = [(i, f"text {i} of many") for i in range(880)] + [(i, "text 000 of many") for i in range(1000, 1120)]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r.shard for r in got if r.doc_id >= 1000}) == 1
    counts = defaultdict(int)
    for r in got:
        counts[r.shard] += 1
    assert max(counts.values()) - min(counts.values()) < 25
