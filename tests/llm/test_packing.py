"""Packing: exact pieces, gapless sequences within every capacity, and few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from assayflow.llm.packing import WordTokenizer, pack_documents, packed_sequences, plan_sequences, token_pieces
from corpus_pipeline import packed

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")


def test_pieces_and_sequences(spark, sf_dir):
    library = Tokenizer.from_file(PATH)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    wanted = {}
    for d in docs:
        ids = [*library.encode(d.text or "", add_special_tokens=False).ids, 0]
        for k, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at : at + 2048], "<u4")
            wanted[d.doc_id, k] = (at, len(part), zlib.crc32(part.tobytes()))
    sequences = defaultdict(list)
    rows = packed_sequences(spark, sf_dir).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == wanted and len(rows) == len(wanted)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 2048 + 1


def test_every_capacity_holds():
    rng = random.Random(1)
    counts = {rng.randint(1, 100): rng.randint(1, 50) for _ in range(60)}
    filled = defaultdict(list)
    for length, first, last, sequence, offset in plan_sequences(counts, 100, 5, 6000 + 4000):
        for k in range(last - first + 1):
            filled[sequence + k].append((offset, length))
    assert sum(map(len, filled.values())) == sum(counts.values())
    for pieces in filled.values():
        assert len(pieces) <= 5 and sum(n * n for _, n in pieces) <= 10_000 and sum(n for _, n in pieces) <= 100


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "a b", 0), (3, "same", 0), (3, "same", 0), (4, "long " * 30_000, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int")
    got = pack_documents(table, PATH).collect()
    assert sorted(r.length for r in got if r.doc_id != 4) == [1, 1, 2, 2, 3]
    assert sum(r.length for r in got if r.doc_id == 4) == 30_001
    assert len({(r.sequence_id, r.offset) for r in got}) == len(got)
    assert token_pieces(table, PATH, with_ids=True).where("doc_id = 2").first().ids == [0]
    assert pack_documents(table.limit(0), PATH).count() == 0


def test_packed_corpus_holds_every_token(spark, small_dir):
    library = Tokenizer.from_file(PATH)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    sequences, texts = defaultdict(dict), defaultdict(dict)
    for r in packed(spark, docs, small_dir).collect():
        assert len(r.ids) == r.length
        sequences[r.sequence_id][r.offset] = r.ids
        texts[r.doc_id][r.start] = r.ids
    joined = lambda parts: [i for at in sorted(parts) for i in parts[at]]
    for d in docs.collect():
        assert joined(texts[d.doc_id]) == [*library.encode(d.text or "", add_special_tokens=False).ids, 0]
    assert all(len(joined(parts)) <= 2048 for parts in sequences.values())


def test_words_put_together_from_runs_match_the_library():
    with open(PATH) as file:
        coder = WordTokenizer(file.read())
    assert coder.model is not None
    rng = random.Random(9)
    signs = [chr(c) for c in range(128)] + ["'s", "'LL", "</w>", "<|endoftext|>", "é", "Σ", "\xa0", "漢", " ", "\n", "word", "Word"]
    texts = ["", "<|endoftext|>x<|endoftext", *("".join(rng.choices(signs, k=60)) for _ in range(2000))]
    library = Tokenizer.from_file(PATH)
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_every_script_matches_the_library():
    with open(PATH) as file:
        coder = WordTokenizer(file.read())
    texts = [f"B{chr(c)}1{chr(c)}! {chr(c)}́x" for c in range(1, 0x30000, 5) if not 0xD800 <= c < 0xE000]
    library = Tokenizer.from_file(PATH).encode_batch_fast(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in coder.encode(texts)] == [coded.ids for coded in library]


def test_accented_words_are_put_together_from_runs_too(monkeypatch):
    with open(PATH) as file:
        coder = WordTokenizer(file.read())
    given, encode_runs = [], coder._encode_runs
    monkeypatch.setattr(coder, "_encode", lambda text: pytest.fail(f"{text!r} was normalized and cut by the library"))
    monkeypatch.setattr(coder, "_encode_runs", lambda runs: given.extend(runs) or encode_runs(runs))
    coder.encode(["Été, été! ÉTÉ\nÜber", "über: été?"])
    coder.encode(["Été über"])
    assert sorted(given) == sorted([",", "!", ":", "?", "été", "über"])
