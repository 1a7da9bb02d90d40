"""Encoding and decoding against the tokenizers library, streaming with bounded memory, odd rows."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from assayflow.llm.bpe import Transducer, coded_documents, decode_ids, round_trip_codes, word_coder

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR holds no tokenizer")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def expected(library, text):
    ids = library.encode(text or "", add_special_tokens=False).ids
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))


def test_matches_the_library_on_the_table(spark, sf_dir, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    for r in coded_documents(spark, sf_dir).collect():
        assert tuple(r)[1:] == expected(library, texts[r.doc_id]), r.doc_id


def test_matches_the_library_on_odd_rows(spark, library):
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "It's we'LL 123 ½ x²", "é É ÀΣΑΣ İ ǅ ß", "a b c\x0bd\x85e\x1cf", "<|endoftext|>x<|startoftext|> <|end",
             "漢字かな 👍🏽👩‍👩", "a" * 5000, "".join(rng.choice("abcdeéß漢'1!") for _ in range(20_000)), "\x00\x7f� ...!!!???", "don''t 'sss",
             "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(30_000)) + " tail", "word " * 250_000 + "end"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "x", 0)] * 2, "doc_id long, text string, n_tokens int")
    got = {r.doc_id: tuple(r)[1:] for r in round_trip_codes(table, PATH).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected(library, text), (i, (text or "")[:40])
    assert got[None] == expected(library, "x")
    assert round_trip_codes(table.limit(0), PATH).count() == 0


def test_decodes_ids_as_the_library_does(spark, library):
    texts = ["It's 漢字 👍🏽 <|endoftext|> né", "", "word " * 5000]
    ids = [library.encode(t, add_special_tokens=False).ids for t in texts]
    rows = [*enumerate(ids), (None, None), (7, [None, ids[0][0]]), (8, ids[0][:4]), (8, ids[0][:4])]
    got = decode_ids(spark.createDataFrame(rows, "doc_id long, ids array<int>"), PATH).collect()
    wanted = [(i, library.decode([k for k in x or [] if k is not None], skip_special_tokens=False)) for i, x in rows]
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_emits_before_the_word_ends():
    with open(PATH) as file:
        transducer: Transducer = word_coder(file.read()).transducer
    read = 0

    def letters():
        nonlocal read
        rng = random.Random(5)
        for read in range(1, 20_001):
            yield rng.choice("etaoinshrdlu")

    emitted = 0
    for token in transducer.encode(letters()):
        assert read - emitted <= 5 * transducer.lookahead + 2
        emitted += len(token.removesuffix("</w>"))
    assert emitted == 20_000
