"""The whole pipeline over invented documents with repeated rows, missing ids and copies."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, words: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghijklmnopqrstuvwxyz", k=made.randint(2, 9))) for _ in range(words))


def test_one_of_each_repeated_row_comes_through(spark, tmp_out):
    texts = {i: _prose(i, 120) for i in range(12)}
    near = texts[3].rsplit(" ", 3)[0] + " with another end"
    rows = [*texts.items(), (4, texts[4]), (4, texts[4]), (None, texts[12 - 1] + " x"), (None, _prose(50, 90)), (None, _prose(50, 90)),
            (30, texts[5]), (31, near), (32, None), (33, ""), (33, "")]
    documents = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA)
    documents.write.parquet(os.path.join(tmp_out, "documents.parquet"))
    labels = [(i, 1, 0) for i in range(12)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(tmp_out, "labels.parquet"))
    packed = corpus_pipeline.run(spark, tmp_out).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(p.ids[:-1] for p in packed) == sorted(map(ids, ["", "", *texts.values(), _prose(50, 90)]))


def test_stages_return_the_columns_of_documents(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents.limit(0), sf_dir).columns == documents.columns
