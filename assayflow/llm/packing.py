"""Packing documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths).  Pieces of one length are interchangeable, so the plan is made for counts of
lengths, longest first: they go to the open sequences where the residual capacities, after
placing, have the smallest weighted norm.  The plan's size depends on the sequence length
only, never on the number of documents.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from assayflow.llm.bpe import SYMBOLS, WORD_END, WORDS, lower_case
from assayflow.llm.common import number_within, read_table, settled
from assayflow.llm.textarrays import TextBlock, text_blocks

SEQUENCE_TOKENS = 2048
END_ID = 0
CACHED_WORDS = 400_000
PROBE = "It's WE'LL x2y34 <b>end</b>... a_b É e\u0301 ΣΑΣ"  # text that other ways of cutting and casing words would change
# Latin, Greek, Cyrillic, punctuation, kana, common ideographs and Hangul: all Unicode versions treat these characters alike.
PLAIN = r"\x00-\u052f\u1e00-\u2064\u3041-\u3096\u30a0-\u30ff\u4e00-\u9fcc\uac00-\ud7a3"
RUNS = regex.compile(f"{WORDS.pattern}| ")  # runs, and the blanks between words
NO_ID = 0xFFFFFFFF


class WordTokenizer:
    """Ids of whole texts from those of their different words, for tokenizers that never join words across blanks.

    For a tokenizer that lower-cases and ends its words by WORD_END, words are first cut into runs
    of letters, digits and signs, most of which are known from other words.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added = self.tokenizer.get_added_tokens_decoder()
        special = [(t.content, i) for i, t in added.items() if t.special and not (t.lstrip or t.rstrip or t.single_word)]
        self.parting = special[-1] if special else None
        self.added = [t.content for t in added.values()]
        self.foreign = regex.compile(f"[^{PLAIN}]")
        self.ids: dict[str, bytes] = {}  # of runs, and of words that aren't cut
        self.model = None
        if json.loads(definition)["model"].get("end_of_word_suffix") == WORD_END:
            # The same ids without normalizing and cutting, for runs that are cut and lower-cased already.
            self.model = Tokenizer.from_str(definition)
            self.model.normalizer = normalizers.Sequence([])
            self.model.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            vocabulary = self.model.get_vocab()
            self.ends_run = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_run[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
            if self._encode(PROBE) != self._encode_runs(WORDS.findall(lower_case(PROBE))).tolist():
                self.model = None

    def _encode(self, text: str) -> list[int]:
        """Ids of one text, by the call that leaves out the tokens' places in it."""
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_runs(self, runs: list[str]) -> np.ndarray:
        """Ids of all runs, one after the other."""
        symbols = [r if r.isascii() and r.isprintable() else r.encode().decode("latin-1").translate(SYMBOLS) for r in runs]
        return np.array(self.model.encode_batch_fast([" ".join(symbols)], add_special_tokens=False)[0].ids, "<u4")

    def _keep(self, parts: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Keep the ids of new runs or words, given where each one's end."""
        raw, bounds = ids.tobytes(), (4 * ends).tolist()
        self.ids.update(zip(parts, [raw[a:b] for a, b in zip([0, *bounds], bounds, strict=False)], strict=True))

    def _learn_words(self, new: list[str]) -> None:
        """Ids of new words that aren't cut into runs."""
        # One call for nearly all: a special token after each, which none of them holds, parts them again.
        plain = [w for w in new if self.parting is not None and self.parting[0] not in w]
        if plain:
            text, mark = self.parting
            ids = np.array(self._encode(text.join([*plain, ""])), "<u4")
            ends = np.flatnonzero(ids == mark)
            self._keep(plain, ids[ids != mark], ends - np.arange(len(ends)))
        for word in set(new).difference(plain):
            self.ids[word] = np.array(self._encode(word), "<u4").tobytes()

    def _encode_words(self, text: str) -> np.ndarray:
        """Ids of different words that a blank each ends, with NO_ID after those of each word."""
        uncut: list[str] = []
        unlike = lambda t: self.model is None or any(a in t for a in self.added) or self.foreign.search(t) is not None
        if unlike(text):
            parts = []
            for word in text[:-1].split(" "):
                if unlike(word):
                    uncut.append(word)
                    parts.append(word)
                else:
                    parts += RUNS.findall(lower_case(word))
                parts.append(" ")
        else:
            parts = RUNS.findall(lower_case(text))
        if len(self.ids) > CACHED_WORDS:
            # Those that these texts hold, too, are the likeliest to come again.
            self.ids = {p: self.ids[p] for p in set(parts) if p in self.ids}
        self.ids[" "] = np.array([NO_ID], "<u4").tobytes()
        if new := [w for w in uncut if w not in self.ids]:
            self._learn_words(new)
        if new := list(set(parts).difference(self.ids)):
            ids = self._encode_runs(new)
            self._keep(new, ids, np.flatnonzero(self.ends_run[ids]) + 1)
        return np.frombuffer(b"".join(map(self.ids.__getitem__, parts)), "<u4")

    def encode_block(self, block: TextBlock) -> list[np.ndarray]:
        """Ids of each text of a block."""
        data = np.insert(block.data, block.offsets[1:], 32)  # a blank ends every text, and so every word
        data[(data == 9) | (data == 10)] = 32
        ends = np.flatnonzero(data == 32) + 1
        words = pa.StringArray.from_buffers(len(ends), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        (different,) = text_blocks(words.dictionary, len(data))
        ids = self._encode_words(different.data.tobytes().decode())
        stops = np.flatnonzero(ids == NO_ID)
        starts = np.append(0, stops[:-1] + 1)
        word = words.indices.to_numpy()
        length = (stops - starts)[word]
        after = np.cumsum(length)  # ids up to each word's end
        whole = ids[np.arange(after[-1]) + np.repeat(starts[word] - after + length, length)]
        last = np.searchsorted(ends, block.offsets[1:] + np.arange(1, len(block) + 1))
        return np.split(whole, after[last[:-1]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [ids for block in text_blocks(pa.array(texts, pa.string())) for ids in self.encode_block(block)]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's own WordTokenizer, kept between tasks."""
    return WordTokenizer(definition)


def plan_sequences(counts: dict[int, int], tokens: int, documents: int, cost: int,
                   weights: tuple[float, float, float] = (1.0, 0.1, 0.1)) -> list[tuple[int, int, int, int, int]]:
    """Places (length, first, last, sequence, offset): the length's pieces number first to last go
    to as many sequences from ``sequence`` on, at ``offset``.

    >>> plan_sequences({6: 1, 3: 3}, 10, 8, 100)
    [(6, 0, 0, 0, 0), (3, 0, 0, 0, 6), (3, 1, 1, 1, 0), (3, 2, 2, 1, 3)]
    """
    capacity = np.array([tokens, documents, cost], float)
    residual = np.zeros((64, 3))  # of stretches of equally filled sequences
    stretches: list[list[int]] = []  # first sequence, number of sequences
    places, sequences = [], 0

    def add(first: int, number: int, left: np.ndarray) -> int:
        nonlocal residual
        if len(stretches) == len(residual):
            residual = np.concatenate([residual, np.zeros_like(residual)])
        residual[len(stretches)] = left
        stretches.append([first, number])
        return len(stretches) - 1

    for length in sorted(counts, reverse=True):
        need, placed = np.array([length, 1, length * length], float), 0
        if (need > capacity).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacities of a sequence")
        while placed < counts[length]:
            left = residual[: len(stretches)] - need
            fits = np.flatnonzero((left >= 0).all(axis=1))
            if len(fits):
                best = int(fits[np.argmin((((left[fits] / capacity) ** 2) * weights).sum(axis=1))])
            else:
                each = int((capacity // need).min())
                number = -(-(counts[length] - placed) // each)
                best = add(sequences, number, capacity)
                sequences += number
            first, number = stretches[best]
            taken = min(number, counts[length] - placed)
            if taken < number:
                add(first + taken, number - taken, residual[best].copy())
                stretches[best][1] = taken
            places.append((length, placed, placed + taken - 1, first, int(tokens - residual[best][0])))
            residual[best] -= need
            placed += taken
    return places


def token_pieces(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each by END_ID, and cut only what is longer than ``size``.

    ``tokenizer`` is the path of a tokenizer file.  Returns per piece: doc_id, piece, start,
    length and ids_crc32 (of the little-endian 32-bit ids), and ids where asked for.
    """
    with open(tokenizer) as file:
        definition = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition)
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                rows = []
                for doc_id, ids in zip(batch.column(0).slice(block.first_row, len(block)).to_pylist(), encoder.encode_block(block), strict=True):
                    ids = np.append(ids, np.uint32(END_ID))
                    for k, start in enumerate(range(0, len(ids), size)):
                        piece = ids[start : start + size]
                        rows.append((doc_id, k, start, len(piece), zlib.crc32(piece.tobytes()), piece.astype(np.int32) if with_ids else None))
                columns = list(zip(*rows, strict=True))[: len(types)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))

    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    if with_ids:
        types["ids"], schema = pa.list_(pa.int32()), schema + ", ids array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None, cost: int | None = None) -> DataFrame:
    """Add sequence_id and offset to settled pieces, under all three capacities.

    Without a limit of their own, documents and attention cost are bounded by the tokens alone.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = plan_sequences(counts, tokens, documents or tokens, cost or tokens * tokens)
    placed = pieces.sparkSession.createDataFrame(places, "of_length long, first long, last long, sequence long, offset long")
    numbered = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number")
    here = (F.col("length") == F.col("of_length")) & F.col("number").between(F.col("first"), F.col("last"))
    return (
        numbered.join(F.broadcast(placed), here)
        .withColumn("sequence_id", F.col("sequence") + F.col("number") - F.col("first"))
        .drop("of_length", "first", "last", "sequence", "number")
    )


def pack_documents(documents: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most SEQUENCE_TOKENS tokens.

    With ``with_ids``, each piece carries its token ids: a sequence is the ids of its pieces in
    the order of their offsets.  A null or empty text is its end token alone.  Repeated rows and
    rows without an id are packed like any others; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(settled(token_pieces(documents, path, with_ids=with_ids)))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
