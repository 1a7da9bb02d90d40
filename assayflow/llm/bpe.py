"""Byte-pair encoding as a streaming transducer, and incremental decoding.

For every prefix of a word, exactly one token can end it: the one that byte-pair merging keeps
apart from the prefix's token before it.  The encoding of a longer text passes through the
encoding of one of its last ``lookahead`` prefixes, where ``lookahead`` is the length of the
longest token that the merges can build.  What those prefixes have in common is therefore
stable and is emitted; only the tail since then is held, however long the word is.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayflow.llm.common import read_table

WORD_END = "</w>"
CACHED_WORDS = 300_000
CACHED_PREFIXES, PREFIX_SYMBOLS = 500_000, 32
SLICE_CHARS = 1 << 20
SPACE = r"\t-\r \x85\xa0  -     　"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


SYMBOLS = str.maketrans(dict(enumerate(byte_symbols())))


def lower_case(text: str) -> str:
    """Composed characters, lower-cased one by one: a final sigma isn't special."""
    if text.isascii():
        return text.lower()
    text = unicodedata.normalize("NFC", text)
    return "".join(map(str.lower, text)) if "Σ" in text else text.lower()


class Transducer:
    """Encodes words by a merge list; pair checks and the tokens that end short prefixes are kept between words."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.vocabulary = vocabulary
        self.rank = {pair: i for i, pair in reversed(list(enumerate(merges)))}
        self.lookahead = max((len((a + b).removesuffix(WORD_END)) for a, b in merges), default=1)
        self.apart: dict[tuple[str, str], bool] = {}
        self.endings: dict[str, str] = {}

    def _merge(self, parts: list[str]) -> list[str]:
        """Plain merging, lowest rank first, of a few tokens' symbols."""
        while len(parts) > 1:
            ranked = [(self.rank[pair], pair) for pair in zip(parts, parts[1:], strict=False) if pair in self.rank]
            if not ranked:
                break
            best = min(ranked)[1]
            merged, i = [], 0
            while i < len(parts):
                joined = tuple(parts[i : i + 2]) == best
                merged.append(parts[i] + parts[i + 1] if joined else parts[i])
                i += 1 + joined
            parts = merged
        return parts

    def _stay_apart(self, before: str, token: str) -> bool:
        """Whether merging the two tokens' symbols gives the same two tokens again."""
        known = self.apart.get((before, token))
        if known is None:
            if len(self.apart) > 2_000_000:
                self.apart = {}
            text = token.removesuffix(WORD_END)
            parts = [*before, *text[:-1], text[-1] + token[len(text) :]]
            known = (before, token) not in self.rank and self._merge(parts) == ([before, token] if before else [token])
            self.apart[before, token] = known
        return known

    def _ending(self, word: str, end: int, suffix: str, base: int, tokens: dict[int, str]) -> str:
        """The token that ends the prefix, given those that end shorter ones; ``word`` starts at ``base``."""
        # Only one token can be right; most often it is the last one grown by a symbol, or a short one.
        grown = end - 1 - len(tokens[end - 1])
        for start in (grown, *range(end - 1, max(base, end - self.lookahead) - 1, -1)):
            if start < base:
                continue
            token = word[start - base : end - base] + suffix
            if token in self.vocabulary and start in tokens and self._stay_apart(tokens[start], token):
                return token
        raise ValueError(f"no token ends {word[-20:]!r}")

    def encode(self, symbols: Iterator[str] | str) -> Iterator[str]:
        """Tokens of one word, each as soon as it is stable; ``symbols`` are read one by one."""
        tokens, base, end, held, waiting = {0: ""}, 0, 0, "", None
        length = lambda p: len(tokens[p].removesuffix(WORD_END))
        for symbol in symbols:
            if waiting is not None:
                held += waiting
                end += 1
                token = None if base else self.endings.get(held)
                if token is None:
                    token = self._ending(held, end, "", base, tokens)
                    if end <= PREFIX_SYMBOLS:
                        if len(self.endings) >= CACHED_PREFIXES:
                            self.endings = {}
                        self.endings[held] = token
                tokens[end] = token
                if end - base > 4 * self.lookahead:
                    open_ends = set(range(end - self.lookahead + 1, end + 1))
                    while len(open_ends) > 1:
                        latest = max(open_ends)
                        open_ends.remove(latest)
                        open_ends.add(latest - length(latest))
                    stable = open_ends.pop()
                    if stable > base:
                        yield from self._path(tokens, stable, base)
                        tokens = {p: t for p, t in tokens.items() if p >= stable}
                        held, base = held[stable - base :], stable
            waiting = symbol
        if waiting is not None:
            held += waiting
            end += 1
            tokens[end] = self._ending(held, end, WORD_END, base, tokens)
            yield from self._path(tokens, end, base)

    @staticmethod
    def _path(tokens: dict[int, str], end: int, base: int) -> list[str]:
        out = []
        while end > base:
            out.append(tokens[end])
            end -= len(tokens[end].removesuffix(WORD_END))
        return out[::-1]


class TokenText:
    """Incremental decoder: ids to their tokens' bytes, a blank between tokens, to characters."""

    def __init__(self, texts: dict[str, str]) -> None:
        self.texts, self.state, self.first = texts, codecs.getincrementaldecoder("utf-8")(), True

    def feed(self, ids: str) -> str:
        """Text that the next ids (decimal, joined by blanks) complete; unfinished characters wait for more."""
        if not ids:
            return ""
        lead, self.first = "" if self.first else " ", False
        return self.state.decode((lead + " ".join(map(self.texts.__getitem__, ids.split(" ")))).encode())


class WordCoder:
    """Encodes whole texts slice by slice, with the codes of short words kept."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        self.ids = vocabulary | {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.whole = [t["content"] for t in parsed["added_tokens"]]
        self.split_whole = regex.compile("(" + "|".join(map(regex.escape, self.whole)) + ")") if self.whole else None
        self.transducer = Transducer(vocabulary, [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]])
        self.texts = {str(i): token for token, i in self.ids.items()}
        self.words: dict[str, tuple[int, str]] = {}
        self.chunks: dict[str, tuple[int, str]] = {"": (0, "")}

    def _word(self, word: str) -> tuple[int, str]:
        code = self.words.get(word)
        if code is None:
            tokens = list(self.transducer.encode(word.encode().decode("latin-1").translate(SYMBOLS)))
            code = len(tokens), " ".join(str(self.ids[t]) for t in tokens)
            if len(word) <= 64:
                self.words[word] = code
        return code

    def _chunk(self, chunk: str) -> tuple[int, str]:
        """Number of tokens and ids of a text without blanks."""
        parts = self.split_whole.split(chunk) if self.split_whole and "<" in chunk else [chunk]
        codes = []
        for part in parts:
            if part in self.whole:
                codes.append((1, str(self.ids[part])))
                continue
            codes += map(self._word, WORDS.findall(lower_case(part)))
        if not codes:
            return 0, ""
        numbers, ids = zip(*codes, strict=True)
        return sum(numbers), " ".join(ids)

    def encode(self, text: str) -> Iterator[tuple[int, str]]:
        """Codes of the text's slices: number of tokens, and decimal ids joined by blanks."""
        start = 0
        while start < len(text):
            end = start + SLICE_CHARS
            cut = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) if end < len(text) else -1
            # A longer word than a slice is taken whole.
            while cut < 0 and end < len(text):
                found = [p for p in (text.find(" ", end), text.find("\n", end)) if p >= 0]
                cut = min(found, default=len(text))
            end = cut if cut >= 0 else len(text)
            if len(self.chunks) > CACHED_WORDS:
                self.chunks = {"": (0, "")}
            if len(self.words) > CACHED_WORDS:
                self.words = {}
            chunks, codes = self.chunks, []
            for chunk in text[start:end].replace("\n", " ").replace("\t", " ").split(" "):
                code = chunks.get(chunk)
                if code is None:
                    code = self._chunk(chunk)
                    if len(chunk) <= 64:
                        chunks[chunk] = code
                if code[0]:
                    codes.append(code)
            if codes:
                numbers, ids = zip(*codes, strict=True)
                yield sum(numbers), " ".join(ids)
            start = end + 1


@lru_cache(maxsize=1)
def word_coder(definition: str) -> WordCoder:
    """The worker's own WordCoder, kept between tasks."""
    return WordCoder(definition)


def read_definition(tokenizer: str | None) -> str:
    """The tokenizer file's content; by default that of TOKENIZER_DIR's word-end tokenizer."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def decode_ids(coded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Text of each row's token ids, as a table of doc_id and text.

    ``coded`` holds doc_id and ids, an array of whole numbers.  Null or no ids give an empty text;
    null ids in the array are left out, and one that the tokenizer lacks fails the job.
    """
    definition = read_definition(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = word_coder(definition).texts
        for batch in batches:
            decoded = [TokenText(texts).feed(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(decoded, pa.string())], ["doc_id", "text"])

    ids = F.coalesce(F.array_join("ids", " "), F.lit(""))
    return coded.select(F.col("doc_id").cast("long"), ids.alias("ids")).mapInArrow(decode, "doc_id long, text string")


def round_trip_codes(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Encode whole texts and decode the ids; digests of both per row of ``documents`` (doc_id, text).

    ``tokenizer`` is the path of a word-end BPE tokenizer file.  Returns doc_id, n_tokens,
    ids_sha256 (decimal ids joined by blanks) and decoded_sha256.  A null text is empty and has
    no tokens; repeated rows and rows without an id are coded like any others.
    """
    definition = read_definition(tokenizer)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(definition)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                total, ids_hash, text_hash, decoder = 0, hashlib.sha256(), hashlib.sha256(), TokenText(coder.texts)
                for number, ids in coder.encode(text.as_py() or ""):
                    ids_hash.update((" " * bool(total) + ids).encode())
                    text_hash.update(decoder.feed(ids).encode())
                    total += number
                rows.append((total, ids_hash.hexdigest(), text_hash.hexdigest()))
            columns = zip(*rows, strict=True) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True))],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        code, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return round_trip_codes(read_table(spark, data_dir, "documents"))
