"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one token can come last in its encoding: the
one that is compatible with the last token of the prefix before it. An automaton
over the vocabulary lists the tokens ending at each byte, a pair test picks the
compatible one, and following these last tokens back from the end gives the
word's ids. The time is linear in the word's length, however long the word.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.text_arrays import slices

#: How byte-level tokenizers cut a text into words before merging pairs.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words, and pairs of tokens, remembered by each worker process.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class _Words(dict):
    """Ids of the words met so far; a missing word is encoded when it is looked up."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self.encode(word.encode().decode("latin-1"))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class BytePairEncoding:
    """Encoder and decoder for the contents of a byte-level ``tokenizer.json``.

    Each worker process builds the automaton and its memory of words once and
    uses them for all its tasks. Inside, a token is its bytes read as Latin-1.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.words = None

    def __getstate__(self):
        return {"definition": self.definition, "words": None}

    def _prepare(self) -> None:
        tokenizer = json.loads(self.definition)
        model = tokenizer["model"]
        byte_of = {ord(letter): byte for byte, letter in byte_letters().items()}
        self.number = {token.translate(byte_of): k for token, k in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.bytes_of = {k: token.encode("latin-1") for token, k in self.number.items()} | {k: text.encode() for text, k in self.special.items()}
        self.between = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.split = regex.compile(WORDS)
        self._build_pairs([tuple(t.translate(byte_of) for t in (m if isinstance(m, list) else m.split(" "))) for m in model["merges"]])
        self.words = _Words(self._encode_word)

    def _build_pairs(self, merges: list[tuple[str, str]]) -> None:
        """What the pair test needs: how each token's first and last part grow as it is merged together.

        ``lasts[t]`` lists the parts that stand last in ``t`` at some time, each
        with the rank of the merge that ends its time; ``firsts[t]`` likewise.
        """
        never = len(merges)
        self.rank = {pair: k for k, pair in enumerate(merges)}
        self.firsts = {token: ((token, never),) for token in map(chr, range(256))}
        self.lasts = dict(self.firsts)
        self.fitting: dict[tuple[str, str], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.firsts:
            self.automaton.add_word(token, token)
        for k, (a, b) in enumerate(merges):
            if a in self.firsts and b in self.firsts and a + b not in self.firsts and self._apart(a, b, k):
                self.firsts[a + b] = ((a + b, never), (a, k), *self.firsts[a][1:])
                self.lasts[a + b] = ((a + b, never), (b, k), *self.lasts[b][1:])
                self.automaton.add_word(a + b, a + b)
        self.automaton.make_automaton()

    def _apart(self, before: str, after: str, until: int) -> bool:
        """Whether no merge reaches across the border between two tokens before the merge of rank ``until``.

        Of equal pairs the left one is merged first, so a pair across the border
        loses to its equal on the left and wins over its equal on the right.
        """
        rank = self.rank
        for x, x_ends in self.lasts[before]:
            for y, y_ends in self.firsts[after]:
                k = rank.get((x, y))
                if k is not None and k < x_ends and k <= y_ends and k < until:
                    return False
        return True

    def _fit(self, before: str, after: str) -> bool:
        pair = (before, after)
        fits = self.fitting.get(pair)
        if fits is None:
            if len(self.fitting) >= REMEMBERED:
                self.fitting.clear()
            fits = self.fitting[pair] = self._apart(before, after, len(self.rank))
        return fits

    def _encode_word(self, word: str) -> tuple[int, ...]:
        if word in self.firsts:
            return (self.number[word],)
        last = [""] * len(word)
        for end, token in self.automaton.iter(word):
            if not last[end]:
                start = end - len(token)
                if start < 0 or self._fit(last[start], token):
                    last[end] = token
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(self.number[last[end]])
            end -= len(last[end])
        return tuple(ids[::-1])

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text; special tokens written in it are taken as such."""
        if self.words is None:
            self._prepare()
        ids: list[int] = []
        for piece in self.between.split(text) if self.between else [text]:
            if piece in self.special:
                ids.append(self.special[piece])
            else:
                ids.extend(chain.from_iterable(map(self.words.__getitem__, self.split.findall(piece))))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, special tokens included; bytes that aren't UTF-8 become U+FFFD."""
        if self.words is None:
            self._prepare()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def load_encoding(path: str) -> BytePairEncoding:
    """Read a byte-level ``tokenizer.json`` on the driver; executors need no access to the path."""
    with open(path, encoding="utf-8") as file:
        return BytePairEncoding(file.read())


def encode_documents(documents: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """``doc_id, token_ids, lossless`` for every row: the ids of the whole text, and whether they decode to it.

    A null text counts as empty and has no ids.
    """
    held = documents.sparkSession.sparkContext.broadcast(encoding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode = held.value.encode, held.value.decode
        for batch in slices(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            ids = [encode(text) for text in texts]
            same = [decode(x) == text for x, text in zip(ids, texts, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(same, pa.bool_())], ["doc_id", "token_ids", "lossless"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids array<int>, lossless boolean")


def decode_documents(encoded: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Turn ``doc_id, token_ids`` back into ``doc_id, text``; null ids give an empty text."""
    held = encoded.sparkSession.sparkContext.broadcast(encoding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = held.value.decode
        for batch in batches:
            texts = [decode(ids or []) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, text string")


def round_trip_digests(documents: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Token count and digests of ids and of the decoded text, in one pass over ``documents``.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. The ids are digested
    as decimal numbers joined by commas. A null text counts as empty.
    """
    held = documents.sparkSession.sparkContext.broadcast(encoding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decode, written = held.value.encode, held.value.decode, {}
        for batch in slices(batches, "text"):
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text").to_pylist():
                ids = encode(text or "")
                if not written:
                    written = {k: str(k) for k in held.value.bytes_of}
                counts.append(len(ids))
                ids_digests.append(sha256(",".join(map(written.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(sha256(decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, dataset_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document with the 50,257-token byte-level vocabulary in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(spark.read.parquet(f"{dataset_root}/documents.parquet"), load_encoding(os.path.join(folder, "byte_bpe_50k.json")))
