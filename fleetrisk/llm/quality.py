"""Quality rules: plain counts over the text, and how well a public vocabulary fits it.

A tokenizer trained on ordinary prose needs few tokens for such text. Text that it
must cut into small pieces, spell out byte by byte, or for which it needs the same
few tokens again and again is rejected. What is ordinary depends on the script,
so each script has its own bands.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.byte_pairs import WORDS
from fleetrisk.llm.text_arrays import shingle_hashes, slices, utf8, word_hashes, word_spans

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
#: Short texts can't have much entropy in bits. This share of the most that their number of tokens allows is enough.
ENOUGH_ENTROPY = 0.7
SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """Accepted characters per token, largest share of lone non-ASCII bytes, and least entropy in bits per token."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


#: First code point of each range of letters, and its script.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0x20000, "han"), (0x33480, "other"),
)
BANDS = {
    "latin": Bands(2.15, 9.0, 0.04, 5.2),
    "greek": Bands(0.8, 9.0, 0.5, 4.5),
    "cyrillic": Bands(1.0, 9.0, 0.3, 5.0),
    "hangul": Bands(0.3, 4.0, 0.9, 4.5),
    "han": Bands(0.3, 4.0, 0.9, 4.5),
    "other": Bands(0.25, 9.0, 0.95, 4.0),
}

#: White space beyond this is tokenized in parts: the tokenizer's pattern fails on very long runs.
_LONG_GAP = re.compile(r"(\s{1000})")

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("script", pa.string()), *((name, pa.float64()) for name in ("chars_per_token", "byte_share", "token_entropy", "entropy_share"))]
)


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside a window of three that is found more than once."""
    if len(hashes) < 4:
        return 0
    _, place, count = np.unique(shingle_hashes(hashes, 3), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[place] > 1)
    inside = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        inside[starts + k] = True
    return int(inside.sum())


def _duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip("\t\n\v\f\r ")]
    return len(lines) - len(set(lines))


def count_rules(texts: pa.Array) -> dict[str, np.ndarray]:
    """The plain counts of every text."""
    data, bounds = utf8(texts)
    hashes, words = word_hashes(data, bounds, lower=False)
    starts, ends, _ = word_spans(data, bounds)
    in_word = np.zeros(len(data) + 1, dtype=np.int8)
    in_word[starts] += 1
    np.subtract.at(in_word, ends, 1)
    letters = (np.cumsum(in_word[:-1], dtype=np.int64) > 0) & ((data & 0xC0) != 0x80)
    symbols = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))

    def until(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags)])[bounds]

    return {
        "n_words": np.diff(words),
        "word_chars": np.diff(until(letters)),
        "n_symbols": np.diff(until(symbols)),
        "n_dup_lines": np.array([_duplicate_lines(t or "") for t in texts.to_pylist()], dtype=np.int64),
        "n_repeat_words": np.array([_repeated_words(hashes[a:b]) for a, b in zip(words[:-1], words[1:], strict=True)], dtype=np.int64),
    }


def main_script(text: str) -> str:
    """The script of most letters; ``latin`` for a text without letters."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    points = points[(points > 0xBF) | ((points | 0x20) - 0x61 < 26)]
    if not len(points):
        return "latin"
    ranges = np.searchsorted([first for first, _ in SCRIPTS], points, side="right") - 1
    votes: dict[str, int] = {}
    for (_, script), n in zip(SCRIPTS, np.bincount(ranges, minlength=len(SCRIPTS)), strict=True):
        votes[script] = votes.get(script, 0) + int(n)
    return max(votes, key=votes.get)


def read_ranks(path: str) -> bytes:
    """A vocabulary file with one base64 token and its rank a line, as shipped to the executors."""
    with open(path, "rb") as file:
        return file.read()


def measure_texts(documents: DataFrame, ranks: bytes) -> DataFrame:
    """Counts, script and tokenizer fit of every whole text. Null is empty; an empty text has 0 everywhere."""
    held = documents.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in held.value.splitlines() if line)}
        encoding = tiktoken.Encoding("vocabulary", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        lone = np.zeros(max(ranks.values()) + 1, dtype=bool)
        lone[[rank for token, rank in ranks.items() if len(token) == 1 and token[0] > 0x7F]] = True
        for batch in slices(batches, "text"):
            fits = []
            for text in batch.column("text").to_pylist():
                if not text:
                    fits.append(("latin", 0.0, 0.0, 0.0, 0.0))
                    continue
                tokens = np.array([t for part in _LONG_GAP.split(text) if part for t in encoding.encode_ordinary(part)], dtype=np.int64)
                share = np.unique(tokens, return_counts=True)[1] / len(tokens)
                entropy = float(-(share * np.log2(share)).sum())
                fits.append((main_script(text), len(text) / len(tokens), float(lone[tokens].mean()), entropy, entropy / float(np.log2(max(len(tokens), 2)))))
            counts = count_rules(batch.column("text"))
            columns = [batch.column("doc_id"), *(pa.array(counts[name], pa.int64()) for name in _COUNTS)]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(list(c)) for c in zip(*fits, strict=True))], schema=_SCHEMA)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{name} long" for name in _COUNTS) + ", script string, chars_per_token double, byte_share double, token_entropy double, entropy_share double"
    )


def judge_quality(documents: DataFrame, ranks: bytes, bands: dict[str, Bands] | None = None) -> DataFrame:
    """Counts and verdict for every row of ``doc_id, text``; other columns are ignored.

    ``base_failed`` holds for texts of fewer than 50 words and for texts more than
    half of whose words stand in repeated runs of three. ``kept`` needs a text to
    pass that and to lie within its script's bands; the least entropy is waived for
    texts that come close to what their number of tokens allows. Equal texts get equal verdicts.
    """
    measured = measure_texts(documents, ranks)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    fits = F.lit(False)
    for script, b in (bands or BANDS).items():
        varied = (F.col("token_entropy") >= b.least_entropy) | (F.col("entropy_share") >= ENOUGH_ENTROPY)
        within = F.col("chars_per_token").between(b.least_chars, b.most_chars) & (F.col("byte_share") <= b.most_bytes) & varied
        fits = fits | ((F.col("script") == script) & within)
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & fits).drop("entropy_share")


def document_quality(spark: SparkSession, dataset_root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Quality verdicts for all documents with the multilingual byte-level vocabulary in ``tokenizer_dir``."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return judge_quality(spark.read.parquet(f"{dataset_root}/documents.parquet"), ranks)
