"""Phrases whose words stand together far more often than apart.

Every word of a text starts a suffix, of which the first few words matter.
Suffixes are routed by their leading words, so that all that share these meet in
one task, and sorted there by a three-way quicksort that looks at one word at a
time. Suffixes that equal the pivot in all words so far form a partition, and its
size is how often these words occur. Partitions below the least count are given
up at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetrisk.llm.text_arrays import mix, slices, utf8, word_hashes
from fleetrisk.session import cut_lineage

UNDETERMINED = "und"
#: Text whose suffixes are made at once; a longer text stands alone.
SLICE_BYTES = 8 << 20
#: Text whose suffixes are sorted in one task.
BUCKET_BYTES = 4 << 20
#: Stands for the end of a piece of text in a suffix; words are numbered from 1.
_END = 0
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def numbered_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words as numbers from 1 with A-Z folded, the words left in the piece from each on, and the different words."""
    data, bounds = utf8(texts)
    inside = ~_GAP[data]
    opens = np.zeros(len(data) + 1, dtype=bool)
    opens[bounds] = True
    opens = opens[:-1]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | opens[1:]
    last[:-1] &= ~inside[1:] | opens[1:]
    starts = np.flatnonzero(first)
    offsets = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.flatnonzero(last) + 1 - starts)])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[inside]])).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(_BREAK[data] | opens), starts, side="right")
    left = np.searchsorted(piece, piece, side="right") - np.arange(len(starts))
    return words.indices.to_numpy() + 1, left, words.dictionary


def suffixes(numbers: np.ndarray, left: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` words from each start on, one row for each place; a piece that is over gives its end."""
    last = max(len(numbers) - 1, 0)
    return np.stack([np.where(left[starts] > k, numbers[np.minimum(starts + k, last)], _END) for k in range(width)])


def _word_values(words: pa.Array) -> np.ndarray:
    """A hash of every word by its number, and 0 for the end of a piece."""
    return np.concatenate([np.zeros(1, np.uint64), word_hashes(*utf8(words), lower=False)[0]])


def _hashed(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the words in each column of ``rows``, alike in all tasks."""
    out = np.zeros(rows.shape[1], np.uint64)
    for row in rows:
        out = mix(out + hashes[row] + np.uint64(1))
    return out


def _grouped(rows: np.ndarray, lead: int, words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different columns of ``rows``, how often each occurs, and its bucket, which follows from its first ``lead`` words.

    Two suffixes with the same
    hash stay apart; then one of them may come up twice, with a share of its count each time.
    """
    hashes = _word_values(words)
    route = _hashed(rows[:lead], hashes)
    bucket = route % np.uint64(buckets)
    rest = _hashed(rows[lead:], hashes) + route
    order = np.argsort((bucket << np.uint64(36)) | (mix(rest) >> np.uint64(28)))
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    ordered = [row[order] for row in rows]
    for row in ordered:
        new[1:] |= row[1:] != row[:-1]
    firsts = np.flatnonzero(new)
    kept = order[firsts]
    return np.stack([row[firsts] for row in ordered]), np.diff(np.append(firsts, len(order))), bucket[kept].astype(np.int64)


def frequent_prefixes(rows: np.ndarray, counts: np.ndarray, routes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Prefixes of the suffixes in the columns of ``rows`` that occur ``least`` times or more.

    Returns a suffix that has the prefix, the prefix's length, and its count. The
    quicksort starts from partitions by ``routes`` and handles all partitions of a
    round together.
    """
    at = np.argsort(routes, kind="stable")
    part, depth = routes[at].astype(np.int64) * 3, np.zeros(len(at), np.int64)
    found = []
    while len(at):
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        sizes = np.diff(np.append(starts, len(at)))
        totals = np.add.reduceat(counts[at], starts)
        equal = part[starts] % 3 == 1
        over = equal & ((rows[depth[starts] - 1, at[starts]] == _END) | (totals < least))
        found.append((at[starts], depth[starts], totals, equal & ~over))
        kept = np.repeat((totals >= least) & ~over & (depth[starts] < len(rows)), sizes)
        at, depth, group = at[kept], depth[kept], np.repeat(np.arange(len(starts)), sizes)[kept]
        if not len(at):
            break
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(np.append(starts, len(at)))
        word = rows[depth, at]
        pivot = np.repeat(word[starts + sizes // 2], sizes)
        part = group * 3 + (word >= pivot) + (word > pivot)
        depth = depth + (word == pivot)
        order = np.argsort(part, kind="stable")
        at, part, depth = at[order], part[order], depth[order]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    first, depth, totals, good = (np.concatenate(x) for x in zip(*found, strict=True))
    return first[good], depth[good], totals[good]


def _named(words: pa.Array) -> pa.Array:
    """Words by their number; the end of a piece is null."""
    return pa.concat_arrays([pa.nulls(1, pa.large_string()), words])


def _joined(rows: np.ndarray, words: pa.Array) -> pa.Array:
    named = _named(words)
    return pc.binary_join_element_wise(*[named.take(pa.array(row)) for row in rows], pa.scalar(" ", pa.large_string()), null_handling="skip")


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two bounds."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * np.int32(values.itemsize)), pa.py_buffer(values)])


def phrase_counts(documents: DataFrame, longest: int = 4, least: int = 30) -> DataFrame:
    """How often each phrase of up to ``longest`` words occurs in the texts of each ``lang``, if ``least`` times or more.

    Returns ``lang, phrase, words, count``. The row of each language with an empty
    phrase counts all its words; there may be several, to be added up.

    Words and short phrases travel as such, and the longest ones behind all their
    words but one. So each task first counts what it has, and even suffixes with a
    very common beginning spread over many tasks.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    buckets = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES))
    widths = [*range(1, longest - 1), longest]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            for lang in part.column("lang").unique():
                numbers, left, words = numbered_words(part.column("text").filter(pc.equal(part.column("lang"), lang)))
                for width in widths:
                    lead = min(width, longest - 1)
                    starts = np.flatnonzero(left >= lead)
                    if not len(starts):
                        continue
                    rows, counts, bucket = _grouped(suffixes(numbers, left, starts, width), lead, words, buckets)
                    firsts = np.flatnonzero(np.diff(bucket, prepend=-1))
                    bounds = np.append(firsts, len(bucket)).astype(np.int32)
                    lines = pa.ListArray.from_arrays(bounds, _joined(rows, words).cast(pa.string()))
                    keys = [pa.array([lang.as_py()] * len(firsts)), pa.array([width] * len(firsts), pa.int64()), pa.array(bucket[firsts])]
                    values = [pc.binary_join(lines, "\n"), _packed(counts.astype(np.int64), bounds)]
                    yield pa.RecordBatch.from_arrays([*keys, *values], ["lang", "width", "bucket", "suffixes", "counts"])

    def count(part: pa.Table) -> pa.Table:
        width, lang = part.column("width")[0].as_py(), part.column("lang")[0]
        lead = min(width, longest - 1)
        counts = np.frombuffer(b"".join(part.column("counts").to_pylist()), np.int64)
        numbers, left, words = numbered_words(part.column("suffixes").combine_chunks())
        # Suffixes stand one to a line, so each starts where the words of a piece do.
        rows = suffixes(numbers, left, np.flatnonzero(np.append(True, left[:-1] == 1)[: len(left)]), width)
        routes = (_hashed(rows[:lead], _word_values(words)) >> np.uint64(48)).astype(np.uint16)
        first, depth, totals = frequent_prefixes(rows, counts, routes, least)
        out = [(pa.array([""], pa.large_string()), [0], [counts.sum()])] if width == 1 else []
        for length in range(lead, width + 1):
            chosen = depth == length
            out.append((_joined(rows[:length, first[chosen]], words), depth[chosen], totals[chosen]))
        phrases, lengths, found = zip(*out, strict=True)
        phrases = pa.concat_arrays(phrases).cast(pa.string())
        values = [pa.array([lang.as_py()] * len(phrases), pa.string()), phrases, pa.array(np.concatenate(lengths), pa.int64()), pa.array(np.concatenate(found), pa.int64())]
        return pa.Table.from_arrays(values, ["lang", "phrase", "words", "count"])

    routed = texts.mapInArrow(make, "lang string, width long, bucket long, suffixes string, counts binary")
    return routed.groupBy("lang", "width", "bucket").applyInArrow(count, "lang string, phrase string, words long, count long")


def _cut_scores(counts: DataFrame, longest: int) -> DataFrame:
    """Phrases of two words or more with their lowest-scoring cut: counts ``l`` and ``r`` of its parts, and the score."""
    cuts = counts.where("words > 1").withColumn("k", F.explode(F.expr("sequence(1L, words - 1)")))
    parts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', int(k))")).withColumn("tail", F.expr("substring_index(phrase, ' ', int(k - words))"))
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("count").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("count").alias("r"))
    scored = parts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    # As decimals, products beyond 64 bits stay exact.
    score = F.expr("(2000000 * cast(count as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", F.col("count").alias("a")).agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _within_longer(counts: DataFrame) -> DataFrame:
    """For phrases inside longer ones, the count of the most frequent of these."""
    inner = F.expr(
        "flatten(transform(sequence(2, int(words) - 1), size -> transform(sequence(1, int(words) - size + 1), "
        "start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"
    )
    return counts.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language whose parts seldom occur without each other.

    ``documents`` has ``text, lang``; a missing lang is "und", and null text is
    empty. A-Z count as a-z. Phrases don't cross ``. , ; : ! ?`` or line ends. Cut in
    two, a phrase that occurs ``a`` times scores ``2000000 * a / (l + r)``, rounded
    down, by the counts of its parts; the cut with the lowest score counts, of
    equal ones the first. A phrase is left out if a longer one that holds it
    occurs at least 80% as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts the
    language's words; equal scores are ordered by ``a``, then by phrase.
    """
    counts = cut_lineage(phrase_counts(documents, longest, least))
    totals = counts.where("words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    counts = counts.where("words > 0")
    scored = _cut_scores(counts, longest).join(_within_longer(counts), ["lang", "phrase"], "left")
    free = scored.where("longer is null or 100 * longer < 80 * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, dataset_root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{dataset_root}/documents.parquet"))
