"""Language identification with hyperdimensional profiles.

Every letter has a random vector of signs. A letter triple is bound into one
vector by rotating the letters' vectors by their place in the triple and
multiplying them; a text is the sum of its triples, and a language is the sum of
its texts. A text is given the language whose vector makes the smallest angle
with its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetrisk.llm.text_arrays import mix, slices, utf8

DIMENSIONS = 1024
#: About so many labelled texts of each language are enough to fit its profile; more are left out.
FIT_PER_LANGUAGE = 5000
UNDETERMINED = "und"
_SLICE_BYTES = 1 << 20
_FIXED_POINT = 1 << 20


def letter_signs(code_points: np.ndarray) -> np.ndarray:
    """One row of ``DIMENSIONS`` random bits for each code point, the same in every task."""
    words = code_points.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS // 64) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    return np.unpackbits(mix(words + np.uint64(1)).view(np.uint8), axis=1)


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter numbers of all texts (0: a gap between words), each character's text, and the letters' code points."""
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]))
    seen = np.zeros(0x110000, dtype=np.int32)
    seen[points] = 1
    alphabet = {0: 0}
    for point in np.flatnonzero(seen):
        letter = chr(point)
        seen[point] = alphabet.setdefault(ord(letter.lower()[0]), len(alphabet)) if letter.isalpha() else 0
    return seen[points], owner, np.fromiter(alphabet, dtype=np.int64)


def text_vectors(texts: pa.Array) -> np.ndarray:
    """The bundled vector of every text, of length 1; all zeros for a text without letters."""
    letters, owner, alphabet = _letters(*utf8(texts))
    first = np.concatenate([[True], owner[1:] != owner[:-1]])[: len(owner)]
    gap = np.concatenate([[0], letters[:-1]])[: len(letters)]
    kept = (letters > 0) | ((gap > 0) & ~first)
    letters, owner = letters[kept].astype(np.int64), owner[kept]
    # Each text gets a gap before and after it, so that texts of one letter have a triple too.
    sizes = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(owner)) + 2 * owner + 1
    padded, whose = np.zeros(len(owner) + 2 * len(texts), np.int64), np.repeat(np.arange(len(texts)), sizes + 2)
    padded[place] = letters
    size = len(alphabet)
    triples = (padded[:-2] * size + padded[1:-1]) * size + padded[2:]
    inside = (whose[:-2] == whose[2:]) & (padded[1:-1] + padded[:-2] * padded[2:] > 0)
    pairs, counts = np.unique(whose[:-2][inside] * size**3 + triples[inside], return_counts=True)
    whose, triples = np.divmod(pairs, size**3)
    distinct, column = np.unique(triples, return_inverse=True)

    signs = letter_signs(alphabet)
    turned = [np.roll(signs, k, axis=1) for k in (2, 1, 0)]
    total = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    whose, counts, column = whose[order], counts[order], column[order]
    for start in range(0, len(distinct), 4096):
        part = distinct[start : start + 4096]
        bound = turned[0][part // size**2] ^ turned[1][part // size % size] ^ turned[2][part % size]
        a, b = np.searchsorted(column, [start, start + len(part)])
        present, row = np.unique(whose[a:b], return_inverse=True)
        for low in range(0, len(present), 512):
            own = (row >= low) & (row < low + 512)
            weights = np.zeros((min(512, len(present) - low), len(part)), dtype=np.float32)
            weights[row[own] - low, column[a:b][own] - start] = counts[a:b][own]
            total[present[low : low + 512]] += weights @ (1 - 2 * bound.astype(np.float32))
    length = np.linalg.norm(total, axis=1, keepdims=True)
    return total / np.where(length > 0, length, 1)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the text vectors of each language in one partition, in fixed point so that order doesn't matter."""
    sums: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text", _SLICE_BYTES):
        vectors = np.rint(text_vectors(batch.column("text")) * _FIXED_POINT).astype(np.int64)
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        for language in set(languages):
            sums[language] = sums.get(language, 0) + vectors[languages == language].sum(axis=0)
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))], ["lang", "total"])


def fit_profiles(labelled: DataFrame, per_language: int = FIT_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their profiles from rows of ``doc_id, text, lang``.

    Rows without language are ignored. Of languages with more than
    ``per_language`` texts, a share picked by a hash of doc_id is used. Profiles
    are taken relative to their common mean, which holds what all languages share.
    Driver and tasks hold a few kilobytes for each distinct language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    counts = labelled.groupBy("lang").agg((per_language / F.count("*")).alias("share"))
    sample = labelled.join(F.broadcast(counts), "lang").where(F.expr("pmod(xxhash64(doc_id), 1000000) / 1000000 < share"))
    totals = sample.select("text", "lang").mapInArrow(_summed, "lang string, total array<long>")
    sums = totals.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total"))).total.alias("total")).orderBy("lang").collect()
    languages = [r.lang for r in rows]
    profiles = np.array([r.total for r in rows], dtype=np.float64).reshape(-1, DIMENSIONS)
    profiles /= np.maximum(np.linalg.norm(profiles, axis=1, keepdims=True), 1)
    return languages, profiles.astype(np.float32)


def _leads(similar: np.ndarray, labels: pa.Array, languages: list[str]) -> pa.Array:
    """How far the best language is ahead of the labelled one; null without a label or a profile for it."""
    number = {language: k for k, language in enumerate(languages)}
    own = np.array([number.get(label, -1) for label in labels.to_pylist()], dtype=np.int64)
    lead = similar.max(axis=1) - similar[np.arange(len(own)), own] if languages else np.zeros(len(own))
    return pa.array(lead.astype(np.float64), mask=own < 0)


def _predicted(languages: list[str], profiles: np.ndarray, kept: list[str], added: tuple[str, ...], label: str | None):
    names = np.array([*languages, UNDETERMINED], dtype=object)
    # An angle to what sets a language apart from the others' mean decides; the score is the plain cosine.
    apart = profiles - (profiles.mean(axis=0) if len(languages) > 1 else 0)
    apart = apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            vectors = text_vectors(batch.column("text"))
            known = vectors.any(axis=1) & bool(languages)
            similar = vectors @ apart.T
            best = np.where(known, similar.argmax(axis=1) if languages else -1, -1)
            score = np.where(known, np.einsum("ij,ij->i", vectors, profiles[best]) if languages else 0, 0)
            found = [pa.array(names[best], pa.string()), pa.array(np.clip(score, 0, 1).astype(np.float64))]
            if label:
                found.append(_leads(similar, batch.column(label), languages))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], [*kept, *added])

    return run


def identify_languages(
    documents: DataFrame,
    languages: list[str],
    profiles: np.ndarray,
    kept: tuple[str, ...] = ("doc_id",),
    added: tuple[str, ...] = ("lang_pred", "score"),
    label: str | None = None,
) -> DataFrame:
    """The columns ``kept`` of every row with the language of its whole text and a score.

    The score is the cosine between text and profile, from 0 to 1. A null text, a
    text without letters, and every text when no profile was learned get ``und``
    and 0. Equal texts get equal results.

    With ``label``, one of the columns kept, a third name in ``added`` holds how much
    closer the text is to the language found than to its label, from 0 to 2. It is
    null for rows without a label or with one that has no profile.
    """
    rows = documents.select(*dict.fromkeys([*kept, "text"]))
    schema = T.StructType([*(rows.schema[c] for c in kept), T.StructField(added[0], T.StringType()), *(T.StructField(c, T.DoubleType()) for c in added[1:])])
    return rows.mapInArrow(_predicted(languages, profiles, list(kept), added, label), schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never used for fitting."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, dataset_root: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    documents = spark.read.parquet(f"{dataset_root}/documents.parquet")
    fitted = fit_profiles(documents.where(~held_out(F.col("doc_id"))))
    return identify_languages(documents, *fitted).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
