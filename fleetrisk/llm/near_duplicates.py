"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard verification.

A document is the set of its distinct word shingles. Two permutations give all
signature coordinates: the first scatters the shingles over a ring, the second
numbers the ring's places, and coordinate k is the smallest number found when
the ring is turned by k places. Bands of the signature propose groups of similar
documents; links inside a group are then decided on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.components import connected_components
from fleetrisk.llm.text_arrays import mix, shingle_sets, slices
from fleetrisk.session import cut_lineage

RING_BITS = 20
BAND_ROWS = 5
#: A pair just at the threshold shares no band with at most this probability.
MISS_PROBABILITY = 1e-6
#: Documents and shingles compared at once in one task; larger groups are compared block by block.
BLOCK_DOCUMENTS = 2048
BLOCK_SHINGLES = 1_000_000


def band_count(min_percent: int, rows: int = BAND_ROWS, miss: float = MISS_PROBABILITY) -> int:
    """Bands needed so that a pair at the threshold is proposed but for ``miss``."""
    shared = (min_percent / 100) ** rows
    return 1 if shared >= 1 else math.ceil(math.log(miss) / math.log1p(-shared))


def signature(shingles: np.ndarray, ring: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` circulant MinHash coordinates of a set of 64-bit hashes."""
    places = (mix(shingles) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    turned = np.lib.stride_tricks.sliding_window_view(ring, length)
    lowest = [turned[places[k : k + 1024]].min(axis=0) for k in range(0, len(places), 1024)]
    return np.minimum.reduce(lowest)


def numbered_ring(length: int, seed: int = 7) -> np.ndarray:
    """The second permutation, repeated at the end so that turning it needs no wrap-around."""
    ring = np.random.default_rng(seed).permutation(1 << RING_BITS).astype(np.uint32)
    return np.concatenate([ring, ring[:length]])


def _sketches(size: int, bands: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("buckets", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ring = numbered_ring(bands * BAND_ROWS)
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            counts = np.array([len(s) for s in sets], dtype=np.int64)
            prints = np.zeros((len(sets), 2), dtype=np.uint64)
            buckets = []
            for k, shingles in enumerate(sets):
                if len(shingles):
                    prints[k] = mix(shingles).sum(), mix(shingles + np.uint64(1)).sum()
                    keys = salt
                    for row in signature(shingles, ring, bands * BAND_ROWS).reshape(BAND_ROWS, bands):
                        keys = mix(keys + row)
                    buckets.append(keys.view(np.int64))
            offsets = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
            values = np.concatenate(buckets) if buckets else np.zeros(0, np.int64)
            prints = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(prints[:, 0].copy()), pa.array(prints[:, 1].copy()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                schema=schema,
            )

    return run


def linked_pairs(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Which of the sets are linked: 100 * intersection >= min_percent * union, as a matrix."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[place] > 1
    owner, place = owner[shared], (np.cumsum(count > 1) - 1)[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    for start in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        a, b = np.searchsorted(place, [start, start + width])
        part = np.zeros((len(sets), min(width, int(place[-1]) + 1 - start)), dtype=np.float32)
        part[owner[a:b], place[a:b] - start] = 1
        common += part @ part.T
    return common * (100 + min_percent) >= min_percent * (sizes[:, None] + sizes[None, :])


def _spanning_links(size: int, min_percent: int):
    """Links between texts that hold their components together: each document with the smallest of its component."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table.column("doc_id").to_numpy()
        texts = table.column("text").combine_chunks()
        linked = linked_pairs(shingle_sets(texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts, size), min_percent)
        new, a, b = np.ones(len(ids), dtype=bool), [], []
        for first in range(len(ids)):
            front = [first] if new[first] else []
            new[first] = False
            while front:
                found = np.flatnonzero(linked[front.pop()] & new)
                new[found] = False
                front.extend(found)
                a.extend(ids[found])
                b.extend([ids[first]] * len(found))
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=schema)

    return run


def _blocks() -> Column:
    """How many blocks the documents of a group fill."""
    return F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).cast("int")


def _open_meetings(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of blocks, ``i`` and ``j``, that are still to be compared in groups of several blocks.

    Documents linked to their group's smallest one are settled: they are in one
    component and needn't meet each other. Each of the others, the open ones, meets
    the whole group.
    """
    settled = links.select(F.col("a").alias("doc_id"), F.col("b").alias("group")).distinct().withColumn("linked", F.lit(True))
    rows = groups.join(settled, ["doc_id", "group"], "left").withColumn("open", F.col("linked").isNull() & (F.col("doc_id") != F.col("group")))
    counts = rows.groupBy("group", "open").agg(_blocks().alias("blocks")).groupBy("group").agg(
        F.max(F.when(F.col("open"), F.col("blocks"))).alias("n_open"), F.max(F.when(~F.col("open"), F.col("blocks"))).alias("n_settled")
    )
    rows = rows.drop("blocks").join(counts.where("n_open is not null"), "group")
    # Open blocks are numbered first. A block is compared within itself whenever it meets another.
    own = F.when(F.col("open"), F.expr("pmod(xxhash64(doc_id), n_open)")).otherwise(F.expr("n_open + pmod(xxhash64(doc_id), n_settled)")).cast("int")
    met = F.when(F.col("open"), F.col("n_open") + F.col("n_settled")).otherwise(F.col("n_open"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1))).where("own <> other")
    return rows.select("doc_id", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """Groups of documents joined by links of Jaccard similarity ``min_percent`` or more.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    n_shingles, component_id, kept``: the component is named by its smallest
    doc_id, whose document alone is kept. A text shorter than a shingle counts as
    one shingle; a null text, or one without words, has none and stands alone.
    Rows that share a doc_id are one document. A row without doc_id is never the
    representative, and has a null component if nothing else holds the same words.

    Equal sets are first merged into one representative, so copies cost one row
    each. Groups proposed by the bands are compared block by block inside tasks,
    and only the links that hold a component together leave them. Blocks of a group
    meet only for documents that aren't linked to the group's smallest one, so the
    work for a group of near copies grows with its size and not with its pairs.
    """
    bands = band_count(min_percent)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketches = cut_lineage(documents.mapInArrow(_sketches(shingle_words, bands), "doc_id long, n_shingles long, set_a long, set_b long, buckets array<long>"))
    filled = sketches.where("n_shingles > 0")
    distinct = cut_lineage(filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")).where("rep is not null"))

    rows = distinct.select("rep", F.explode("buckets").alias("bucket"))
    pivots = rows.groupBy("bucket").agg(F.min("rep").alias("pivot"), F.max("rep").alias("most")).where("pivot < most")
    proposed = connected_components(rows.join(pivots, "bucket").where("rep > pivot").select("rep", "pivot"))

    groups = proposed.union(proposed.select("component", "component").distinct()).toDF("doc_id", "group")
    groups = groups.join(distinct.groupBy(F.col("rep").alias("doc_id")).agg(F.sum("n").alias("n")), "doc_id")
    groups = groups.join(groups.groupBy("group").agg(_blocks().alias("blocks")), "group")
    # The smallest document of a group is in all of its blocks, so documents like it are linked whatever their block.
    own = F.array(F.expr("pmod(xxhash64(doc_id), blocks)").cast("int"))
    block = F.when(F.col("doc_id") == F.col("group"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)
    compare = _spanning_links(shingle_words, min_percent)
    links = cut_lineage(groups.select("doc_id", "group", F.explode(block).alias("i")).join(documents, "doc_id").groupBy("group", "i").applyInArrow(compare, "a long, b long"))
    meetings = cut_lineage(_open_meetings(groups.where("blocks > 1"), links))
    if not meetings.isEmpty():
        links = links.union(meetings.join(documents, "doc_id").groupBy("group", "i", "j").applyInArrow(compare, "a long, b long"))

    merged = connected_components(links)
    named = distinct.join(merged, F.col("rep") == F.col("id"), "left").select("set_a", "set_b", F.coalesce("component", "rep").alias("named"))
    component = F.when(F.col("n_shingles") > 0, F.col("named")).otherwise(F.col("doc_id"))
    return sketches.join(named, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_components(spark: SparkSession, dataset_root: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{dataset_root}/documents.parquet"), shingle_words=3, min_percent=85)
