"""Removal of long passages that an earlier document already holds.

A passage is any run of 50 bytes. To compare passages across the whole corpus
without bringing all of it together, each one is filed under a key that depends
on its bytes alone: the smallest hash of the 19-byte strings inside it. Keys found
in a single document need no further work. For the others, the stretches of text
filed under them are brought together, and every passage is looked up there.

Text that very many documents share would fill a few keys. So strings that are
common in a sample of documents are never keys. A passage that consists of such
strings alone isn't filed at all: there are few different ones, and the first
document with each of them is found by an aggregate. The sample decides about the
way that a passage takes, not about the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.llm.text_arrays import mix, slices, utf8

PASSAGE = 50
_PART = 19
#: Documents looked at for common strings, and the share of them that makes a string common.
SAMPLE_DOCUMENTS = 4000
COMMON_SHARE = 0.005
#: Text whose stretches are compared in one group.
BUCKET_BYTES = 4 << 20
_NO_KEY = np.uint64((1 << 64) - 1)
_SLICE_BYTES = 2 << 20
_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def _string_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every position on."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    power = np.full(len(data), _BASE, dtype=np.uint64)
    power[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(_VALUES[data] * np.multiply.accumulate(power))])
    power[1:] = _INVERSE
    return mix((sums[size:] - sums[:-size]) * np.multiply.accumulate(power)[: len(data) - size + 1])


class Lookup:
    """A set of hashes in which most values that it doesn't hold are ruled out by their last bits."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.sort(hashes)
        self.bits = np.zeros(1 << 22, dtype=bool)
        self.bits[self._last(self.hashes)] = True

    def _last(self, values: np.ndarray) -> np.ndarray:
        return (values & np.uint64(len(self.bits) - 1)).astype(np.int64)

    def places(self, values: np.ndarray) -> np.ndarray:
        """Where ``values`` are in the set."""
        maybe = np.flatnonzero(self.bits[self._last(values)]) if len(self.hashes) else np.zeros(0, np.int64)
        return maybe[self.hashes[np.minimum(np.searchsorted(self.hashes, values[maybe]), len(self.hashes) - 1)] == values[maybe]] if len(maybe) else maybe


def _keyed(data: np.ndarray, bounds: np.ndarray, common: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The key of the passage from every byte on, the text that it begins in, and whether it ends there too."""
    low = _string_hashes(data, _PART)
    low[common.places(low)] = _NO_KEY
    for step in (1, 2, 4, 8, 16):
        low = np.minimum(low[:-step], low[step:]) if len(low) > step else low[:0]
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return low, owner[: len(low)], owner[: len(low)] == owner[PASSAGE - 1 :][: len(low)]


def _stretches(data: np.ndarray, bounds: np.ndarray, common: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passages with the same key: the text, the first passage, the end of the run, and the key."""
    low, owner, inside = _keyed(data, bounds, common)
    if not len(low):
        return (np.zeros(0, np.int64),) * 3 + (low,)
    new = np.concatenate([[True], (low[1:] != low[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(low))
    kept = inside[first] & (low[first] != _NO_KEY)
    return owner[first[kept]], first[kept], end[kept], low[first[kept]]


def _packed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed: what is shuffled is mostly text and slowly growing numbers."""
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, column.to_pylist())), dtype=dtype)


def _by_bucket(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """An order that brings equal buckets together, and each bucket's range in it."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    return order, list(zip(numbers.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)][: len(numbers)], strict=True))


def _common_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 19-byte strings that are in so many of all texts given."""
    found, texts = [], 0
    for batch in slices(batches, "text", _SLICE_BYTES):
        data, bounds = utf8(batch.column("text"))
        texts += batch.num_rows
        found += [np.unique(_string_hashes(data[a:b], _PART)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    if found:
        hashes, count = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_pydict({"string": hashes[count >= max(2, COMMON_SHARE * texts)].view(np.int64)})


def _common_passages(common: Lookup):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            data, bounds = utf8(batch.column("text"))
            low, owner, inside = _keyed(data, bounds, common)
            at = np.flatnonzero((low == _NO_KEY) & inside)
            if len(at):
                hashes, docs = _string_hashes(data, PASSAGE)[at], batch.column("doc_id").to_numpy()[owner[at]]
                order = np.lexsort((docs, hashes))
                hashes, first = np.unique(hashes[order], return_index=True)
                yield pa.RecordBatch.from_pydict({"passage": hashes.view(np.int64), "doc_id": docs[order][first]})

    return run


def _keys(buckets: int, common: Lookup):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            text, _, _, keys = _stretches(*utf8(batch.column("text")), common)
            order, ranges = _by_bucket(keys, buckets)
            keys, docs = keys[order], ids[text[order]].astype(np.int64)
            rows = [(number, keys[a:b].tobytes(), _packed(docs[a:b])) for number, a, b in ranges]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "keys", "docs"])

    return run


def _shared(table: pa.Table) -> pa.Table:
    """Keys held by more than one document, with all their documents."""
    keys, docs = np.frombuffer(b"".join(table.column("keys").to_pylist()), dtype=np.uint64), _unpacked(table.column("docs"), np.int64)
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    size = np.diff(np.append(first, len(keys)))
    several = np.repeat(docs[first] != docs[first + size - 1], size)
    several &= np.concatenate([[True], (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])])
    return pa.table({"doc_id": docs[several], "key": keys[several].view(np.int64)})


def _filed(buckets: int, common: Lookup):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            data, bounds = utf8(batch.column("text"))
            ids = batch.column("doc_id").fill_null(0).to_numpy()
            text, first, end, keys = _stretches(data, bounds, common)
            wanted = np.zeros(len(keys), dtype=bool)
            edges = np.searchsorted(text, np.arange(len(ids) + 1))
            for k, shared in enumerate(batch.column("keys")):
                if shared.is_valid:
                    wanted[edges[k] : edges[k + 1]] = np.isin(keys[edges[k] : edges[k + 1]], shared.values.to_numpy().view(np.uint64))
            text, first, end, keys = text[wanted], first[wanted], end[wanted], keys[wanted]
            order, ranges = _by_bucket(keys, buckets)
            text, first, size = text[order], first[order], (end - first + PASSAGE - 1)[order]
            rows = []
            for number, a, b in ranges:
                places = np.repeat(first[a:b] - np.concatenate([[0], np.cumsum(size[a:b])[:-1]]), size[a:b]) + np.arange(size[a:b].sum())
                rows.append((number, *map(_packed, (ids[text[a:b]].astype(np.int64), first[a:b] - bounds[text[a:b]], size[a:b], data[places]))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "docs", "starts", "sizes", "text"])

    return run


def _repeated(table: pa.Table) -> pa.Table:
    """The byte ranges covered by passages that also start in a document with a smaller id."""
    docs, starts, sizes = (_unpacked(table.column(c), np.int64) for c in ("docs", "starts", "sizes"))
    hashes = _string_hashes(_unpacked(table.column("text"), np.uint8), PASSAGE)
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    count = sizes - PASSAGE + 1
    stretch = np.repeat(np.arange(len(docs)), count)
    within = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
    hashes, owner = hashes[offsets[stretch] + within], docs[stretch]
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(hashes[order]) != 0]))
    earliest = np.empty_like(owner)
    earliest[order] = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(order))))
    hit = np.flatnonzero(earliest < owner)
    new = np.concatenate([[True], (np.diff(hit) != 1) | (np.diff(stretch[hit]) != 0)])[: len(hit)]
    last = np.append(new[1:], True)[: len(hit)]
    begin = starts[stretch[hit]] + within[hit]
    return pa.table({"doc_id": owner[hit][new], "first": begin[new], "end": begin[last] + PASSAGE})


def _cleaned(passages: Lookup, first_docs: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            data, bounds = utf8(batch.column("text"))
            # A document without doc_id comes before all others here, so nothing is taken from it.
            ids = batch.column("doc_id").fill_null(-(1 << 63)).to_numpy()
            hashes = _string_hashes(data, PASSAGE) if len(first_docs) else np.zeros(0, np.uint64)
            at = passages.places(hashes)
            owner = np.searchsorted(bounds, at, side="right") - 1
            later = first_docs[np.searchsorted(passages.hashes, hashes[at])] < ids[owner]
            at = at[later & (at + PASSAGE <= bounds[owner + 1])]
            rows = []
            for k, (firsts, ends) in enumerate(zip(batch.column("firsts").to_pylist(), batch.column("ends").to_pylist(), strict=True)):
                own = data[bounds[k] : bounds[k + 1]]
                common = at[slice(*np.searchsorted(at, bounds[k : k + 2]))] - bounds[k]
                change = np.zeros(len(own) + 1, dtype=np.int64)
                np.add.at(change, np.concatenate([np.array(firsts or [], np.int64), common]), 1)
                np.add.at(change, np.concatenate([np.array(ends or [], np.int64), common + PASSAGE]), -1)
                removed = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
                rows.append((len(own), int(removed.sum()), spans, own[~removed].tobytes()))
            columns = [pa.array(c) for c in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array([sha256(r[3]).hexdigest() for r in rows])], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return run


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each text without the bytes covered by a 50-byte passage that also starts in a document with a smaller doc_id.

    Passages are judged on the texts as they come, and never cross documents.
    Returns ``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256``; ``kept``
    holds the remaining UTF-8 bytes. A null text is empty. Repeated rows of a
    document are no repetition of each other; rows that share a doc_id must share
    their text. Documents without doc_id stay whole and remove nothing elsewhere.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    named = texts.where("doc_id is not null")
    count, size = named.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    buckets = max(1, -(-(size or 0) // BUCKET_BYTES))

    sample = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, count // SAMPLE_DOCUMENTS))) == 0)
    strings = [r.string for r in sample.repartition(1).mapInArrow(_common_strings, "string long").collect()]
    common = Lookup(np.array(strings, np.int64).view(np.uint64))
    passages = named.mapInArrow(_common_passages(common), "passage long, doc_id long").groupBy("passage").agg(F.min("doc_id").alias("first")).collect() if strings else []
    passages = sorted((r.passage % (1 << 64), r.first) for r in passages)
    known, first_docs = Lookup(np.array([p for p, _ in passages], np.uint64)), np.array([d for _, d in passages], np.int64)

    keys = named.mapInArrow(_keys(buckets, common), "bucket long, keys binary, docs binary")
    shared = keys.groupBy("bucket").applyInArrow(_shared, "doc_id long, key long").groupBy("doc_id").agg(F.collect_list("key").alias("keys"))
    # Both joins keep every text, so that Spark deals out the texts once for the two of them.
    filed = texts.join(shared, "doc_id", "left").mapInArrow(_filed(buckets, common), "bucket long, docs binary, starts binary, sizes binary, text binary")
    ranges = filed.groupBy("bucket").applyInArrow(_repeated, "doc_id long, first long, end long")
    ranges = ranges.groupBy("doc_id").agg(F.collect_list("first").alias("firsts"), F.collect_list("end").alias("ends"))
    return texts.join(ranges, "doc_id", "left").mapInArrow(_cleaned(known, first_docs), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def document_passages(spark: SparkSession, dataset_root: str) -> DataFrame:
    """What repeated passages take from every document."""
    return remove_repeated_passages(spark.read.parquet(f"{dataset_root}/documents.parquet")).drop("kept")
