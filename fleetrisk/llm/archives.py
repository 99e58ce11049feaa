"""WARC archives of web pages, and an index that lists all captures in order.

Pages go to archives of bounded size; a page whose content another page already
holds is stored as a short *revisit* record that refers to it. Reading an archive
gives its captures sorted by address and time: one run of the index. Runs are
then merged, each range of addresses in a task of its own, so that the captures
of every address stand together in the order in which they were made.
"""

from __future__ import annotations

import gzip
import hashlib
from base64 import b32encode
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetrisk.session import cut_lineage, new_run_dir

#: Payload bytes of one archive. A longer page has an archive almost to itself.
ARCHIVE_BYTES = 32 << 20
#: Captures merged in one task.
SEGMENT_ROWS = 100_000
#: Keys looked at for each boundary between segments.
_SAMPLES = 64
_BREAK = "\r\n"
_NO_ID = -(1 << 63)
_CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_digest string, payload_bytes long, archive string, record_offset long"
)
_RUN = f"captures array<struct<{_CAPTURE}>>"
_FIELDS = [tuple(field.split()) for field in _CAPTURE.split(", ")]
_STRUCT = pa.struct([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in _FIELDS])
_ORDER = ("url_key", "captured_at", "page_id", "archive", "record_offset")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string's bytes in upper-case base 32, as WARC headers state it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _with_originals(pages: DataFrame) -> DataFrame:
    """Add ``original``, the smallest page_id with the same payload, to pages whose payload repeats; one partition for each archive.

    Payloads that more than one page in a thousand holds are at most a thousand,
    so they are looked up in a broadcast table and their pages stay spread out.
    """
    pages = pages.withColumn("content", F.sha2("payload", 256))
    held = cut_lineage(pages.groupBy("content").agg(F.min("page_id").alias("original"), F.count("*").alias("copies"), F.max(F.octet_length("payload")).cast("long").alias("bytes")))
    rows, size = held.agg(F.sum("copies"), F.sum("bytes")).first()
    archives = max(1, -(-(size or 0) // ARCHIVE_BYTES))
    repeated = held.where("copies > 1")
    frequent = F.col("copies") * 1000 > (rows or 0)
    common = repeated.where(frequent).select("content", F.col("original").alias("common"), F.lit(True).alias("is_common"))
    rare = repeated.where(~frequent).select(F.col("content").alias("place"), F.col("original").alias("rare"))
    spread = F.when(F.col("is_common"), F.concat_ws(":", "content", "page_id", "url")).otherwise(F.col("content"))
    placed = pages.join(F.broadcast(common), "content", "left").withColumn("place", spread).repartition(archives, "place")
    return placed.join(rare.hint("shuffle_hash"), "place", "left").withColumn("original", F.coalesce("common", "rare"))


def _record(page_id: Column, url: Column, captured_at: Column, payload: Column, original: Column) -> Column:
    """The WARC record of one page, without the two line breaks that end it."""
    revisit = original.isNotNull() & ~page_id.eqNullSafe(original)
    size = F.octet_length(payload).cast("string")
    response = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), size, F.lit(_BREAK * 2))
    block = F.when(revisit, response).otherwise(F.concat(response, payload))
    refers = F.concat(F.lit("WARC-Refers-To: <urn:page:"), original.cast("string"), F.lit(f">{_BREAK}WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest{_BREAK}"))
    return F.concat(
        F.lit(f"WARC/1.0{_BREAK}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{_BREAK}WARC-Record-ID: <urn:page:"),
        F.coalesce(page_id.cast("string"), F.lit("")),
        F.lit(f">{_BREAK}WARC-Date: "),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{_BREAK}WARC-Target-URI: "),
        # A line break in an address would end the header.
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7f]+", "%20"),
        F.lit(f"{_BREAK}WARC-Payload-Digest: sha1:"),
        base32_sha1(payload),
        F.lit(_BREAK),
        F.when(revisit, refers).otherwise(F.lit("")),
        F.lit(f"Content-Type: application/http;msgtype=response{_BREAK}Content-Length: "),
        F.octet_length(block).cast("string"),
        F.lit(_BREAK * 2),
        block,
    )


def write_archives(pages: DataFrame, folder: str, captured_at: Column) -> None:
    """Write a WARC record for every row of ``pages`` (``page_id, url, html``) to new archives in ``folder``, each compressed as a whole.

    Null html is an empty payload. Of pages with equal payloads the one with the
    smallest page_id is the response and the others revisit it. Rows that share
    that page_id are all responses; so are rows without page_id, unless another
    page holds their payload.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("payload"), captured_at.cast("timestamp").alias("at"))
    found = _with_originals(rows)
    record = _record(F.col("page_id"), F.col("url"), F.col("at"), F.col("payload"), F.col("original"))
    found.select(record.alias("value")).write.option("lineSep", _BREAK * 2).text(folder, compression="gzip")


def url_key(url: str) -> str:
    """An address with its host reversed, such as ``org,example)/path?query``, so that sites sort together."""
    rest = url.split("://", 1)[-1].split("#", 1)[0]
    cut = min((rest.find(c) for c in "/?" if c in rest), default=len(rest))
    host = rest[:cut].rsplit("@", 1)[-1].lower().removeprefix("www.")
    name, _, port = host.partition(":")
    return ",".join(reversed(name.split("."))) + (f":{port}" if port not in ("", "80", "443") else "") + ")" + (rest[cut:] or "/")


def _headers(lines: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in lines.decode("utf-8", "replace").split(_BREAK)[1:])


def read_records(archive: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """Offset, WARC headers, HTTP headers and payload of every record of an archive that is no longer compressed."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        headers = _headers(archive[at:end])
        stop = end + 4 + int(headers["Content-Length"])
        body = archive.index(b"\r\n\r\n", end + 4) + 4
        yield at, headers, _headers(archive[end + 4 : body - 4]), archive[body:stop]
        at = stop + 4


def _page_number(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _captures(archive: bytes, path: str) -> list[dict]:
    """What an archive holds, one entry for each record, in the order of its run."""
    found = []
    for at, warc, http, payload in read_records(archive):
        kind, digest = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"{path}: the record at byte {at} doesn't match its digest")
        url = warc["WARC-Target-URI"]
        refers = _page_number(warc["WARC-Refers-To"]) if kind == "revisit" else None
        values = (url_key(url), warc["WARC-Date"], _page_number(warc["WARC-Record-ID"]), url, kind, refers, digest, int(http["Content-Length"]), path, at)
        found.append(dict(zip((name for name, _ in _FIELDS), values, strict=True)))
    return sorted(found, key=_place)


def _place(capture: dict) -> tuple:
    return tuple(_NO_ID if capture[name] is None else capture[name] for name in _ORDER)


def index_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each archive in ``folder``: its captures, sorted by address, time and page_id."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                yield _as_batch([_captures(gzip.decompress(content.as_py()), path.as_py())])

    return files.mapInArrow(run, _RUN)


def _as_batch(runs: list[list[dict]], **columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({**columns, "captures": pa.array(runs, pa.list_(_STRUCT))})


def merged(runs: list[list], key: Callable[[object], tuple]) -> Iterator:
    """Merge sorted lists with a tree of losers: each row costs one comparison for each level of the tree."""
    count = len(runs)
    taken = [0] * count

    def head(run: int) -> tuple:
        return (0, key(runs[run][taken[run]])) if taken[run] < len(runs[run]) else (1,)

    heads = [head(run) for run in range(count)]
    winners, losers = [0] * count + list(range(count)), [0] * count
    for node in range(count - 1, 0, -1):
        first, second = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (second, first) if heads[second] < heads[first] else (first, second)
    best = winners[1] if count else 0
    while count and heads[best][0] == 0:
        yield runs[best][taken[best]]
        taken[best] += 1
        heads[best] = head(best)
        node = (best + count) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _boundaries(runs: DataFrame, segment_rows: int) -> list[tuple]:
    """Keys that cut all captures into ranges of about ``segment_rows``; one key for each range but the first."""
    count = runs.agg(F.sum(F.size("captures"))).first()[0] or 0
    segments = -(-count // segment_rows)
    if segments < 2:
        return []
    captures = runs.select(F.inline("captures")).withColumn("page_id", F.coalesce("page_id", F.lit(_NO_ID))).select(*_ORDER)
    some = captures.where(F.pmod(F.xxhash64("archive", "record_offset"), F.lit(max(1, count // (segments * _SAMPLES)))) == 0)
    firsts = some.repartitionByRange(segments, *_ORDER).groupBy(F.spark_partition_id()).agg(F.min(F.struct(*_ORDER)).alias("first"))
    return sorted(tuple(row["first"]) for row in firsts.collect())[1:]


def merge_runs(runs: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """All captures of ``runs`` in one order: by ``segment``, then ``position`` in it.

    Boundaries may lie between two captures of one address, so a page captured
    very often doesn't burden a single task.
    """
    bounds = _boundaries(runs, segment_rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.column("captures").to_pylist():
                parts: dict[int, list] = {}
                for capture in run:
                    parts.setdefault(bisect_right(bounds, _place(capture)), []).append(capture)
                yield _as_batch(list(parts.values()), segment=pa.array(list(parts), pa.int64()))

    def merge(part: pa.Table) -> pa.Table:
        rows = list(merged(part.column("captures").to_pylist(), _place))
        out = pa.Table.from_pylist(rows, pa.schema(list(_STRUCT)))
        return out.add_column(0, "position", pa.array(range(1, len(rows) + 1), pa.int64())).add_column(0, "segment", pa.array([part.column("segment")[0].as_py()] * len(rows), pa.int64()))

    parts = runs.mapInArrow(cut, f"segment long, {_RUN}")
    return parts.groupBy("segment").applyInArrow(merge, f"segment long, position long, {_CAPTURE}")


def archive_pages(pages: DataFrame, folder: str, captured_at: Column) -> DataFrame:
    """Write ``pages`` to WARC archives in ``folder``, read these back, and return the merged index of all captures."""
    write_archives(pages, folder, captured_at)
    return merge_runs(cut_lineage(index_runs(pages.sparkSession, folder)))


def page_captures(spark: SparkSession, dataset_root: str, crawled_at: str = "2026-01-01 00:00:00") -> DataFrame:
    """Archive all ``pages`` as of one crawl, whose time the table doesn't give, and list what the archives hold."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    pages = spark.read.parquet(f"{dataset_root}/pages.parquet")
    captures = archive_pages(pages, new_run_dir(spark, "archives"), F.lit(crawled_at))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "segment", "position")
