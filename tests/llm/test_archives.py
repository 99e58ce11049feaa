import gzip
import random
from base64 import b32encode
from hashlib import sha1

from pyspark.sql import functions as F

from fleetrisk.llm import archives

PAGES = [
    (7, "http://www.shop.example/a", "<p>same</p>", "2026-01-03 00:00:00"),
    (3, "http://shop.example/a", "<p>same</p>", "2026-01-01 00:00:00"),
    (9, "https://shop.example/a", "<p>same</p>", "2026-01-02 00:00:00"),
    (None, "http://shop.example/b", "<p>same</p>", "2026-01-02 00:00:00"),
    (None, None, "<p>nobody else's</p>", "2026-01-02 00:00:00"),
    (4, None, None, "2026-01-02 00:00:00"),
    (5, "http://bad.example/\r\nX-Header: 1", "", "2026-01-02 00:00:00"),
    (6, "http://quotes.example/", "a\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nb", "2026-01-02 00:00:00"),
    (8, "http://long.example/", "ünï" * 200_000, "2026-01-02 00:00:00"),
    (8, "http://long.example/", "ünï" * 200_000, "2026-01-02 00:00:00"),
]


def table(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, at string").withColumn("original", F.lit("x")).withColumn("payload", F.lit(1))


def test_archives_hold_every_page_and_refer_copies_to_the_first(spark, tmp_path):
    rows = archives.archive_pages(table(spark, PAGES), f"{tmp_path}/new", F.col("at")).collect()
    kinds = sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in rows), key=str)
    assert kinds == sorted(
        [(3, "response", None), (7, "revisit", 3), (9, "revisit", 3), (0, "revisit", 3), (0, "response", None), (4, "response", None)]
        + [(5, "revisit", 4), (6, "response", None), (8, "response", None), (8, "response", None)],
        key=str,
    )
    for row in rows:
        payloads = {(html or "").encode() for page_id, _, html, _ in PAGES if page_id == row.page_id}
        assert (row.payload_digest, row.payload_bytes) in {(b32encode(sha1(p).digest()).decode(), len(p)) for p in payloads}


def test_payloads_are_read_back_as_written(spark, tmp_path):
    archives.write_archives(table(spark, PAGES), f"{tmp_path}/new", F.col("at"))
    held = [r for f in (tmp_path / "new").glob("part-*") for r in archives.read_records(gzip.decompress(f.read_bytes()))]
    read = {warc["WARC-Record-ID"]: payload for _, warc, _, payload in held if warc["WARC-Type"] == "response"}
    assert read["<urn:page:6>"] == PAGES[7][2].encode() and read["<urn:page:8>"] == PAGES[8][2].encode()


def test_segments_keep_the_captures_of_an_address_in_order(spark, tmp_path):
    rng = random.Random(5)
    rows = [(k, f"http://site{rng.choice([1, 1, 1, k % 9])}.example/", f"text {k % 70}", f"2026-01-0{rng.randint(1, 9)} 00:00:00") for k in range(400)]
    archives.write_archives(table(spark, rows), f"{tmp_path}/new", F.col("at"))
    merged = archives.merge_runs(archives.index_runs(spark, f"{tmp_path}/new"), segment_rows=50).orderBy("segment", "position").collect()
    assert len({r.segment for r in merged}) > 4
    assert [(r.url_key, r.captured_at, r.page_id) for r in merged] == sorted((archives.url_key(url), f"{at[:10]}T00:00:00Z", k) for k, url, _, at in rows)


def test_merging_equals_sorting():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted(rng.choices(range(20), k=rng.randint(0, 12))) for _ in range(count)]
        assert list(archives.merged(runs, lambda x: (x,))) == sorted(x for run in runs for x in run)


def test_an_empty_table_gives_an_empty_index(spark, tmp_path):
    assert archives.archive_pages(table(spark, []), f"{tmp_path}/new", F.col("at")).count() == 0
