import math
import random
import zlib

from pyspark.sql import functions as F

from clubhouse.llm import topk, warc
from clubhouse.session import new_output_dir


def test_top_k_equals_a_full_scan(spark):
    rng = random.Random(8)
    vectors = {i: [rng.gauss(0, 1) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 340)} | {340: [0.0] * 6, 350: [1.0, 2.0]}
    odd = [(None, [1.0] * 6), (360, None), (370, [1.0, None]), (380, [math.nan] * 6), (390, [math.inf] * 6), (10, vectors[10])]
    table = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, rank int")
    whole = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in table.where("vec_id <= 350").collect()}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    for blocks in ({}, {"block_rows": 100, "block_queries": 9}):
        found = topk.top_k(table, "vec_id % 10 = 0", **blocks).collect()
        assert sorted(map(tuple, found)) == sorted(expected)
    assert topk.top_k(table.limit(0), "vec_id % 10 = 0").count() == 0
    assert topk.top_k(table.where("vec_id = 10"), "vec_id % 10 = 0").count() == 0


def test_archives_give_every_page_back(spark, monkeypatch):
    monkeypatch.setattr(warc, "_LINES_PER_BLOCK", 7)
    pages = [(i, f"http://www.h{i % 5}.example.com:80/p?q={i}", f"<p>é {i % 60}</p>", 1) for i in range(200)]
    pages += [(300, None, None, 1), (301, "no address", "", 1), (302, "http://a\r\nb/", "x" * 100_000, 1), (199, pages[199][1], "<p>é 19</p>", 1)]
    pages += [(None, "http://h1.example.com/", "alone", 1), (None, "http://h1.example.com/", "<p>é 3</p>", 1)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, key int").repartition(3)
    largest = {}
    for page_id, _, html, _ in pages:
        if page_id is not None:
            largest[html or ""] = max(page_id, largest.get(html or "", 0))
    expected = []
    for page_id, _, html, _ in pages:
        payload, target = (html or "").encode(), largest.get(html or "")
        revisit = target is not None and target != page_id
        expected.append((page_id, len(payload), warc.payload_digest(payload), "revisit" if revisit else "response", target if revisit else None, None if revisit else payload))
    found = [tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in warc.archive_and_read(table).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert warc.archive_and_read(table.limit(0)).count() == 0


def test_lookup_of_single_captures(spark):
    pages = spark.createDataFrame([(i, f"https://Sub.Example.org/{i}", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    folder = new_output_dir(spark, "warc-test")
    parts = warc.write_archive(pages, folder)
    asked = spark.createDataFrame([("https://sub.example.org/7", 7), ("https://sub.example.org/7", 8), ("http://zzz/", 1), ("", 0)], "url string, page_id long")
    found = warc.read_captures(asked.select(warc.capture_key(F.col("url"), F.col("page_id")).alias("key")), parts, folder).collect()
    assert [(r.key, r.page_id, bytes(r.payload)) for r in found] == [("org,example,sub)/7 00000000000000000007", 7, b"page 7")]


def test_records_are_readable_members():
    member = warc.record(5, "http://x/", b"body", None, "2024-01-01T00:00:00Z")
    text = zlib.decompress(member, 31)
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response") and text.endswith(b"\r\n\r\nbody\r\n\r\n")
