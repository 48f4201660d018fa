"""Archives give back what went in, and their indexes merge into one order."""

from __future__ import annotations

import base64
import hashlib
import random

from pyspark.sql import functions as F

from bytovka.llm.warc import ORDER, capture_histories, index_archives, merge_runs, url_key, write_captures


def archive(spark, tmp_path, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_captures(pages, f"file://{tmp_path}/warc", F.timestamp_seconds(F.lit(0) - F.col("page_id")))
    runs = index_archives(spark, f"file://{tmp_path}/warc", f"file://{tmp_path}/index")
    return capture_histories(runs, range_rows=5).collect()


def test_round_trip_with_copies_and_odd_payloads(spark, tmp_path):
    html = ["a", None, "", "é\r\n\r\nWARC/1.1\r\n", "a", "a", "x" * 300_000, "\r\n\r\n", "", "b\r\n"]
    rows = [(i, f"http://h{i % 3}.example/{i % 2}" if i else None, t, "x") for i, t in enumerate(html)]
    found = {r.page_id: r for r in archive(spark, tmp_path, rows)}
    assert sorted(found) == list(range(len(html)))
    last = {t or "": i for i, t in enumerate(html)}
    for i, t in enumerate(html):
        r, data = found[i], (t or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        expected = ("response", None) if last[t or ""] == i else ("revisit", last[t or ""])
        assert (r.record_type, r.refers_to) == expected


def test_histories_are_in_one_order(spark, tmp_path):
    rows = [(i, f"https://www.h{i % 7}.example/p", f"page {i}", "x") for i in range(200)]
    found = archive(spark, tmp_path, rows)
    keys = [tuple(r[c] for c in ORDER) for r in found]
    assert keys == sorted(keys) and len(keys) == 200


def test_empty_table(spark, tmp_path):
    assert archive(spark, tmp_path, []) == []


def test_url_key_reverses_the_host(spark):
    (r,) = spark.range(1).select(url_key(F.lit("https://www.News.Example.org:80/A?b=1")).alias("k")).collect()
    assert r.k == "org,example,news):80/a?b=1"


def test_loser_tree_equals_a_sort():
    draw = random.Random(5)
    for k in (0, 1, 2, 3, 7, 16):
        runs = [sorted((draw.randrange(9), i, j) for j in range(draw.randrange(12))) for i in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)
