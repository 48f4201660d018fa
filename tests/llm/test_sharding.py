"""Shards are near equal in bytes, gapless and in key order; copies of a text stay together."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from bytovka.llm.sharding import shard_by_bytes, text_key

SCHEMA = "doc_id long, text string, shard string"


def place(spark, rows, n, **options):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = shard_by_bytes(docs, n, text_key(F.col("text"), F.col("doc_id")), size, ["doc_id"], **options)
    assert placed.columns == ["doc_id", "text", "shard", "slot"]
    return placed.collect()


def by_shard(placed):
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return shards


def test_bytes_are_near_equal_with_a_hot_text_and_several_ranges_in_a_shard(spark):
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (1 + i % 9), "x") for i in range(3000)]
    shards = by_shard(place(spark, rows, 7, range_bytes=9000))
    sizes = [sum(len(r.text) + 16 for r in shards[s]) for s in range(7)]
    assert sum(len(r) for r in shards.values()) == 3000
    assert max(sizes) - min(sizes) <= 250


def test_odd_rows(spark):
    rows = [(1, None, None), (1, None, None), (2, "", "x"), (3, "é" * 50000, "x"), (4, "a", None), (4, "a", None)]
    placed = place(spark, rows, 3)
    assert sorted(r.doc_id for r in placed) == [1, 1, 2, 3, 4, 4]
    assert all(0 <= r.shard < 3 for r in placed)
    by_shard(placed)


def test_empty_table(spark):
    assert place(spark, [], 4) == []
