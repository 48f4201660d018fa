"""Copy, export and conform jobs for the listing tables.

Targets are folders under a fresh workspace folder of each run; a caller who
copies to another store passes its own ``Target`` to the operators in
``bytovka.sources.copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..markets import MARKETS, RENT, Market
from ..operators.analytics import union_all
from ..schemas import table_schema
from ..sources import copies as cp
from ..sources.tables import conform, read_listings
from .workspace import new_run_dir


def _listings(spark: SparkSession, tables_dir: str, m: Market) -> DataFrame:
    return read_listings(spark, tables_dir, m, missing_ok=(m is RENT))


def copy_tables(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Copy both listing tables in full (replace mode) and compare counts."""
    root = target_root or new_run_dir(spark, "copies")
    pairs = []
    for m in MARKETS:
        source = _listings(spark, tables_dir, m)
        target = cp.Target(f"{root}/{m.table}")
        cp.write_copy(source, target, mode="overwrite")
        pairs.append((m.table, source, cp.read_copy(spark, target, m), None))
    return cp.reconcile_counts(pairs).drop("prior_rows")


def append_and_reconcile(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Append both tables to targets that already hold one copy; check against the prior count."""
    root = target_root or new_run_dir(spark, "copies")
    pairs = []
    for m in MARKETS:
        source = _listings(spark, tables_dir, m)
        target = cp.Target(f"{root}/{m.table}")
        cp.write_copy(source, target, mode="overwrite")
        prior_rows = cp.read_copy(spark, target, m).count()
        cp.write_copy(source, target, mode="append")
        prior = spark.createDataFrame([(prior_rows,)], "rows bigint")
        pairs.append((m.table, source, cp.read_copy(spark, target, m), prior))
    return cp.reconcile_counts(pairs)


def export_tables(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Export both tables as JSON record files; count records and files written."""
    root = target_root or new_run_dir(spark, "exports")
    rows = []
    for m in MARKETS:
        path = f"{root}/{m.table}"
        cp.export_records(_listings(spark, tables_dir, m), path)
        back = (
            spark.read.schema(table_schema(m))
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path)
        )
        rows.append(back.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(m.table).alias("table_name"), "records",
            F.lit(cp.count_files(spark, path)).cast("bigint").alias("files")))
    return union_all(rows)


def conform_round_trip(spark: SparkSession, tables_dir: str, target_root: str | None = None) -> DataFrame:
    """Write a loosely typed copy of each table, read it back, conform it and
    count the rows equal to the original in every column."""
    root = target_root or new_run_dir(spark, "loose")
    rows = []
    for m in MARKETS:
        original = _listings(spark, tables_dir, m)
        path = f"{root}/{m.table}"
        cp.loosen(original).write.mode("errorifexists").parquet(path)
        restored = conform(spark.read.parquet(path), m)
        rows.append(cp.equal_rows(original, restored).select(F.lit(m.table).alias("table_name"), "rows", "equal_rows"))
    return union_all(rows)
