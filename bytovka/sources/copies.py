"""Copying listing tables to a second store, exporting JSON records, and checking copies.

Targets and connection settings always come from the caller. A target is a
folder (Parquet), or a JDBC table when ``jdbc`` settings are given. Targets
without array types get arrays as JSON text, which ``conform`` turns back.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DecimalType, TimestampNTZType, TimestampType

from ..markets import Market
from ..operators.util import attach_row
from .tables import conform

BATCH_ROWS = 500


@dataclass(frozen=True)
class Target:
    """Where a copy goes: a folder, or a JDBC table with its connection settings."""

    location: str
    jdbc_url: str | None = None
    properties: dict = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.jdbc_url is not None


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Encode array columns as JSON text for stores without array types."""
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_copy(df: DataFrame, target: Target, mode: str = "overwrite") -> None:
    """Write a whole table to a target in batches of at most 500 rows.

    ``mode`` is 'overwrite' (replace; an empty source still replaces) or 'append'.
    """
    if target.is_jdbc:
        props = dict(target.properties)
        props.setdefault("batchsize", str(BATCH_ROWS))
        arrays_as_json(df).write.mode(mode).jdbc(target.jdbc_url, target.location, properties=props)
    else:
        df.write.mode(mode).option("maxRecordsPerFile", BATCH_ROWS).parquet(target.location)


def read_copy(spark: SparkSession, target: Target, m: Market) -> DataFrame:
    """Read a copy back with the table's exact schema."""
    if target.is_jdbc:
        raw = spark.read.jdbc(target.jdbc_url, target.location, properties=dict(target.properties))
        return conform(raw, m)
    return spark.read.parquet(target.location)


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def reconcile_counts(pairs: list[tuple[str, DataFrame, DataFrame, DataFrame | None]]) -> DataFrame:
    """Source and target counts per table, a match flag, and an 'all' row.

    Each pair is (table name, source, target read back, prior-count frame or
    None). With a prior count, a table matches when target = prior + source;
    without one, when target = source. The 'all' row sums the counts and
    matches only if every table does.
    """
    rows = []
    for name, source, target, prior in pairs:
        r = attach_row(count_rows(source).withColumnRenamed("rows", "source_rows"),
                       count_rows(target).withColumnRenamed("rows", "target_rows"))
        if prior is not None:
            r = attach_row(r, prior.withColumnRenamed("rows", "prior_rows"))
        else:
            r = r.withColumn("prior_rows", F.lit(0).cast("bigint"))
        rows.append(r.select(F.lit(name).alias("table_name"), "prior_rows", "source_rows", "target_rows"))
    per = rows[0]
    for r in rows[1:]:
        per = per.unionByName(r)
    per = per.withColumn("match", F.col("target_rows") == F.col("prior_rows") + F.col("source_rows"))
    total = per.agg(
        F.lit("all").alias("table_name"),
        F.sum("prior_rows").alias("prior_rows"),
        F.sum("source_rows").alias("source_rows"),
        F.sum("target_rows").alias("target_rows"),
        F.bool_and("match").alias("match"),
    )
    return per.unionByName(total)


def preview_copy(df: DataFrame, m: Market, n: int = 3) -> DataFrame:
    """Dry run of a copy: row and column count and the n smallest ids. Writes nothing."""
    sample = (
        df.select("hash_id", "title", F.col(m.target).alias("target"), "district")
        .orderBy("hash_id")
        .limit(n)
    )
    counted = attach_row(sample, count_rows(df).withColumnRenamed("rows", "row_count"))
    return counted.select(
        F.lit(m.table).alias("table_name"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        "hash_id",
        "title",
        "target",
        "district",
    )


def export_records(df: DataFrame, path: str) -> None:
    """Write JSON records: every column present (NULL as null), ISO-8601
    timestamps, arrays as arrays, decimals as numbers, at most 500 per file."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .option("maxRecordsPerFile", BATCH_ROWS)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .json(path)
    )


def count_files(spark: SparkSession, path: str, suffix: str = ".json") -> int:
    """Number of data files a writer left in a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(1 for s in fs.listStatus(hpath) if s.getPath().getName().endswith(suffix))


def loosen(df: DataFrame) -> DataFrame:
    """A loosely typed stand-in of a listing table, as a store without rich types keeps it.

    Booleans become 0/1 integers, arrays JSON text, ``seller_id`` a double,
    decimals and timestamps text, ``currency`` NULL, and the column order is reversed.
    """
    cols = []
    for f in reversed(df.schema.fields):
        c = F.col(f.name)
        if f.name == "currency":
            c = F.lit(None).cast("string")
        elif f.name == "seller_id":
            c = c.cast("double")
        elif isinstance(f.dataType, BooleanType):
            c = c.cast("int")
        elif isinstance(f.dataType, ArrayType):
            c = F.to_json(c)
        elif isinstance(f.dataType, (DecimalType, TimestampNTZType, TimestampType)):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def equal_rows(original: DataFrame, restored: DataFrame, key: str = "hash_id") -> DataFrame:
    """Row count of ``original`` and how many rows ``restored`` reproduces exactly."""
    names = original.columns
    o = original.select(*[F.col(c).alias(f"o_{c}") for c in names])
    r = restored.select(*[F.col(c).alias(f"r_{c}") for c in names])
    j = o.join(r, F.col(f"o_{key}") == F.col(f"r_{key}"), "left")
    same = F.lit(True)
    for c in names:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"r_{c}"))
    return j.agg(F.count(F.lit(1)).alias("rows"), F.count_if(same).alias("equal_rows"))
