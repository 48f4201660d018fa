"""Reading the listing and landing tables from folders, catalogs and databases, and conforming loosely typed copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from ..markets import Market
from ..schemas import table_schema
from .published import published_versions, read_version


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class MissingTableError(LookupError):
    """Raised when a table that a job can't do without doesn't exist."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table of a tables folder: its newest published version, or the plain Parquet table."""
    versions = published_versions(spark, tables_dir, name)
    return read_version(spark, versions[-1]) if versions else spark.read.parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True if a path exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_listings(
    spark: SparkSession, tables_dir: str, m: Market, missing_ok: bool = False
) -> DataFrame:
    """Scan a market's listing table; with ``missing_ok`` an absent table reads as empty."""
    there = published_versions(spark, tables_dir, m.table) or table_exists(spark, table_path(tables_dir, m.table))
    if missing_ok and not there:
        return spark.createDataFrame([], table_schema(m))
    return read_table(spark, tables_dir, m.table)


def catalog_listings(spark: SparkSession, name: str, m: Market, missing_ok: bool = False) -> DataFrame:
    """A market's listing table by its name in the session's catalog; with ``missing_ok`` an absent one reads as empty."""
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if missing_ok:
        return spark.createDataFrame([], table_schema(m))
    raise MissingTableError(f"the catalog has no table {name!r} for the {m.name} market")


def database_table(
    spark: SparkSession, url: str, table: str, lowest: int, highest: int, parts: int = 32, column: str = "hash_id",
    **options: str,
) -> DataFrame:
    """A table read over JDBC in ``parts`` ranges of a number column at once.

    ``lowest`` and ``highest`` say how the ranges are cut; rows beyond them are
    read too. ``options`` go to the connection: user, password, driver.
    """
    cut = {"partitionColumn": column, "lowerBound": lowest, "upperBound": highest, "numPartitions": parts}
    return spark.read.format("jdbc").options(url=url, dbtable=table, **cut, **options).load()


def _conform_column(c: Column, src: DataType, dst: DataType) -> Column:
    """Cast one column to its table type; values that do not cast become NULL."""
    if src == dst:
        return c
    if isinstance(dst, ArrayType):
        # Array columns of a loose copy arrive as JSON text.
        text = c.cast("string")
        return F.from_json(text, dst)
    if dst.typeName() == "boolean" and src.typeName() in ("integer", "long", "short", "byte", "double"):
        return F.when(c.isNull(), None).otherwise(c != 0)
    return c.try_cast(dst)


def conform(df: DataFrame, m: Market) -> DataFrame:
    """Restore a market's exact table schema from a loosely typed copy.

    Columns are matched by name and cast back to their table type, JSON array
    text becomes arrays, a value that cannot be cast becomes NULL, a missing
    currency becomes 'CZK' and missing first/last-seen times become the current
    time. Columns the copy lacks come back as NULL.
    """
    schema = table_schema(m)
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = _conform_column(F.col(f.name), present[f.name], f.dataType)
        else:
            c = F.lit(None).cast(f.dataType)
        if f.name == "currency":
            c = F.coalesce(c, F.lit("CZK"))
        elif f.name in ("scraped_at", "updated_at"):
            c = F.coalesce(c, F.localtimestamp())
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)
