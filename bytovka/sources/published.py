"""Tables in published versions: a complete snapshot becomes the current table in one step.

A version is a folder of its own, written whole, and Spark marks it complete
last. Readers take the newest complete one, so a failed or running job never
shows, and the versions before it stay as they are.

Where many versions follow each other and each changes few rows, a version holds
its changed rows only. They go on from a start, the table before the first of
them, and every row says which version replaces it, so each version can still be
read whole and no row is written again while it stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: In a start and in changes: number of the version that replaces the row, null if none does.
UNTIL = "replaced_by"


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().toString() for f in found or [])


def published_versions(spark: SparkSession, tables_dir: str, name: str) -> list[str]:
    """Complete versions of a table, oldest first; none where the table is a plain one."""
    marks = _folders(spark, f"{tables_dir.rstrip('/')}/{name}/version=*/_SUCCESS")
    return [mark.removesuffix("/_SUCCESS") for mark in marks]


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def next_version(spark: SparkSession, tables_dir: str, name: str) -> int:
    """Number of a table's next version; those of failed versions are not used again."""
    taken = _folders(spark, f"{tables_dir.rstrip('/')}/{name}/{{start,version}}=*")
    return max(map(_number, taken), default=0) + 1


def publish(table: DataFrame, tables_dir: str, name: str) -> str:
    """Write ``table`` as the next version and return its folder.

    ``table`` may be computed from the current version. Two jobs that publish
    one table at the same time get the same number, and the later one fails.
    """
    folder = f"{tables_dir.rstrip('/')}/{name}/version={next_version(table.sparkSession, tables_dir, name):09d}"
    table.write.mode("errorifexists").parquet(folder)
    return folder


def read_version(spark: SparkSession, version: str) -> DataFrame:
    """The whole table as of a folder that ``published_versions`` returned."""
    # Spark writes a file for a whole table even if it is empty; changes lie in folders by the version that replaces them.
    if _folders(spark, f"{version}/*.parquet"):
        return spark.read.parquet(version)
    root, number = version.rsplit("/", 1)[0], _number(version)
    start = [s for s in _folders(spark, f"{root}/start=*") if _number(s) <= number][-1]
    marks = _folders(spark, f"{root}/version=*/_SUCCESS")
    changes = [v for v in (mark.removesuffix("/_SUCCESS") for mark in marks) if _number(start) <= _number(v) <= number]
    rows = spark.read.option("recursiveFileLookup", True).parquet(start, *changes)
    return rows.where(F.col(UNTIL).isNull() | (F.col(UNTIL) > number)).drop(UNTIL)


class ChangeLog:
    """Publishes versions of a table that hold only the rows they change.

    ``start`` is the table before version ``first``. It and all changes carry
    ``UNTIL``, so the rows that a version replaces lie in folders of their own.
    """

    def __init__(self, start: DataFrame, tables_dir: str, name: str, first: int):
        self.spark, self.root = start.sparkSession, f"{tables_dir.rstrip('/')}/{name}"
        self.columns = start.drop(UNTIL).schema
        self.replaced: dict[int, list[str]] = {}
        folder = f"{self.root}/start={first:09d}"
        self._write(start, f"{folder}/rows")
        # A file without rows, which keeps the columns of a table that has none.
        start.limit(0).write.parquet(f"{folder}/columns")

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.withColumn("until", F.col(UNTIL)).write.mode("errorifexists").partitionBy("until").parquet(folder)
        for part in _folders(self.spark, f"{folder}/until=[0-9]*"):
            self.replaced.setdefault(_number(part), []).append(part)

    def rows_replaced_by(self, version: int) -> DataFrame:
        """Rows of the table published last that ``version`` will replace."""
        folders = self.replaced.get(version)
        return self.spark.read.schema(self.columns).parquet(*folders) if folders else self.spark.createDataFrame([], self.columns)

    def publish(self, changes: DataFrame, version: int) -> None:
        """Publish ``version``: the one before it with ``changes`` in place of the rows that it replaces."""
        self._write(changes, f"{self.root}/version={version:09d}")
