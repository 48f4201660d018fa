"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame, how: str = "left") -> DataFrame:
    """Attach the columns of a global aggregate (at most one row) to every row.

    The aggregate is broadcast: a global aggregate has one row whatever the
    input size, so the broadcast is bounded, and each row meets that single row.
    """
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    if how == "full":
        return left.join(right, on="_one", how="full").drop("_one")
    return left.join(F.broadcast(right), on="_one", how=how).drop("_one")
