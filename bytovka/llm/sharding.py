"""Histogram sort: cut a keyed table into shards of near-equal bytes with one exchange of its rows.

The splitters come first. Every round counts the exact bytes and rows below a
grid of candidate key boundaries, in one small aggregate over all partitions,
and refines the grid only around the splitters that still miss the tolerance.
The rows themselves move once, when they are sorted within their key range.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Keys are non-negative 63-bit integers; a round resolves this many more bits of them.
KEY_BITS = 63
FIRST_BITS = 12
NEXT_BITS = 9


@dataclass(frozen=True)
class Cut:
    """A boundary: keys below ``key`` hold ``bytes_below`` bytes in ``rows_below`` rows."""

    key: int
    bytes_below: int
    rows_below: int


def text_key(text: Column, row_id: Column) -> Column:
    """Key that puts equal texts next to each other and spreads the copies of one text by row id."""
    group = F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit(0x7FFFFFFF))
    return F.shiftleft(group, 32).bitwiseOR(F.xxhash64(row_id).bitwiseAND(F.lit(0xFFFFFFFF)))


def _histogram(keyed: DataFrame, shift: int, parents: list[int] | None, parent_shift: int) -> list[tuple]:
    rows = keyed
    if parents is not None:
        rows = keyed.filter(F.shiftright("key", parent_shift).isin(parents))
    counted = rows.groupBy(F.shiftright("key", shift).alias("bin")).agg(
        F.sum("weight").alias("bytes"), F.count("*").alias("rows")
    )
    return sorted(tuple(r) for r in counted.collect())


def _boundaries(bins: list[tuple], shift: int, start: Cut) -> list[Cut]:
    """Cumulative counts at the end of every bin, from the counts below the first."""
    cuts, size, rows = [start], start.bytes_below, start.rows_below
    for b, n_bytes, n_rows in bins:
        size, rows = size + n_bytes, rows + n_rows
        cuts.append(Cut((b + 1) << shift, size, rows))
    return cuts


def find_splitters(keyed: DataFrame, n_parts: int | None, tolerance: float, part_bytes: int = 0, multiple: int = 1):
    """Exact splitters of ``keyed`` (key, weight) into equal weights.

    With ``n_parts`` unset, their number is the least multiple of ``multiple``
    that keeps a part under ``part_bytes``. A splitter is accepted at the first
    resolution where its weight is within ``tolerance`` of a part's ideal
    weight; what no boundary can meet gets the nearest one. Only bin counts
    reach the driver: at most 2^12 in the first round, then at most 2^9 for
    each open splitter. Returns the cuts, the first at key 0.
    """
    shift = KEY_BITS - FIRST_BITS
    bins = _histogram(keyed, shift, None, 0)
    grids = {0: _boundaries(bins, shift, Cut(0, 0, 0))}
    total = grids[0][-1].bytes_below
    if n_parts is None:
        n_parts = multiple * max(1, -(-total // (multiple * part_bytes)))
    found = [Cut(0, 0, 0)] + [None] * (n_parts - 1)
    open_in = dict.fromkeys(range(1, n_parts), 0)
    while open_in:
        parents: dict[int, Cut] = {}
        inside = {}
        for j, grid_id in open_in.items():
            cuts, target = grids[grid_id], total * j / n_parts
            at = bisect_left([c.bytes_below for c in cuts], target)
            above = cuts[min(at, len(cuts) - 1)]
            below = cuts[max(0, at - 1)]
            near = min(below, above, key=lambda c: abs(c.bytes_below - target))
            if shift == 0 or abs(near.bytes_below - target) <= tolerance * total / n_parts:
                found[j] = near
            else:
                bin_id = (above.key >> shift) - 1
                parents[bin_id] = Cut(bin_id << shift, below.bytes_below, below.rows_below)
                inside[j] = bin_id
        open_in = inside
        if not open_in:
            break
        parent_shift, shift = shift, max(0, shift - NEXT_BITS)
        finer: dict[int, list[tuple]] = {p: [] for p in parents}
        for row in _histogram(keyed, shift, sorted(parents), parent_shift):
            finer[row[0] >> (parent_shift - shift)].append(row)
        grids = {p: _boundaries(rows, shift, parents[p]) for p, rows in finer.items()}
    return found


def shard_by_bytes(
    docs: DataFrame,
    n_shards: int,
    key: Column,
    weight: Column,
    order: list[str],
    tolerance: float = 0.001,
    range_bytes: int = 256 << 20,
) -> DataFrame:
    """Number the rows of ``docs`` by shard and by place in the shard.

    ``key`` is a non-negative bigint that the shards follow in order, ``weight``
    the bytes a row counts for. Adds ``shard`` (0 to ``n_shards`` - 1) and
    ``slot`` (gapless from 0, in key order, ties by ``order``); input columns of
    these names are replaced. Shards differ from equal bytes by ``tolerance`` at
    most, or by the rows of one key. A shard larger than ``range_bytes`` is
    sorted in several ranges by several tasks; the counts below each splitter
    give the slot at which a range starts. An empty table gives no rows.
    """
    docs = docs.drop("shard", "slot")
    keyed = docs.select(key.alias("key"), weight.cast("long").alias("weight")).persist()
    cuts = find_splitters(keyed, None, tolerance, range_bytes, n_shards)
    keyed.unpersist()
    per_shard = len(cuts) // n_shards
    # Looked up by the key's leading bits: one row for each of 2^12 prefixes, whatever the data.
    shift = KEY_BITS - FIRST_BITS
    spark, keys = docs.sparkSession, [c.key for c in cuts]
    lookup, at = [], 0
    for prefix in range(1 << FIRST_BITS):
        first = at
        while at < len(keys) and keys[at] < (prefix + 1) << shift:
            at += 1
        lookup.append((prefix, first, keys[first:at]))
    prefixes = spark.createDataFrame(lookup, "_prefix long, _before int, _cuts array<long>")
    starts = F.array(*[F.lit(c.rows_below - cuts[i - i % per_shard].rows_below) for i, c in enumerate(cuts)])
    ranged = (
        docs.withColumn("_key", key)
        .withColumn("_prefix", F.shiftright("_key", shift))
        .join(F.broadcast(prefixes), "_prefix")
        .withColumn("_range", F.col("_before") + F.size(F.filter("_cuts", lambda c: c <= F.col("_key"))) - 1)
        .drop("_prefix", "_before", "_cuts")
    )
    in_range = Window.partitionBy("_range").orderBy("_key", *order)
    return (
        ranged.withColumn("_row", F.row_number().over(in_range))
        .withColumn("shard", F.floor(F.col("_range") / per_shard).cast("int"))
        .withColumn("slot", F.element_at(starts, F.col("_range") + 1) + F.col("_row") - 1)
        .drop("_key", "_range", "_row")
    )
