"""Near copies by SimHash fingerprints, compared only around the anchor points of a covering code.

A fingerprint has two halves of 32 bits. Of two fingerprints that differ in at
most three bits, one half differs in at most one. The anchors of a half are the
words of a Hamming code for 31 bits, each with either value of the last bit: no
half is farther than one bit from an anchor. So a fingerprint has its home at
the nearest anchor and visits every anchor within one bit more, 17 at most, and
each link is found where one of its ends is at home.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..plans.workspace import new_run_dir
from .components import connect

SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Hashes whose bits are counted at a time.
BLOCK = 1 << 16
#: Most differing bits for which the anchors find every link.
MOST_BITS = 3
#: Fingerprints of each kind that are compared at once; larger anchors are split into cells.
CELL = 1024
#: A side of up to so many rows of a few numbers may be sent to every executor.
SMALL_ROWS = 1_000_000


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text's ``width``-word shingles, repeats included, as an unsigned number.

    A-Z count as a-z. Fewer words are one shingle; without words it is 0.
    """
    # Without an argument, split() parts bytes at the space and at the controls from tab to carriage return.
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(width)), strict=False) if len(words) >= width else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        some = hashes[at : at + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _visits(nodes: DataFrame) -> DataFrame:
    """The anchors that each fingerprint ``node`` visits, as (node, anchor, home).

    The bits of a half count from 1 to 31. The numbers of a code word's set bits
    add up to 0 without carrying; the sum of any other word names the bit, or
    pairs of bits, that lead to a code word.
    """
    halves = F.array(F.col("node").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned("node", 32))
    masks = [sum(1 << (bit - 1) for bit in range(1, 32) if bit >> k & 1) for k in range(5)]
    bits = [f"(bit_count(word & {mask}L) % 2) * {1 << k}" for k, mask in enumerate(masks)]
    words = nodes.select("node", F.posexplode(halves).alias("half", "word")).withColumn("sum", F.expr(" + ".join(bits)))

    def flipped(*places: str) -> str:  # place 0 stands for no bit
        return " ^ ".join(["word", *(f"shiftright(shiftleft(1L, {place}), 1)" for place in places)])

    home, pairs = flipped("sum"), "filter(sequence(1, 31), i -> i < (i ^ sum))"
    near = f"concat(array({home}, {home} ^ {1 << 31}L), transform({pairs}, i -> {flipped('i', '(i ^ sum)')}))"
    return words.select("node", "half", F.posexplode(F.expr(near)).alias("i", "code")).select(
        "node", F.expr("code + shiftleft(CAST(half AS LONG), 32)").alias("anchor"), F.expr("i = 0").alias("home")
    )


def _links(homes: np.ndarray, visitors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of an anchor, and the smallest one that each reaches through links between both kinds."""
    near = np.bitwise_count((homes[:, None] ^ visitors[None]).view(np.uint64)) <= bits
    of_home, of_visitor, top = homes.copy(), visitors.copy(), np.iinfo(np.int64).max
    while True:
        home = np.minimum(of_home, np.where(near, of_visitor, top).min(1))
        visitor = np.minimum(of_visitor, np.where(near, home[:, None], top).min(0))
        if (home == of_home).all() and (visitor == of_visitor).all():
            return np.concatenate([homes, visitors]), np.concatenate([home, visitor])
        of_home, of_visitor = home, visitor


def similar_fingerprints(nodes: DataFrame, folder: str, bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``node`` with up to ``bits`` differing bits.

    Links that others imply are left out. Work around one anchor grows with the
    product of its two kinds of fingerprints, dealt out in cells of fixed size.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"bits must be from 0 to {MOST_BITS}")
    spark = nodes.sparkSession
    visits = _visits(nodes)
    busy = visits.groupBy("anchor").agg(F.count("*").alias("n"), F.count_if("home").alias("homes")).filter("n > 1 and homes > 0")
    busy.write.parquet(f"{folder}/anchors")
    busy = spark.read.parquet(f"{folder}/anchors").select(
        "anchor", F.ceil(F.col("n") / CELL).alias("rows"), F.ceil(F.col("homes") / CELL).alias("columns")
    )
    met = visits.join(F.broadcast(busy) if busy.count() <= SMALL_ROWS else busy, "anchor")
    # Every visitor meets every home fingerprint in one cell.
    row, column = F.pmod(F.hash("node"), "rows"), F.pmod(F.hash("node"), "columns")
    every_row, every_column = (F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1)) for n in ("rows", "columns"))
    visiting = met.select("anchor", "node", F.lit(False).alias("home"), row.alias("row"), every_column.alias("column"))
    at_home = met.filter("home").select("anchor", "node", "home", every_row.alias("row"), column.alias("column"))
    cells = visiting.union(at_home).groupBy("anchor", "row", "column").agg(
        F.collect_list(F.when(F.col("home"), F.col("node"))).alias("homes"),
        F.collect_list(F.when(~F.col("home"), F.col("node"))).alias("visitors"),
    ).filter("size(homes) > 0 and size(visitors) > 0").select("homes", "visitors")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_links(h, v, bits) for h, v in zip(batch["homes"], batch["visitors"], strict=True)]
            links = pd.DataFrame({"a": np.concatenate([x[0] for x in found]), "b": np.concatenate([x[1] for x in found])})
            yield links[links["a"] != links["b"]].drop_duplicates()

    return cells.mapInPandas(compare, "a long, b long")


def fingerprint_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, bits: int = MOST_BITS
) -> DataFrame:
    """Group texts whose fingerprints differ in at most ``bits`` bits, also through others.

    Returns one row for each row of ``docs``: ``id_col``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of its group; null
    if no row of the group has an id. Null texts, and texts without words, have
    the fingerprint 0 and are linked by it like all others. Other columns are
    left out.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "fingerprints")

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("node")).write.parquet(f"{folder}/documents")
    marked = spark.read.parquet(f"{folder}/documents")
    marked.groupBy("node").agg(F.min("id").alias("id")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    roots = connect(similar_fingerprints(nodes.select("node"), folder, bits), f"{folder}/components")
    grouped = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("id").alias("component_id"))
    of_node = grouped.join(smallest, "root").select("node", "component_id")
    return marked.join(of_node, "node").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"), "component_id"
    )
