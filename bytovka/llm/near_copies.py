"""Near-copy groups by exact Jaccard similarity of word shingles, indexed by token combinations.

Shingles are ordered from rare to frequent. Two texts that are similar enough
must share one of their first rare shingles, or two frequent shingles of one
small class; only these are indexed, and every candidate link is verified on
the texts. Links within a group that are already implied are not looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..plans.workspace import new_run_dir
from .components import connect
from .packing import pack, unpack
from .portions import map_texts
from .shingles import mix, overlap, shingle_set

#: Frequencies are counted in this many hashed cells, which travel in slices.
CELLS, SLICES = 1 << 21, 64
ODD, EVEN = np.uint64(1), ~np.uint64(1)
#: A side of up to so many rows of two numbers may be sent to every executor.
SMALL_ROWS = 1_000_000
#: Texts whose index entries are handed on together.
INDEX_ROWS = 500
#: Bytes of text pairs that are compared in one go.
BATCH_BYTES = 16 << 20


def fingerprint(tokens: np.ndarray) -> int:
    """One number for a set of shingles."""
    if not len(tokens):
        return 0
    parts = np.array([tokens.sum(), np.bitwise_xor.reduce(tokens), len(tokens)], np.uint64)
    return int(mix(mix(parts[:1]) + mix(parts[1:2] ^ parts[2:]))[0].astype(np.int64))


def cell_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all texts fall into each cell, as a measure of how frequent a shingle is at most.

    Counts stop at 65,535. A rare shingle in a full cell costs time, never a link.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(cells, (shingle_set(text, width) % np.uint64(CELLS)).astype(np.int64), 1)
        for i, part in enumerate(np.split(cells, SLICES)):
            yield pd.DataFrame({"slice": [i], "counts": [pack(part)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, counts in zip(batch["slice"], batch["counts"], strict=True):
                totals[i] = totals.get(i, 0) + unpack(counts).astype(np.int64)
        for i, total in totals.items():
            yield pd.DataFrame({"slice": [i], "counts": [pack(np.minimum(total, 65535))]})

    counted = map_texts(texts.select("text"), count, "slice int, counts binary")
    found = np.zeros((SLICES, CELLS // SLICES), np.uint16)
    for r in counted.repartition("slice").mapInPandas(add, "slice int, counts binary").collect():
        found[r["slice"]] = unpack(r["counts"])
    return found.ravel()


def often_from(counts: np.ndarray) -> int:
    """Cell count that chance alone hardly reaches; shingles from it on are indexed in pairs."""
    usual = float(np.median(counts))
    return int(usual + 8 * usual**0.5 + 8)


def size_class(n: int, percent: int) -> int:
    """Sets that can be similar enough are in the same class or in neighbouring ones."""
    return int(np.floor(np.log(n) / np.log(100 / percent) + 1e-9))


def signatures(tokens: np.ndarray, counts: np.ndarray, often: int, percent: int) -> tuple[np.ndarray, int, int | None]:
    """What a set is indexed by, so that every two sets with enough overlap share an entry.

    Entries of single tokens are even, those of pairs odd. The second value is
    the number of single ones. The third tells how far they reach in the order
    of all tokens, or is None if they are all of the set's rare tokens.

    At most ``spare`` tokens of a set are missing from a partner. A rare token
    covers one of them; of a class of frequent tokens, all but one do, if pairs
    are indexed. The prefix, from the rarest token on, is extended until it
    covers ``spare`` + 1.
    """
    n = len(tokens)
    spare = n - -(-percent * n // 100)
    count = counts[(tokens % np.uint64(len(counts))).astype(np.int64)]
    order = np.lexsort((tokens, count))
    tokens, n_rare = tokens[order], int((count < often).sum())
    rare = tokens[:n_rare]
    if n_rare > spare:
        single = np.unique(rare[: spare + 1] & EVEN)
        return single, len(single), int(np.sort(count)[spare]) << 47 | int(rare[spare]) >> 17
    entries, often = [np.unique(rare & EVEN)], tokens[n_rare:]
    size = size_class(n, percent)
    for tag in (size, size - 1):
        # The number of classes follows the size, so that a class has two or three tokens of a prefix.
        classes = max(1, int(0.15 * (100 / percent) ** tag))
        group = (mix(often + np.uint64(1)) % np.uint64(classes)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        first = np.concatenate([[True], group[order][1:] != group[order][:-1]])
        opens = np.zeros(len(often), bool)
        opens[order[first]] = True
        covered = len(rare) + np.cumsum(~opens)
        end = min(int(np.searchsorted(covered, spare + 1)) + 1, len(often))
        prefix, group = often[:end], group[:end]
        order = np.argsort(group, kind="stable")
        prefix, group = prefix[order], group[order]
        for step in range(1, len(prefix)):
            same = group[step:] == group[:-step]
            if not same.any():
                break
            entries.append(mix(prefix[:-step][same] * np.uint64(3) + prefix[step:][same] + np.uint64((tag + 2) << 1)) | ODD)
    return np.unique(np.concatenate(entries)), len(entries[0]), None


def bitmap(tokens: np.ndarray) -> bytes:
    """A bit for every member of a set, among two to four times as many."""
    size = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    bits = np.zeros(size, bool)
    bits[(tokens % np.uint64(size)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def most_shared(a: bytes, b: bytes, n_a: int, n_b: int) -> int:
    """How many members two sets can share at most: every bit of one alone is a member that the other lacks."""
    size = min(len(a), len(b))
    x, y = (np.bitwise_or.reduce(np.frombuffer(bits, np.uint8).reshape(-1, size)) for bits in (a, b))
    return min(n_a - int(np.bitwise_count(x & ~y).sum()), n_b - int(np.bitwise_count(y & ~x).sum()))


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose bitmaps rule out that they are similar enough."""

    @F.pandas_udf("boolean")
    def possible(bits_a: pd.Series, bits_b: pd.Series, n_a: pd.Series, n_b: pd.Series) -> pd.Series:
        most = np.array([most_shared(*pair) for pair in zip(bits_a, bits_b, n_a, n_b, strict=True)], np.int64)
        return pd.Series(100 * most >= percent * (n_a.to_numpy() + n_b.to_numpy() - most), dtype=bool)

    a, b = (nodes.select(F.col("node").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").filter(possible("bits_a", "bits_b", "n_a", "n_b")).select("a", "b")


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose ``texts`` (node, text) are similar enough."""

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        known: dict[str, np.ndarray] = {}
        found = []
        for a, b in zip(one, other, strict=True):
            if b not in known:
                known = {b: shingle_set(b, width)}
            x, y = shingle_set(a, width), known[b]
            both = overlap(x, y)
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)

    a, b = (texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").filter(similar("text_a", "text_b")).select("a", "b")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the bytes of rows that Python workers get at a time, for rows that hold several texts."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def near_copy_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` or more between their ``width``-word shingles.

    Returns one row for each row of ``docs``: ``id_col``, ``n_shingles`` (distinct
    ones) and ``component_id``, the smallest id that its links reach. A text with
    fewer words is one shingle; a null text or one without words has none and
    stays alone. Rows with one id and different texts are grouped by text. Other
    columns are left out. Equal sets are found by a 64-bit fingerprint, all
    other links are verified on the texts.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near_copies")
    id_type = docs.schema[id_col].dataType.simpleString()
    # Ids may be missing or shared by different texts, so a text is found again by both.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("source"))

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = cell_counts(texts, width)
    often, cells = often_from(counts), spark.sparkContext.broadcast(counts)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for some in (batch[at : at + INDEX_ROWS] for batch in batches for at in range(0, len(batch), INDEX_ROWS)):
            rows = []
            for key, source, text in zip(some["id"], some["source"], some["text"], strict=True):
                tokens = shingle_set(text, width)
                node = fingerprint(tokens)
                # A set that this task has indexed needs no second entry.
                new = len(tokens) > 0 and node not in seen
                seen.add(node)
                found, single, reach = signatures(tokens, cells.value, often, percent) if new else (None, None, None)
                entries, bits = (found.view(np.int64), bitmap(tokens)) if new else (None, None)
                rows.append((key, source, node, len(tokens), single, reach, entries, bits))
            columns = ["id", "source", "node", "n", "single", "reach", "entries", "bits"]
            yield pd.DataFrame(rows, columns=columns, dtype=object).astype({"single": "Int32", "reach": "Int64"})

    schema = f"id {id_type}, source long, node long, n int, single int, reach long, entries array<long>, bits binary"
    indexed = saved(map_texts(texts, index, schema), "indexed")
    entries = indexed.select("node", "n", "single", "reach", F.explode("entries").alias("entry"))
    # Most entries have one node only and go.
    several = entries.groupBy("entry").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    shared = saved(entries.join(several.select("entry"), "entry").distinct(), "shared")

    described = indexed.filter("bits IS NOT NULL").select("node", "source", "n", "bits")
    nodes = saved(described.join(shared.select("node"), "node", "left_semi").dropDuplicates(["node"]), "nodes")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Similar ``pairs``; only the texts of those that their bitmaps don't rule out are read again."""
        likely = saved(_possible(pairs, nodes, percent), f"{name}_likely")
        of_pairs = likely.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        sources = saved(nodes.select("node", "source").join(of_pairs, "node"), f"{name}_sources")
        few = F.broadcast(sources) if sources.count() <= SMALL_ROWS else sources
        bodies = saved(texts.join(few, "source").dropDuplicates(["node"]).select("node", "text"), f"{name}_texts")
        with small_batches(spark):
            return saved(_similar(likely, bodies, width, percent), name)

    # An entry is led by the node that shares most of its own entries: the text that the others are copies of.
    # ``alone`` counts its indexed single tokens that no other text has among its own indexed ones.
    of_node = shared.groupBy("node").agg(
        (F.count("*") / F.first("n")).alias("weight"),
        (F.first("single") - F.count_if(F.col("entry") % 2 == 0)).alias("alone"),
    )
    ranked = shared.join(of_node, "node").withColumn("rank", F.struct("weight", "node"))
    leads = ranked.groupBy("entry").agg(F.max("rank")["node"].alias("lead"))
    # Each node first tries the leader with which it shares most.
    tries = shared.join(leads, "entry").filter("node != lead").groupBy("node", "lead").count()
    tries = tries.groupBy("node").agg(F.max_by("lead", F.struct("count", -F.col("lead"))).alias("lead"))
    stars = verified(tries.select(F.col("node").alias("a"), F.col("lead").alias("b")), "stars")

    # Nodes of an entry that follow one leader are linked. The others are compared with all that follow another.
    led = shared.join(of_node, "node").join(stars.select(F.col("a").alias("node"), F.col("b").alias("found")), "node", "left").select(
        "entry", "node", "n", "alone", "reach", F.coalesce("found", "node").alias("head")
    )
    heads = led.groupBy("entry", "head").agg(F.count("*").alias("size"))
    main = heads.groupBy("entry").agg(F.max_by("head", F.struct("size", "head")).alias("main"), F.count("*").alias("heads"))
    # Texts that meet in several entries of one main leader are paired once.
    mixed = led.join(main.filter("heads > 1").drop("heads"), "entry").drop("entry").distinct()
    mixed = saved(mixed, "mixed")
    others = mixed.filter("head != main").selectExpr("main", "node a", "n n_a", "alone alone_a", "reach reach_a", "head head_a")
    # Tokens that only one of two texts has can't be in their intersection, but are in their union. A text's ``alone``
    # says so about another one that is indexed at least as far; without ``reach``, a text is indexed to the end.
    most, most_a = F.col("n") - F.col("alone"), F.col("n_a") - F.col("alone_a")
    end = F.lit((1 << 63) - 1)
    reach, reach_a = F.coalesce("reach", end), F.coalesce("reach_a", end)
    most = (
        F.when(reach < reach_a, most)
        .when(reach > reach_a, most_a)
        .when(F.col("reach").isNull(), F.least(most, most_a))
        .otherwise(F.greatest(most, most_a))
    )
    most = F.least(most, "n", "n_a")
    pairs = (
        others.join(mixed, "main")
        .filter((F.col("head") != F.col("head_a")) & (100 * most >= percent * (F.col("n") + F.col("n_a") - most)))
        .select(F.greatest("a", "node").alias("a"), F.least("a", "node").alias("b"))
        .distinct()
    )
    links = stars.union(verified(pairs, "links"))

    roots = connect(links, f"{folder}/components")
    grouped = indexed.select("id", "node", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.filter("n > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    return grouped.join(smallest, "root", "left").select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"),
    )
