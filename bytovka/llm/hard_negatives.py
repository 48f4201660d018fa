"""Hard negatives by exact integer scores: matrix products modulo small primes, put together by Chinese remaindering.

Products of small residues stay below 2**24, so the fast float32 product is
exact. From its remainders for a few primes follows each signed score. Anchors
are compared with all rows in blocks; a task keeps only the best rows of each
anchor, first those of its own label, then those of other labels in the window
that the first ones' scores set.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import new_run_dir
from .best import NONE, Best

#: Anchors that are sent to all tasks at a time, anchors whose results travel together, and rows compared at a time.
ANCHORS, SLICE, ROWS = 4096, 1024, 2048
#: Components multiplied at a time; float32 holds whole numbers up to this limit.
WIDTH, EXACT = 4096, 1 << 24
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
PRIMES = [p for p in range(1021, 2, -1) if all(p % q for q in range(2, int(p**0.5) + 1))]


@dataclass
class Residues:
    """Primes that tell apart all scores from -``bound`` to ``bound`` of vectors with ``width`` components."""

    bound: int
    width: int

    def __post_init__(self) -> None:
        fitting = [p for p in PRIMES if min(self.width, WIDTH) * (p // 2) ** 2 < EXACT]
        self.primes, self.products = [], [1]
        while self.products[-1] <= 2 * self.bound:
            self.primes.append(fitting[len(self.primes)])
            self.products.append(self.products[-1] * self.primes[-1])

    @staticmethod
    def reduce(x: np.ndarray, p: int) -> np.ndarray:
        """What is left of whole numbers after the nearest multiple of ``p``."""
        return x - np.float32(p) * np.rint(x * np.float32(1 / p))

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Signed remainders of the components for each prime."""
        return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    def product(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """Exact scores of all vectors of ``a`` with all of ``b``, both as ``split`` gives them."""
        digits: list[np.ndarray] = []
        score = np.zeros((len(a[0]), len(b[0])), np.int64)
        for k, p in enumerate(self.primes):
            left = np.zeros(score.shape, np.float32)
            for at in range(0, self.width, WIDTH):
                part = a[k][:, at : at + WIDTH] @ b[k][:, at : at + WIDTH].T
                left = self.reduce(left + self.reduce(part, p), p)
            # Mixed radix: the next digit accounts for what the earlier ones leave open modulo this prime.
            known = np.zeros(score.shape, np.float32)
            for digit, q in zip(reversed(digits), reversed(self.primes[:k]), strict=True):
                known = self.reduce(known * np.float32(q % p) + digit, p)
            inverse = pow(self.products[k] % p, -1, p)
            inverse -= p * (inverse > p // 2)
            digits.append(self.reduce(self.reduce(left - known, p) * np.float32(inverse), p))
            score += digits[-1].astype(np.int64) * self.products[k]
        return score


def _matrix(vectors: Collection, width: int) -> np.ndarray:
    """Vectors as rows that end in zeros."""
    full = np.zeros((len(vectors), width), "<i8")
    for row, vector in zip(full, vectors, strict=True):
        row[: len(vector)] = vector
    return full


def _packed(rows: DataFrame) -> DataFrame:
    """Rows (id, label, vector) as matrices of up to ``ROWS`` rows, in order of ids, with their largest squared length."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("id", kind="stable")
            for at in range(0, len(batch), ROWS):
                some = batch.iloc[at : at + ROWS]
                width = max(map(len, some["vector"]))
                vectors = _matrix(some["vector"], width)
                yield pd.DataFrame({
                    "ids": [some["id"].to_numpy("<i8").tobytes()],
                    "labels": [some["label"].to_numpy("<i8").tobytes()],
                    "vectors": [vectors.tobytes()],
                    "width": [width],
                    "square": [float((vectors.astype(float) ** 2).sum(1).max())],
                })

    return rows.mapInPandas(pack, "ids binary, labels binary, vectors binary, width int, square double")


def _unpacked(block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a block, the vectors filled up with zeros to ``width``."""
    ids, labels, vectors = (np.frombuffer(block[name], "<i8") for name in ("ids", "labels", "vectors"))
    full = np.zeros((len(ids), width), np.int64)
    full[:, : block["width"]] = vectors.reshape(len(ids), block["width"])
    return ids, labels, full


def _search(rows: DataFrame, n: int, k: int, width: int, compare: Callable) -> DataFrame:
    """The ``k`` best rows of ``n`` searches over all packed ``rows``, as (search, score, row) arrays in order.

    ``compare(ids, labels, vectors, best)`` adds a block's rows to ``best``. Each
    task returns its best rows in slices of searches, and one task merges a slice.
    """
    names = ("search", "score", "row")

    def sliced(best: Best) -> Iterator[pd.DataFrame]:
        for i in range(0, n, SLICE):
            start, end = np.searchsorted(best.search, [i, i + SLICE])
            if start < end:
                yield pd.DataFrame({"slice": [i // SLICE], **{x: [getattr(best, x)[start:end].tobytes()] for x in names}})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(n, k)
        for batch in batches:
            for block in batch.to_dict("records"):
                compare(*_unpacked(block, width), best)
        yield from sliced(best)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(n, k)
        for batch in batches:
            for part in zip(*(batch[x] for x in names), strict=True):
                best.add(*(np.frombuffer(x, np.int64) for x in part))
        yield from sliced(best)

    schema = "slice int, search binary, score binary, row binary"
    return rows.mapInPandas(scan, schema).repartition("slice").mapInPandas(merge, schema)


def _negatives_of(anchors: tuple, packed: DataFrame, residues: Residues, counts: tuple, window: tuple) -> DataFrame:
    """Positives and negatives of one block of anchors (ids, labels, vectors)."""
    spark, (ids, labels, vectors) = packed.sparkSession, anchors
    shared = spark.sparkContext.broadcast((ids, labels, residues.split(vectors)))

    def alike(row_ids: np.ndarray, row_labels: np.ndarray, row_vectors: np.ndarray, best: Best) -> None:
        own_ids, own_labels, parts = shared.value
        for label in np.intersect1d(row_labels, own_labels):
            a, r = np.flatnonzero(own_labels == label), np.flatnonzero(row_labels == label)
            score = residues.product([x[a] for x in parts], residues.split(row_vectors[r]))
            score[own_ids[a][:, None] == row_ids[r]] = NONE
            best.add_scores(a, score, row_ids[r])

    found = _search(packed, len(ids), counts[0], residues.width, alike).collect()
    anchor, score, positive = (
        np.frombuffer(b"".join(r[x] for r in found), np.int64) for x in ("search", "score", "row")
    )
    order = np.argsort(anchor, kind="stable")
    anchor, score, positive = anchor[order], score[order], positive[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    # Whole scores in the window: from the lowest percentage rounded up to the highest rounded down.
    pairs = spark.sparkContext.broadcast((anchor, positive, score, -(-window[0] * score // 100), window[1] * score // 100))

    def unlike(row_ids: np.ndarray, row_labels: np.ndarray, row_vectors: np.ndarray, best: Best) -> None:
        (_, own_labels, parts), (of, _, _, low, high) = shared.value, pairs.value
        score = residues.product(parts, residues.split(row_vectors))
        score[own_labels[:, None] == row_labels] = NONE
        for i in range(place.max(initial=-1) + 1):
            search = np.flatnonzero(place == i)
            some = score[of[search]]
            some[(some < low[search, None]) | (some > high[search, None])] = NONE
            best.add_scores(search, some, row_ids)

    def result(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, positives, scores, _, _ = pairs.value
        for batch in batches:
            for part in zip(batch["search"], batch["score"], batch["row"], strict=True):
                search, score, row = (np.frombuffer(x, np.int64) for x in part)
                yield pd.DataFrame({
                    "anchor_id": shared.value[0][of[search]],
                    "positive_id": positives[search],
                    "rank": np.arange(len(search)) - np.searchsorted(search, search) + 1,
                    "negative_id": row,
                    "positive_score": scores[search],
                    "negative_score": score,
                })

    return _search(packed, len(anchor), counts[1], residues.width, unlike).mapInPandas(result, RESULT)


def mine_negatives(
    vectors: DataFrame, is_anchor: str, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
    positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95,
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels that score a little less.

    ``vectors`` has a whole-number id, a whole-number label and an array of whole
    numbers; ``is_anchor`` is a SQL condition on its columns. A score is the inner
    product with the anchor; higher ones come first, equal ones by smaller id. An
    anchor's positives are its first ``positives`` other rows of its label. A
    negative scores from ``lowest`` to ``highest`` percent of its positive, and
    the first ``negatives`` of them are returned as (anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score).

    Rows without an id, label or vector, or with a null component, take no part.
    Shorter vectors count as ending in zeros. Every row counts, also a repeated
    one; rows with an anchor's id are never its positives. Scores must fit into
    62 bits.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "negatives")
    usable = f"`{id_col}` is not null and `{label_col}` is not null and forall(`{vector_col}`, x -> x is not null)"
    rows = vectors.filter(usable).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<long>").alias("vector"), F.expr(is_anchor).alias("anchor"),
    )
    _packed(rows.drop("anchor")).write.parquet(f"{folder}/rows")
    packed = spark.read.parquet(f"{folder}/rows")
    anchors = rows.filter("anchor").drop("anchor")
    most, blocks = packed.agg(F.max("square").alias("square"), F.max("width").alias("width")).first(), -(-anchors.count() // ANCHORS)
    if not blocks:
        return spark.createDataFrame([], RESULT)
    if most["square"] >= 2.0**62:
        raise ValueError("scores need more than 62 bits")
    residues = Residues(int(most["square"]) + 1, max(1, most["width"]))
    # One row for a block of anchors, so that one block at a time is on the driver.
    dealt = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("part"))
    dealt.agg(F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias("rows")).write.parquet(f"{folder}/anchors")
    done = []
    for block in spark.read.parquet(f"{folder}/anchors").toLocalIterator():
        ids, labels, own = zip(*block["rows"], strict=True)
        some = (np.array(ids), np.array(labels), _matrix(own, residues.width))
        done.append(f"{folder}/found/{len(done)}")
        _negatives_of(some, packed, residues, (positives, negatives), (lowest, highest)).write.parquet(done[-1])
    return spark.read.schema(RESULT).parquet(*done)
