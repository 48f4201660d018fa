"""Ranked search by words: bitmaps bound every document's score, and only documents that may rank are scored.

Documents are indexed in blocks. For each block, a Bloom signature says which
documents may hold a term, and whether once, twice or more often: every bit of
the signature is a slice, a bitmap over the documents. The slices of a query's
terms, weighted and added up, give upper bounds; they never miss a term. Beside
the slices lie the documents' own terms, from which the exact scores come.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..plans.workspace import new_run_dir
from .best import Best
from .packing import pack, unpack
from .shingles import mix

#: Letters and digits of ASCII, in lower case, and all bytes of other characters make terms.
TERM_BYTES = bytes(b + 32 * (65 <= b <= 90) if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Occurrences from which a term is marked once more.
LEVELS = (1, 2, 3, 5, 9)
#: Signature bits for each mark, and bits that a mark sets.
BITS, PROBES = 10, 4
#: Documents in a block, signature bits of a block, queries at a time, and query terms at a time.
DOCUMENTS, BLOCK_BITS, QUERIES, TERMS = 2048, 1 << 25, 256, 2048


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


def probes(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """Signature bits of terms at a level, ``PROBES`` for each; ``width`` is a power of two."""
    spread = mix(hashes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = (spread >> np.uint64(32)) | np.uint64(1)
    places = spread[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)
    return (places & np.uint64(width - 1)).astype(np.int64)


def index_texts(docs: DataFrame) -> DataFrame:
    """Blocks of documents (id, text) whose signatures have one width; documents without terms are left out."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS):
                yield from block(batch.iloc[at : at + DOCUMENTS])

    def block(some: pd.DataFrame) -> Iterator[pd.DataFrame]:
        counted = [Counter(terms(text)) for text in some["text"]]
        of = np.repeat(np.arange(len(counted)), [len(c) for c in counted])
        hashes = np.fromiter(map(xxh64_intdigest, chain.from_iterable(counted)), np.uint64, len(of))
        times = np.fromiter(chain.from_iterable(c.values() for c in counted), np.int64, len(of))
        marks = np.bincount(of, np.searchsorted(LEVELS, times, "right"), len(counted))
        widths = 1 << np.ceil(np.log2(np.maximum(64, BITS * marks))).astype(np.int64)
        for width in np.unique(widths[marks > 0]).tolist():
            same, most = np.flatnonzero((widths == width) & (marks > 0)), max(1, BLOCK_BITS // width)
            for at in range(0, len(same), most):
                chosen = same[at : at + most]
                place = np.full(len(counted), -1)
                place[chosen] = np.arange(len(chosen))
                own = place[of] >= 0
                yield row(width, some["id"].iloc[chosen].tolist(), place[of[own]], hashes[own], times[own])

    def row(width: int, ids: list, of: np.ndarray, hashes: np.ndarray, times: np.ndarray) -> pd.DataFrame:
        slices = np.zeros((width, len(ids)), bool)
        for level, least in enumerate(LEVELS):
            there = times >= least
            slices[probes(hashes[there], level, width), of[there, None]] = True
        known, numbers = np.unique(hashes, return_inverse=True)
        return pd.DataFrame({
            "width": [width],
            "ids": [ids],
            "n_terms": [int(times.sum())],
            "slices": [np.packbits(slices, axis=1).tobytes()],
            "terms": [known.tobytes()],
            "holders": [pack(np.bincount(numbers))],
            "distinct": [pack(np.bincount(of, minlength=len(ids)))],
            "numbers": [pack(numbers)],
            "times": [pack(times)],
        })

    schema = "width int, ids array<long>, n_terms long, slices binary, terms binary, holders binary, distinct binary, numbers binary, times binary"
    return docs.mapInPandas(rows, schema)


def gain(times: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight; it grows with its occurrences, up to a million."""
    return 1_000_000_000 * times // (1000 * times + 12 * length)


@dataclass
class Queries:
    """Weights (terms, queries) of the terms with ``hashes``, which ascend, and the totals of the corpus."""

    hashes: np.ndarray
    weights: np.ndarray
    documents: int
    occurrences: int

    def search(self, block: dict, best: Best) -> None:
        """Add the documents of an index block that may be among the best."""
        ids, distinct, times = block["ids"], unpack(block["distinct"]), unpack(block["times"]).astype(np.int64)
        of = np.repeat(np.arange(len(ids)), distinct)
        n = np.bincount(of, times, len(ids)).astype(np.int64)
        # A document's length against the mean length, in percent, counts a quarter.
        length = 75 + 25 * n * self.documents // self.occurrences
        possible = self.bounds(block, length) >= np.maximum(best.last_score, 1)[:, None]
        possible &= ~np.array([i is None or i != i for i in ids])

        known = np.frombuffer(block["terms"], np.uint64)
        at = np.minimum(np.searchsorted(self.hashes, known), len(self.hashes) - 1)
        asked = np.where(self.hashes[at] == known, at, -1)[unpack(block["numbers"])]
        use = (asked >= 0) & possible.any(0)[of]
        asked, of = asked[use], of[use]
        gains = gain(times[use], length[of])
        ends = np.searchsorted(of, np.arange(len(ids) + 1))
        found = [(np.zeros(0, np.int64),) * 3]
        for i in np.unique(of).tolist():
            queries, own = np.flatnonzero(possible[:, i]), slice(ends[i], ends[i + 1])
            score = gains[own] @ self.weights[asked[own][:, None], queries]
            found.append((queries[score > 0], score[score > 0], np.full((score > 0).sum(), int(ids[i]))))
        best.add(*(np.concatenate(x) for x in zip(*found, strict=True)))

    def bounds(self, block: dict, length: np.ndarray) -> np.ndarray:
        """Upper bounds (queries, documents) of all scores in a block."""
        slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
        # A term marked at a level, but not at the next, occurs less often than the next one asks for.
        most = [gain(least - 1, length) for least in LEVELS[1:]] + [np.full(len(length), 1_000_000)]
        steps = np.diff(most, axis=0, prepend=0).astype(np.float32)
        total = np.zeros((self.weights.shape[1], len(length)), np.float32)
        for at in range(0, len(self.hashes), TERMS):
            gains, weights = np.zeros((min(TERMS, len(self.hashes) - at), len(length)), np.float32), self.weights[at : at + TERMS]
            for level, step in enumerate(steps):
                places = probes(self.hashes[at : at + TERMS], level, block["width"])
                maybe = np.bitwise_and.reduce([slices[p] for p in places.T])
                there = np.flatnonzero(maybe.any(1))
                gains[there] += np.unpackbits(maybe[there], axis=1, count=len(length)) * step
            total += weights.T.astype(np.float32) @ gains
        # More than rounding can have taken away.
        return total.astype(float) * (1 + 1e-6 + 2e-7 * len(self.hashes))


def _search(index: DataFrame, rows: list, totals: tuple, k: int, schema: str, first: int) -> DataFrame:
    """The ``k`` best documents that each task finds for a block of queries (id, text), numbered from ``first``."""
    context = index.sparkSession.sparkContext
    counted = [Counter(terms(r["text"])) for r in rows]
    of = np.repeat(np.arange(len(rows)), [len(c) for c in counted])
    hashes, numbers = np.unique(
        np.fromiter(map(xxh64_intdigest, chain.from_iterable(counted)), np.uint64, len(of)), return_inverse=True
    )
    asked = context.broadcast(hashes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(asked.value), np.int64)
        for batch in batches:
            for known, holders in zip(batch["terms"], batch["holders"], strict=True):
                _, i, j = np.intersect1d(asked.value, np.frombuffer(known, np.uint64), True, True)
                total[i] += unpack(holders)[j]
        there = np.flatnonzero(total)
        yield pd.DataFrame({"term": there, "holders": total[there]})

    holders = np.zeros(len(hashes))
    for r in index.select("terms", "holders").mapInPandas(count, "term int, holders long").groupBy("term").sum("holders").collect():
        holders[r[0]] = r[1]
    rarity = np.floor(1000 * np.log((2 * totals[0] + 2) / (2 * holders + 1))).astype(np.int64)
    weights = np.zeros((len(hashes), len(rows)), np.int64)
    weights[numbers, of] = rarity[numbers] * np.fromiter(chain.from_iterable(c.values() for c in counted), np.int64, len(of))
    shared = context.broadcast((Queries(hashes, weights, *totals), np.array([r["id"] for r in rows], object)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (queries, ids), best = shared.value, Best(len(rows), k)
        for batch in batches:
            for block in batch.to_dict("records"):
                queries.search(block, best)
        yield pd.DataFrame({"query": best.search + first, "id": ids[best.search], "doc": best.row, "score": best.score})

    return index.drop("n_terms", "holders").mapInPandas(search, schema)


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
    query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each query best, as (``query_id``, rank, ``id_col``, score).

    Terms are runs of ASCII letters, digits and other characters beyond ASCII; A-Z
    count as a-z. A term weighs more the fewer documents hold it, and counts for
    less each further time it occurs and the longer the document is. A query's
    repeated terms count repeatedly. Scores are whole numbers; only those above 0
    rank, and equal ones by smaller id.

    Ids are whole numbers. Documents without one count in the statistics, but
    aren't ranked; repeated rows rank side by side. Equal rows of ``queries`` are
    one query, and rows with one id and different texts are ranked apart. Null
    texts have no terms. Terms are told apart by 64-bit hashes.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "search")
    index_texts(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    totals = index.agg(F.sum(F.size("ids")).alias("documents"), F.sum("n_terms").alias("occurrences")).first()
    id_type, doc_type = (t.schema[c].dataType.simpleString() for t, c in ((queries, query_id), (docs, id_col)))
    schema = f"query long, id {id_type}, doc long, score long"
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).filter("text is not null").distinct()
    parts = max(1, -(-asked.count() // QUERIES))
    # One row for a block of queries, so that one block at a time is on the driver.
    blocks = asked.groupBy(F.pmod(F.xxhash64("id", "text"), F.lit(parts)).alias("part"))
    blocks.agg(F.sort_array(F.collect_list(F.struct("id", "text"))).alias("queries")).write.parquet(f"{folder}/queries")
    done, n = [], 0
    for block in spark.read.parquet(f"{folder}/queries").toLocalIterator():
        rows = [r for r in block["queries"] if terms(r["text"])]
        if rows and totals["documents"]:
            done.append(f"{folder}/found/{len(done)}")
            _search(index, rows, totals, k, schema, n).write.parquet(done[-1])
            n += len(rows)
    best = spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        F.col("id").alias(query_id), "rank", F.col("doc").cast(doc_type).alias(id_col), "score"
    )
