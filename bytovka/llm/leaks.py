"""Find benchmark items in a corpus, also reworded ones, by latent semantic retrieval.

A randomised singular value decomposition of all TF-IDF passages gives a latent
space. Windows of every text are compared with the items there, and what comes
close is read word by word: the longest common subsequence has to hold most of
the item, and its closing words, where the answer stands, have to be there too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..plans.workspace import new_run_dir
from .portions import map_texts
from .shingles import FACTORS, word_hashes

#: Hashed terms and latent dimensions.
TERMS, LATENT = 1 << 14, 32
#: Words in a passage that the space is fitted on.
PASSAGE = 48
#: Window sizes; an item is looked for with the largest one that the least part of it fills, or with the smallest.
WINDOWS = (12, 20, 33, 50)
#: Texts are read in stretches of so many words, which overlap by more than a window.
STRETCH = 8192
#: Items of fewer words are only found unchanged; so many words of an item are compared first.
SHORT = OPENING = 8
#: Items searched for at a time.
BLOCK = 1000


def terms_of(text: str | None) -> np.ndarray:
    return (word_hashes(text) % np.uint64(TERMS)).astype("<u2")


def _sum_over(read: DataFrame, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum of ``part`` of the terms of every text; each task sends one array, in slices that are added apart."""
    slices, block = 16, 2000 * PASSAGE

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, np.float32)
        for batch in batches:
            # Passages may run from one text into the next; for the space that makes no difference.
            terms = np.frombuffer(b"".join(batch["terms"]), "<u2").astype(np.int64)
            for at in range(0, len(terms), block):
                total += part(terms[at : at + block])
        for i, piece in enumerate(np.array_split(total.ravel(), slices)):
            yield pd.DataFrame({"slice": [i], "sums": [piece.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, sums in zip(batch["slice"], batch["sums"], strict=True):
                totals[i] = totals.get(i, 0) + np.frombuffer(sums, np.float32).astype(np.float64)
        for i, total in totals.items():
            yield pd.DataFrame({"slice": [i], "sums": [total.tobytes()]})

    schema = "slice int, sums binary"
    summed = read.select("terms").mapInPandas(local, schema).repartition("slice").mapInPandas(add, schema)
    parts = {r["slice"]: np.frombuffer(r["sums"]) for r in summed.collect()}
    return np.concatenate([parts[i] for i in range(slices)]).reshape(shape) if parts else np.zeros(shape)


def latent_space(read: DataFrame, seed: int = 11) -> np.ndarray:
    """Vector of every term, from the TF-IDF passages of all texts: its weight in each singular direction.

    The decomposition needs one pass: with the passages' matrix A and random
    directions R, the product of A's transpose with A R holds the leading
    singular vectors and values. Every direction counts alike, or the common
    words of a language would make all its passages look close.
    """
    counts = _sum_over(read, lambda t: np.bincount(t, minlength=TERMS), (TERMS,))
    weight = np.log1p(counts.sum() / PASSAGE / (1 + counts))[:, None].astype(np.float32)
    start = np.linalg.qr(np.random.default_rng(seed).normal(size=(TERMS, LATENT)))[0].astype(np.float32)
    weighted, squares = weight * start, weight[:, 0] ** 2

    def spread(t: np.ndarray) -> np.ndarray:
        starts = np.arange(0, len(t), PASSAGE)
        # Each passage has length one, in its row and again on the way back to its terms.
        rows = np.add.reduceat(weighted[t], starts) / (np.add.reduceat(squares[t], starts) + 1e-6)[:, None]
        rows = np.repeat(rows, PASSAGE, axis=0)[: len(t)]
        return np.stack([np.bincount(t, rows[:, d], TERMS) for d in range(LATENT)], 1)

    product = _sum_over(read, spread, (TERMS, LATENT)) * weight
    inner = start.T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    real = values > 1e-6 * max(values.max(), 1e-9)
    directions, sizes, _ = np.linalg.svd(product @ (vectors[:, real] / np.sqrt(values[real])), full_matrices=False)
    return (weight * (directions / np.maximum(sizes, 1e-9))).astype(np.float32)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    places: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for w in b.tolist():
        if hit := places.get(w, 0) & row:
            row = ((row + hit) | (row - hit)) & every
    return len(a) - row.bit_count()


#: Items by the width of their opening: the sorted hashes of these first words, and the items of each.
Openings = dict[int, tuple[np.ndarray, dict[int, list[tuple[int, np.ndarray]]]]]


def _by_opening(items: list[tuple[int, np.ndarray]]) -> Openings:
    known: dict[int, dict[int, list[tuple[int, np.ndarray]]]] = {}
    for key, w in items:
        width = min(len(w), OPENING)
        opening = int((w[:width].astype(np.uint64) * FACTORS[:width]).sum())
        known.setdefault(width, {}).setdefault(opening, []).append((key, w))
    return {width: (np.array(sorted(own), np.uint64), own) for width, own in known.items()}


def _exact(words: np.ndarray, known: Openings) -> set[int]:
    """Ids of the items whose words stand in a text without a change."""
    found, numbers = set(), words.astype(np.uint64)
    for width, (wanted, items) in known.items():
        n = len(words) - width + 1
        if n < 1:
            continue
        openings = sum(numbers[i : i + n] * FACTORS[i] for i in range(width))
        nearest = wanted[np.minimum(np.searchsorted(wanted, openings), len(wanted) - 1)]
        for at in np.flatnonzero(nearest == openings).tolist():
            found.update(key for key, w in items[int(openings[at])] if np.array_equal(words[at : at + len(w)], w))
    return found


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The items in blocks of about ``BLOCK``; those of one id stay together."""
    block: list[Row] = []
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if len(block) >= BLOCK and row["item_id"] != block[-1]["item_id"]:
            yield block
            block = []
        block.append(row)
    if block:
        yield block


def find_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", near: float = 0.75, shared: float = 0.7
) -> DataFrame:
    """Benchmark ``items`` (item_id, text) found in ``docs``, as (``id_col``, item_id, share).

    An unchanged item is always found. For others, windows from all over the
    item are looked for: ``near`` is the least cosine between one of them and a
    window of the text in the latent space, ``shared`` the least part of the
    item's words that stand in the text around that window in the same order;
    half of its last quarter has to be among them. Items of under 8 words are
    too common for that and only found unchanged. Null and empty texts hold
    nothing, and a text is listed once for each item. The items are searched in
    blocks of fixed size, so memory doesn't grow with them; each block reads the
    hashed texts once.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, item_id long, share double"
    folder = new_run_dir(docs.sparkSession, "leaks")

    def reading(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "terms": [terms_of(t).tobytes() for t in batch["text"]]})

    # Texts are split and hashed once.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    map_texts(texts, reading, f"id {id_type}, terms binary").write.parquet(f"{folder}/terms")
    read = docs.sparkSession.read.parquet(f"{folder}/terms")
    space = docs.sparkSession.sparkContext.broadcast(latent_space(read))
    docs.sparkSession.createDataFrame([], schema).write.parquet(f"{folder}/found")
    for block in _blocks(items):
        # Terms are too few to tell single words apart, so short items are looked for in the texts.
        short = [(r["item_id"], w) for r in block if 0 < len(w := word_hashes(r["text"])) < SHORT]
        wanted = [(r["item_id"], w) for r in block if len(w := terms_of(r["text"])) >= SHORT]
        if short:
            map_texts(texts, _find_short(short, id_col), schema).write.mode("append").parquet(f"{folder}/found")
        if wanted:
            search = _find_block(wanted, space, id_col, near, shared)
            read.mapInPandas(search, schema).write.mode("append").parquet(f"{folder}/found")
    return docs.sparkSession.read.schema(schema).parquet(f"{folder}/found")


def _find_short(items: list[tuple[int, np.ndarray]], id_col: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Search of texts for unchanged items."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _by_opening(items)
        for batch in batches:
            rows = [(key, i, 1.0) for key, t in zip(batch["id"], batch["text"], strict=True) for i in _exact(word_hashes(t), known)]
            yield pd.DataFrame(rows, columns=[id_col, "item_id", "share"])

    return search


@dataclass
class Flags:
    """Which terms each item holds, and which ones any of them does."""

    item: np.ndarray
    any_item: np.ndarray

    @classmethod
    def of(cls, items: list[np.ndarray]) -> Flags:
        item = np.zeros((len(items), TERMS), bool)
        for row, terms in zip(item, items, strict=True):
            row[terms] = True
        return cls(item, item.any(0))


def _find_block(
    wanted: list[tuple[int, np.ndarray]], sent: Broadcast, id_col: str, near: float, shared: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Search of hashed texts for one block of items, in the latent space ``sent``."""

    def unit(x: np.ndarray) -> np.ndarray:
        return x / (np.linalg.norm(x, axis=1, keepdims=True) + 1e-9)

    # The least part of a window's words that come from the item.
    space, by_size, least = sent.value, {}, 0.75 * shared
    for size in WINDOWS:
        # A window that fits into the least part of an item also fits if the item's opening or end is missing.
        own = [(i, w) for i, w in wanted if size == max([x for x in WINDOWS if x <= shared * len(w)], default=WINDOWS[0])]
        if own:
            parts = [(i, at) for i, (_, w) in enumerate(own) for at in (*range(0, len(w) - size, size // 2), max(0, len(w) - size))]
            vectors = unit(np.stack([space[own[i][1][at : at + size]].sum(0) for i, at in parts])).T
            by_size[size] = (own, np.array(parts), vectors)

    def look(text: np.ndarray, begin: int, found: dict, flags: dict[int, Flags]) -> None:
        """Search one stretch; what is close is read in the whole text."""
        space = sent.value
        words = text[begin : begin + STRETCH]
        sums = np.zeros((len(words) + 1, space.shape[1]), np.float32)
        np.cumsum(space[words], axis=0, out=sums[1:])
        for size, (own, parts, vectors) in by_size.items():
            starts = np.append(np.arange(0, max(0, len(words) - size), size // 4), max(0, len(words) - size))
            # Whole windows with too few words from all items together can't have enough from one.
            known = np.concatenate([[0], np.cumsum(flags[size].any_item[words])])
            ends = np.minimum(starts + size, len(words))
            starts = starts[(starts + size > len(words)) | (known[ends] - known[starts] >= least * size)]
            if not len(starts):
                continue
            close = unit(sums[np.minimum(starts + size, len(words))] - sums[starts]) @ vectors >= near
            at, part = np.divmod(np.flatnonzero(close), close.shape[1])
            i, offset = parts[part].T
            # Close in meaning is common; few of these windows also hold the item's words.
            places = np.minimum(starts[at][:, None] + np.arange(size), len(words) - 1)
            enough = flags[size].item[i[:, None], words[places]].mean(1) >= least
            # Where the item would begin in the text, if nothing before the window is changed.
            firsts = begin + starts[at] - offset
            for first, i in sorted(set(zip(firsts[enough].tolist(), i[enough].tolist(), strict=True))):
                key, item = own[i]
                if found.get(key) == 1:
                    continue
                around = text[max(0, first - len(item) // 2) : first + len(item) + len(item) // 2 + 1]
                share = common_subsequence(item, around) / len(item)
                end = item[-max(2, len(item) // 4) :]
                if share >= shared and common_subsequence(end, around) >= 0.5 * len(end):
                    found[key] = max(share, found.get(key, 0.0))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Which terms each item holds; made here, since the items' own words are far smaller to send.
        flags = {size: Flags.of([w for _, w in own]) for size, (own, *_) in by_size.items()}
        known = _by_opening(wanted)
        for batch in batches:
            rows = []
            for key, terms in zip(batch["id"], batch["terms"], strict=True):
                words = np.frombuffer(terms, "<u2")
                found = dict.fromkeys(_exact(words, known), 1.0)
                for at in range(0, len(words), STRETCH - 4 * WINDOWS[-1]):
                    look(words, at, found, flags)
                rows.extend((key, item, share) for item, share in found.items())
            yield pd.DataFrame(rows, columns=[id_col, "item_id", "share"])

    return search
