"""Remove long strings that stand anywhere else in the corpus, exactly, byte by byte.

Every string of the wanted length holds an anchor that depends on its own bytes
only, so equal strings have equal anchors at equal places. Texts meet at their
shared anchors, where all strings around the anchor are compared by their
hashes; no text is ever compared with all others. Passages of many words are
found in the same way, in texts where a code of fixed length stands for each word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import new_run_dir
from .portions import joined, map_texts
from .shingles import BYTES, mix, powers, word_hashes

#: Length of a removed string, of the anchors in it, and the number of places an anchor can have in it.
LENGTH, ANCHOR = 400, 64
PLACES = LENGTH - ANCHOR + 1
#: Characters that stand for a word where passages are compared; ``LENGTH`` of them are 50 words.
CODE = 8
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: An anchor's surroundings: all strings that hold it.
AROUND = PLACES - 1 + LENGTH
#: From so many texts on, the strings around an anchor are compared as rows of their own.
HOT = 50_000
#: Bits for each shared anchor in the filter that every task gets, and the most that a filter has, which are 32 MB.
FILTER_BITS, MOST_BITS = 32, 1 << 28
#: Bits in one of Spark's bitmaps.
BITMAP = 1 << 15
PLACE_BITS = np.uint64((1 << 30) - 1)


def to_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place on, along the last axis."""
    up, down = powers(data.shape[-1] + 1)
    sums = np.zeros((*data.shape[:-1], data.shape[-1] + 1), np.uint64)
    np.cumsum(BYTES[data] * up[: data.shape[-1]], axis=-1, out=sums[..., 1:])
    return mix((sums[..., length:] - sums[..., :-length]) * down[: data.shape[-1] - length + 1])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors: the smallest hash in each string of ``LENGTH`` bytes, the first if equal."""
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    found = hashes(data, ANCHOR)
    ranked = np.full(-(-len(found) // PLACES) * PLACES, ~np.uint64(0))
    ranked[: len(found)] = (found & ~PLACE_BITS) | np.arange(len(found), dtype=np.uint64)
    rows = ranked.reshape(-1, PLACES)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    n = len(found) - PLACES + 1
    places = np.unique(np.minimum(ahead[:n], behind[PLACES - 1 : PLACES - 1 + n]) & PLACE_BITS).astype(np.int64)
    return places, found[places]


def spans(starts: np.ndarray) -> list[tuple[int, int]]:
    """Runs of bytes, as (start, end), that strings from sorted ``starts`` on cover."""
    new = np.flatnonzero(np.diff(starts) > LENGTH) + 1
    return list(zip(starts[np.append(0, new)].tolist(), (starts[np.append(new - 1, len(starts) - 1)] + LENGTH).tolist(), strict=True))


def _list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's distinct anchors, and whether the text holds one twice."""
    for batch in batches:
        if not len(batch):
            continue
        found, times = zip(*(np.unique(anchors(to_bytes(t))[1], return_counts=True) for t in batch["text"]), strict=True)
        yield pd.DataFrame({
            "key": np.repeat(batch["key"].to_numpy(), [len(x) for x in found]),
            "anchor": np.concatenate(found).view(np.int64),
            "twice": np.concatenate(times) > 1,
        })


def anchor_filter(shared: DataFrame) -> np.ndarray:
    """Bitmap of the lowest bits of all anchors in ``shared``; a few others look as if they were in it."""
    size = min(MOST_BITS, max(BITMAP, 1 << (FILTER_BITS * shared.count()).bit_length()))
    place = F.pmod("anchor", F.lit(size)) + 1
    bitmaps = shared.groupBy(F.bitmap_bucket_number(place).alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    found = np.zeros((size // BITMAP, BITMAP // 8), np.uint8)
    for r in bitmaps.collect():
        found[r["number"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return found.ravel()


def passes(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which anchors (unsigned) an ``anchor_filter`` lets through: all shared ones and a few more."""
    place = (anchors & np.uint64(8 * len(bits) - 1)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _surroundings(sent: Broadcast) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The bytes around each anchor that passes the filter ``sent``, once for equal ones of a text.

    ``firsts`` are the places where they begin in the text, negative if before it.
    An anchor that passes by chance stands alone and repeats nothing.
    """
    columns = ["key", "anchor", "low", "high", "around", "firsts"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"], batch["text"], strict=True):
                data = to_bytes(text)
                places, found = anchors(data)
                keep = passes(found, sent.value)
                if not keep.any():
                    continue
                places, found = places[keep], found[keep]
                padded = np.concatenate([np.zeros(PLACES - 1, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                seen: dict[tuple, list[int]] = {}
                for place, anchor in zip(places.tolist(), found.view(np.int64).tolist(), strict=True):
                    first = place - PLACES + 1
                    inside = (max(0, -first), min(AROUND, len(data) - first))
                    seen.setdefault((anchor, *inside, padded[place : place + AROUND].tobytes()), []).append(first)
                rows.extend((key, *around, firsts) for around, firsts in seen.items())
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    return read


def _strings(around: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all strings in each row's surroundings, and which of them lie within the text."""
    data = np.frombuffer(b"".join(around["around"]), np.uint8).reshape(-1, AROUND)
    place = np.arange(PLACES)
    whole = (place >= around["low"].to_numpy()[:, None]) & (place + LENGTH <= around["high"].to_numpy()[:, None])
    return np.concatenate([hashes(x, LENGTH) for x in np.array_split(data, 1 + len(data) // 2000)]), whole


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of strings that occur twice or more; the rows of an anchor follow each other."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        strings, whole = _strings(rows)
        anchor = rows["anchor"].to_numpy().view(np.uint64)
        # Equal surroundings in one text count as often as they are there.
        times = rows["firsts"].map(len).to_numpy()
        repeated = np.zeros(whole.shape, bool)
        for place in range(PLACES):
            _, which = np.unique(strings[:, place] ^ mix(anchor), return_inverse=True)
            some = whole[:, place]
            repeated[:, place] = some & (np.bincount(which, times * some)[which] > 1)
        out = []
        for i in np.flatnonzero(repeated.any(1)).tolist():
            starts = np.flatnonzero(repeated[i])
            for first in rows["firsts"].iat[i]:
                out.extend((rows["key"].iat[i], *span) for span in spans(starts + first))
        return pd.DataFrame(out, columns=["key", "start", "end"])

    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["anchor"].iat[-1]
        done = batch["anchor"] != last
        if done.any():
            yield settle(pd.concat([*waiting, batch[done]], ignore_index=True))
            waiting = []
        waiting.append(batch[~done])
    if waiting:
        yield settle(pd.concat(waiting, ignore_index=True))


def _string_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string around a hot anchor as a row, with its place there."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.iloc[at : at + 500]
            strings, whole = _strings(rows)
            # A string that holds two anchors, or one anchor twice, must not meet itself.
            strings ^= mix(rows["anchor"].to_numpy().view(np.uint64))[:, None]
            for i, firsts in enumerate(rows["firsts"]):
                place = np.flatnonzero(whole[i])
                for first in firsts:
                    yield pd.DataFrame({
                        "string": strings[i, place].view(np.int64), "place": place, "key": rows["key"].iat[i], "start": place + first,
                    })


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Bytes of ``texts`` (key, text) that repeated strings cover: ``key`` and ``spans``, an array of (start, end)."""
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "repeated_strings")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    held = saved(map_texts(texts, _list_anchors, "key long, anchor long, twice boolean"), "anchors")
    shared = held.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).filter("n > 1 or twice")
    shared = saved(shared.select("anchor", "n"), "shared")
    sent = spark.sparkContext.broadcast(anchor_filter(shared))
    around = saved(
        map_texts(texts, _surroundings(sent), "key long, anchor long, low int, high int, around binary, firsts array<long>"),
        "around",
    )
    # Each stands in over HOT texts, so they are always few.
    hot = F.broadcast(shared.filter(F.col("n") > HOT).select("anchor"))
    usual = around.join(hot, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    found = usual.mapInPandas(_compare, "key long, start long, end long")
    rows = around.join(hot, "anchor").mapInPandas(_string_rows, "string long, place int, key long, start long")
    twice = rows.groupBy("string", "place").count().filter("count > 1").select("string", "place")
    hot_found = rows.join(twice, ["string", "place"]).select("key", "start", (F.col("start") + LENGTH).alias("end"))
    spans_of = found.union(hot_found).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return saved(spans_of, "spans")


def word_codes(texts: pa.Array) -> pa.Array:
    """Texts with ``CODE`` characters in place of each word and nothing between them; A-Z count as a-z."""
    places = np.arange(0, 6 * CODE, 6, dtype=np.uint64)
    hashed = (word_hashes(t.as_py())[:, None] for t in texts)
    return joined((((h >> places & np.uint64(63)) + np.uint64(48)).astype(np.uint8).tobytes() for h in hashed), pa.string())


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passages: bool = False) -> DataFrame:
    """Cut every byte that a string of 400 bytes covers which also starts elsewhere in ``docs``.

    Elsewhere is any other place, in the same text too; strings overlap freely
    and are judged on the texts as given. With ``passages``, the words of
    passages of 50 or more words that also stand elsewhere are cut as well,
    however short they are and whatever is between them. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept_bytes``, the
    rest joined; as bytes, since a cut may fall within a character. Input columns
    of these names are replaced. A null text is empty. Copies of a row repeat
    each other.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_bytes")
    key = F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text")).filter(F.octet_length("text") >= LENGTH)
    cut = docs.withColumn("_key", key).join(repeated_spans(texts).toDF("_key", "_spans"), "_key", "left")
    words = F.lit(None).cast("array<long>")
    of_words = [words, words]
    if passages:
        coded = docs.select(key.alias("key"), F.arrow_udf(word_codes, "string")(F.col(text_col)).alias("text"))
        cut = cut.join(repeated_spans(coded).toDF("_key", "_words"), "_key", "left")
        of_words = [F.col("_words.start"), F.col("_words.end")]
    keep_rest = F.arrow_udf(_keep_rest, "n_removed long, n_spans long, kept_bytes binary")
    return (
        cut.withColumn("_cut", keep_rest(F.col(text_col), F.col("_spans.start"), F.col("_spans.end"), *of_words))
        .select(*docs.columns, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), "_cut.*")
    )


def _of_words(data: bytes, starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Bytes of a text's words that lie whole within spans of its ``word_codes``."""
    words = [m.span() for m in WORD.finditer(data)]
    whole = ((-(-a // CODE), b // CODE) for a, b in zip(starts, ends, strict=True))
    return [(words[a][0], words[b - 1][1]) for a, b in whole]


def _keep_rest(texts: pa.Array, starts: pa.Array, ends: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
    """What is left of texts without the bytes from ``starts`` to ``ends`` and the word codes from ``first`` to ``last``."""
    removed, n_runs = [], []

    def rests() -> Iterator[bytes]:
        for row in zip(texts, starts, ends, first, last, strict=True):
            text, start, end, a_word, b_word = (x.as_py() for x in row)
            data, at, runs, kept = (text or "").encode("utf-8", "replace"), 0, 0, []
            cuts = list(zip(start, end, strict=True)) if start is not None else []
            if a_word is not None:
                cuts += _of_words(data, a_word, b_word)
            for a, b in sorted(cuts):
                if a > at or not runs:
                    runs += 1
                    kept.append(data[at:a])
                at = max(at, b)
            kept.append(data[at:])
            rest = b"".join(kept)
            removed.append(len(data) - len(rest))
            n_runs.append(runs)
            yield rest

    kept_bytes = joined(rests())
    return pa.StructArray.from_arrays(
        [pa.array(removed, pa.int64()), pa.array(n_runs, pa.int64()), kept_bytes], ["n_removed", "n_spans", "kept_bytes"]
    )
