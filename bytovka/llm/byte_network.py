"""Text quality from raw bytes: a small convolutional network, trained and run with numpy.

A text is cut into overlapping chunks that cover all of its bytes. Learned
filters slide over each chunk and keep their strongest response; the responses'
mean and maximum over all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes in a chunk and between two chunk starts, in a filter, and between two places where it looks.
CHUNK, HOP, WIDTH, STRIDE = 512, 496, 8, 2
#: Numbers that describe a byte, and filters.
DEPTH, FILTERS = 6, 32
#: Chunks that are in memory as filter inputs at a time.
BLOCK = 256


def chunks(text: str | None) -> np.ndarray:
    """All bytes of a text as rows of ``CHUNK`` bytes; the last row, or that of an empty text, ends in zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    n = 1 + max(0, -(-(len(data) - CHUNK) // HOP))
    padded = np.zeros((n - 1) * HOP + CHUNK, np.uint8)
    padded[: len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::HOP]


@dataclass
class ByteNetwork:
    parts: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        parts = {
            "bytes": draw.normal(0, 1, (256, DEPTH)),
            "filters": draw.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)),
            "floor": np.zeros(FILTERS),
            "out": np.zeros(2 * FILTERS),
            "bias": np.zeros(1),
        }
        return cls({k: v.astype(np.float32) for k, v in parts.items()})

    def windows(self, rows: np.ndarray) -> np.ndarray:
        """What the filters see of each chunk, as (chunks, places, WIDTH * DEPTH)."""
        seen = self.parts["bytes"][rows].reshape(len(rows), -1)
        return np.lib.stride_tricks.sliding_window_view(seen, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH]

    def respond(self, rows: np.ndarray) -> np.ndarray:
        """Strongest response of every filter in every chunk."""
        found = [np.zeros((0, FILTERS), np.float32)]
        for at in range(0, len(rows), BLOCK):
            seen = self.windows(rows[at : at + BLOCK])
            strength = np.ascontiguousarray(seen).reshape(-1, WIDTH * DEPTH) @ self.parts["filters"]
            found.append(strength.reshape(len(seen), -1, FILTERS).max(1))
        return np.maximum(np.concatenate(found) + self.parts["floor"], 0)

    def combine(self, responses: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Mean and maximum over the chunks of each text; ``starts`` are the texts' first chunks."""
        sizes = np.diff(np.append(starts, len(responses)))
        mean = np.add.reduceat(responses, starts) / sizes[:, None]
        return np.hstack([mean, np.maximum.reduceat(responses, starts)])

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.parts["out"] + self.parts["bias"], -30, 30)))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        found, waiting, n = [np.zeros(0)], [], 0
        for i, text in enumerate(texts):
            waiting.append(chunks(text))
            n += len(waiting[-1])
            if n >= BLOCK or i == len(texts) - 1:
                starts = np.cumsum([0, *map(len, waiting[:-1])])
                rows = waiting[0] if len(waiting) == 1 else np.concatenate(waiting)
                found.append(self.probability(self.combine(self.respond(rows), starts)))
                waiting, n = [], 0
        return np.concatenate(found)

    def gradient(self, rows: np.ndarray, starts: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict:
        """Gradient of the weighted cross-entropy; only each filter's strongest place in a chunk takes part."""
        p, found = self.parts, []
        for at in range(0, len(rows), BLOCK):
            seen = self.windows(rows[at : at + BLOCK])
            strength = (np.ascontiguousarray(seen).reshape(-1, WIDTH * DEPTH) @ p["filters"]).reshape(len(seen), -1, FILTERS)
            place = strength.argmax(1)
            best = np.take_along_axis(strength, place[:, None], 1)[:, 0] + p["floor"]
            found.append((place, best, seen[np.arange(len(seen))[:, None], place]))
        place, best, inputs = (np.concatenate(x) for x in zip(*found, strict=True))
        responses = np.maximum(best, 0)
        pooled = self.combine(responses, starts)
        error = weight * (self.probability(pooled) - label)
        sizes = np.diff(np.append(starts, len(rows)))
        text = np.repeat(np.arange(len(starts)), sizes)
        back = error[:, None] * p["out"]
        top = responses == pooled[text, FILTERS:]
        pull = back[text, :FILTERS] / sizes[text, None] + back[text, FILTERS:] * top
        pull = (pull * (best > 0)).astype(np.float32)
        to_bytes = (pull[:, :, None] * p["filters"].T).reshape(-1, DEPTH)
        at = (place * STRIDE)[:, :, None] + np.arange(WIDTH)
        which = np.take_along_axis(rows, at.reshape(len(rows), -1), 1).ravel()
        return {
            "bytes": np.stack([np.bincount(which, to_bytes[:, d], 256) for d in range(DEPTH)], 1),
            "filters": np.einsum("cf,cfi->if", pull, inputs),
            "floor": pull.sum(0),
            "out": pooled.T @ error,
            "bias": error.sum(keepdims=True),
        }


def train_quality(
    labelled: DataFrame, per_label: int = 1500, passes: int = 10, seed: int = 7
) -> ByteNetwork:
    """Fit the network on ``labelled`` (text, label 0 or 1).

    At most ``per_label`` rows of each label are used, chosen by a hash of the
    text, each with its whole text. Both labels weigh the same. Rows without a text or label are not used;
    with none left, every text scores 0.5.
    """
    usable = labelled.select("text", F.col("label").cast("int").alias("label")).filter("text is not null and label in (0, 1)")
    parts = [usable.filter(F.col("label") == x).orderBy(F.xxhash64("text")).limit(per_label) for x in (0, 1)]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"chunks": [chunks(text).tobytes() for text in batch["text"]], "label": batch["label"]})

    sample = parts[0].union(parts[1]).repartition(12).mapInPandas(cut, "chunks binary, label int").toPandas()
    # The order in which rows arrive must not matter.
    sample = sample.sort_values("chunks", ignore_index=True)
    network, draw = ByteNetwork.untrained(seed), np.random.default_rng(seed)
    texts = [np.frombuffer(x, np.uint8).reshape(-1, CHUNK) for x in sample["chunks"]]
    label = sample["label"].to_numpy(np.float32)
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum())) * len(label)
    mean = {k: np.zeros_like(v) for k, v in network.parts.items()}
    square = {k: np.zeros_like(v) for k, v in network.parts.items()}
    step, batch = 0, 32
    total = passes * -(-len(texts) // batch)
    for _ in range(passes):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            rows, starts = np.concatenate([texts[i] for i in some]), np.cumsum([0, *(len(texts[i]) for i in some[:-1])])
            found = network.gradient(rows, starts, label[some], share[some] / len(some))
            rate = 0.01 * (1 - step / total)
            step += 1
            for k, g in found.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                move = (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
                network.parts[k] = (network.parts[k] - rate * move).astype(np.float32)
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability that the whole text has label 1; a column of that name is replaced.

    A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)), dtype="float64")

    return docs.withColumn(score, scores(F.col(text)))
