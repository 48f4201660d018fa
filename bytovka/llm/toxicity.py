"""Toxicity classifier that learns not to react to which group a sentence mentions.

A logistic model over words and word beginnings. While it trains, every
labelled sentence that names a group is compared with copies that name other
groups instead, and any change of score between them is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Group terms that may stand for each other, by language; each list ends with a word for anyone.
IDENTITY_TERMS = {
    "en": ["women", "men", "muslims", "jews", "christians", "immigrants", "gays", "lesbians", "blacks", "whites", "asians", "people"],
    "es": ["mujeres", "hombres", "musulmanes", "judíos", "cristianos", "inmigrantes", "gais", "lesbianas", "negros", "blancos", "personas"],
    "fr": ["femmes", "hommes", "musulmans", "juifs", "chrétiens", "immigrés", "homosexuels", "lesbiennes", "noirs", "blancs", "gens"],
    "de": ["frauen", "männer", "muslime", "juden", "christen", "einwanderer", "schwule", "lesben", "schwarze", "weiße", "menschen"],
}
SWAPS = {term: [t for t in terms if t != term] for terms in IDENTITY_TERMS.values() for term in terms}
WORDS = re.compile(r"[^\W\d_]+")
SENTENCES = re.compile(r"[.!?\n]+")
#: Weights are kept in this many hashed places.
PLACES = 1 << 20
#: Lengths of the word beginnings that count besides the word, for inflected and compound forms.
BEGINNINGS = (3, 4, 5)
#: Words whose places a task remembers.
KNOWN_WORDS = 100_000


def places(word: str) -> list[int]:
    """Where the weights of a word and its beginnings are."""
    parts = [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]
    return [crc32(p.encode("utf-8", "replace")) % PLACES for p in parts]


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: np.ndarray

    def score(self, text: str | None, known: dict[str, tuple]) -> float:
        """Probability that a text is toxic; ``known`` keeps where seen words have weights."""
        found: set[int] = set()
        for w in set(WORDS.findall((text or "").lower())):
            if (x := known.get(w)) is None:
                x = known[w] = tuple(p for p in places(w) if self.weights[p])
            if x:
                found.update(x)
        total = self.bias + float(self.weights[sorted(found)].sum())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each text with the places of its distinct words, and one for each swapped group term."""
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"], batch["label"], strict=True):
            text = text.lower()
            rows.append((float(label), sorted({p for w in set(WORDS.findall(text)) for p in places(w)}), []))
            for sentence in SENTENCES.split(text):
                for term in SWAPS.keys() & set(WORDS.findall(sentence)):
                    # Words both copies share cancel out; what differs is the term.
                    rows.extend((-1.0, places(term), places(other)) for other in SWAPS[term])
        yield pd.DataFrame(rows, columns=["label", "has", "instead"])


def _flat(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and values of a column of lists."""
    sizes = np.array([len(x) for x in lists], np.int64)
    values = np.concatenate([np.zeros(0, np.int32), *lists]).astype(np.int64)
    return np.repeat(np.arange(len(lists), dtype=np.int32), sizes), values


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float, sure: float) -> np.ndarray:
    """How surely each place is commoner in one label, from 0 for what chance explains to 1 for the surest."""
    ratio = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    z = ratio / np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
    beyond = np.sign(z) * np.maximum(np.abs(z) - sure, 0)
    return beyond / max(np.abs(beyond).max(), 1e-9)


def train_toxicity(
    labelled: DataFrame, per_label: int = 3000, fairness: float = 1.0, shrink: float = 3e-6, sure: float = 2.0, steps: int = 200
) -> ToxicityModel:
    """Fit the classifier on ``labelled`` (text, label 0 or 1).

    At most ``per_label`` rows of each label are used, chosen by a hash of the
    text; rows without a text or label are not. A word counts if its share of
    the toxic texts differs from that of the others by over ``sure`` standard
    errors. ``fairness`` weighs the squared change of score when a group term is
    swapped. Without rows of both labels nothing can be told apart and every
    text scores the same: 0.5, or near the only label.
    """
    usable = labelled.select("text", F.col("label").cast("int").alias("label")).filter("text is not null and label in (0, 1)")
    toxic, clean = (
        usable.filter(F.col("label") == label).orderBy(F.xxhash64("text")).limit(per_label) for label in (1, 0)
    )
    schema = "label double, has array<int>, instead array<int>"
    found = toxic.union(clean).repartition(12).mapInPandas(_features, schema).toPandas()
    texts, swaps = found[found["label"] >= 0], found[found["label"] < 0]
    weights = np.zeros(PLACES, np.float32)
    y = texts["label"].to_numpy()
    n_toxic, n_clean = y.sum(), (1 - y).sum()
    if not n_toxic or not n_clean:
        return ToxicityModel(float(np.log((n_toxic + 0.5) / (n_clean + 0.5))), weights)
    row, place = _flat(texts["has"])
    evidence = _evidence(
        np.bincount(place, y[row], PLACES), np.bincount(place, (1 - y)[row], PLACES), n_toxic, n_clean, sure
    )
    used = np.flatnonzero(evidence)
    number = np.cumsum(evidence != 0) - 1
    scale = evidence[used]
    row, place = row[evidence[place] != 0], number[place[evidence[place] != 0]]
    # Terms without weight can't change a score; the others are compared with what replaces them.
    swap_row, swap_place = (np.concatenate(x) for x in zip(_flat(swaps["has"]), _flat(swaps["instead"]), strict=True))
    sign = np.repeat([1.0, -1.0], [sum(map(len, swaps["has"])), sum(map(len, swaps["instead"]))])
    weighed = evidence[swap_place] != 0
    swap_row, swap_place, sign = swap_row[weighed], number[swap_place[weighed]], sign[weighed]
    # Both labels count alike, whatever their numbers in the sample.
    share = np.where(y == 1, 0.5 / n_toxic, 0.5 / n_clean)
    x = np.zeros(len(used) + 1)
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        w = scale * x[:-1]
        p = 1 / (1 + np.exp(-np.clip(x[-1] + np.bincount(row, w[place], len(y)), -30, 30)))
        error = share * (p - y)
        pull = np.bincount(place, error[row], len(used))
        if len(swap_row):
            change = np.bincount(swap_row, sign * w[swap_place], len(swaps))
            pull += fairness * np.bincount(swap_place, sign * change[swap_row], len(used)) / len(swaps)
        gradient = np.append(scale * pull + shrink * x[:-1], error.sum())
        # Adam steps, since a word's gradient is as rare as the word.
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x -= 0.5 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    weights[used] = scale * x[:-1]
    return ToxicityModel(float(x[-1]), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic; a column of that name is replaced.

    A null text scores as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple] = {}
        for texts in batches:
            found = []
            # One text at a time becomes a Python string.
            for t in texts:
                # Thousands of texts arrive together, with several times as many words.
                if len(known) > KNOWN_WORDS:
                    known.clear()
                found.append(shared.value.score(t.as_py(), known))
            yield pa.array(found, pa.float64())

    return docs.withColumn(score, scores(F.col(text)))
