"""The byte network on texts made up for the test: plain words against shouting and symbols."""

from __future__ import annotations

import random

import numpy as np

from bytovka.llm.byte_network import CHUNK, HOP, ByteNetwork, chunks, score_quality, train_quality


def texts(n, seed):
    draw, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(draw.randint(5, 400))]
        bad = i % 4 == 0
        rows.append((i, " ".join(f"{w.upper()}!!" if bad else w for w in words), int(not bad), "x"))
    return rows


def scores(spark, network, said):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(said)], "doc_id long, text string, score string")
    return [r.score for r in score_quality(docs, network).orderBy("doc_id").collect()]


def test_held_out_accuracy_and_odd_texts(spark):
    labelled = spark.createDataFrame(texts(400, 1), "doc_id long, text string, label int, score string")
    network, new = train_quality(labelled), texts(100, 2)
    found = scores(spark, network, [r[1] for r in new])
    assert sum((s >= 0.5) == bool(r[2]) for s, r in zip(found, new, strict=True)) >= 95
    null, empty, long = scores(spark, network, [None, "", "abc " * 300_000])
    assert null == empty and 0 <= long <= 1
    assert scores(spark, network, []) == []


def test_no_labels_give_even_odds(spark):
    network = train_quality(spark.createDataFrame([], "text string, label int"))
    assert scores(spark, network, ["any"]) == [0.5]


def test_chunks_cover_every_byte():
    for n in (0, 1, CHUNK, CHUNK + 1, CHUNK + HOP, 5000):
        rows = chunks("a" * n)
        covered = np.zeros(n + CHUNK, bool)
        for i, row in enumerate(rows):
            covered[i * HOP : i * HOP + CHUNK] |= row > 0
        assert covered[:n].all() and not covered[n:].any()


def test_scores_do_not_depend_on_neighbours():
    network = ByteNetwork.untrained(1)
    said = [r[1] for r in texts(30, 3)] + ["x" * 200_000, ""]
    alone = [network.score([t])[0] for t in said]
    assert np.allclose(network.score(said), alone, atol=1e-5)


def test_gradient_matches_differences():
    network, draw = ByteNetwork.untrained(2), np.random.default_rng(3)
    network.parts = {k: v.astype(np.float64) for k, v in network.parts.items()}
    network.parts["out"] = draw.normal(size=network.parts["out"].shape)
    rows, starts = draw.integers(0, 256, (5, CHUNK)).astype(np.uint8), np.array([0, 2])
    label, weight = np.array([1.0, 0.0]), np.array([0.5, 0.5])

    def loss():
        p = network.probability(network.combine(network.respond(rows), starts))
        return -(weight * np.where(label == 1, np.log(p), np.log(1 - p))).sum()

    for name, found in network.gradient(rows, starts, label, weight).items():
        part = network.parts[name]
        at = np.unravel_index(np.abs(found).argmax(), part.shape)
        kept = part[at]
        part[at] = kept + 1e-5
        up = loss()
        part[at] = kept - 1e-5
        down = loss()
        part[at] = kept
        assert abs((up - down) / 2e-5 - found[at]) < 1e-3 * max(1, abs(found[at]))
