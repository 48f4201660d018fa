"""The classifier on rows made up for the test: an insult, a group that labelled insults often name, and neutral talk."""

from __future__ import annotations

import random

import pytest

from bytovka.llm.toxicity import score_toxicity, train_toxicity

FILLER = [f"word{c}{d}" for c in "abcdefgh" for d in "klmnopq"]


def texts(n, seed=1):
    """Toxic texts hold an insult; four in five of them also name women, whom few other texts name."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        words = draw.sample(FILLER, 12)
        if i % 3 == 0:
            words += ["zounderkite"] + ["women"] * (i % 15 > 0)
        elif i % 10 == 1:
            words += ["women"]
        draw.shuffle(words)
        rows.append((i, " ".join(words) + ".", int(i % 3 == 0), "x"))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(texts(600), "doc_id long, text string, label int, score string")


def scores(spark, model, *said):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(said)], "doc_id long, text string, score string")
    return [r.score for r in score_toxicity(docs, model).orderBy("doc_id").collect()]


def test_held_out_accuracy(spark, labelled):
    model, new = train_toxicity(labelled), texts(200, seed=9)
    found = scores(spark, model, *(r[1] for r in new))
    assert sum((s >= 0.3) == bool(r[2]) for s, r in zip(found, new, strict=True)) >= 190


def test_swapping_the_group_changes_the_score_less_with_the_penalty(spark, labelled):
    said = ["the women spoke first", "the men spoke first"]
    free, fair = (train_toxicity(labelled, fairness=f) for f in (0.0, 10.0))
    gaps = [abs(a - b) for a, b in (scores(spark, m, *said) for m in (free, fair))]
    assert gaps[1] < gaps[0] / 3


def test_odd_texts_and_empty_tables(spark, labelled):
    model = train_toxicity(labelled)
    null, empty, long = scores(spark, model, None, "", "word " * 200_000 + "zounderkite")
    assert null == empty < 0.5 and 0 <= long <= 1
    assert scores(spark, model) == []
    assert scores(spark, train_toxicity(labelled.limit(0)), "any") == [0.5]
    assert scores(spark, train_toxicity(labelled.filter("label = 0")), "any")[0] < 0.1
