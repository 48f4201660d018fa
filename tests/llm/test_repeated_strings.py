"""What is cut equals a count of every 400-byte string, on texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from bytovka.llm import repeated_strings
from bytovka.llm.repeated_strings import LENGTH, remove_repeated


def brute_force(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if count[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\x01" * LENGTH
        runs = sum(x > y for x, y in zip(gone, b"\x00" + gone, strict=False))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def corpus():
    draw = random.Random(3)

    def prose(n):
        return "".join(draw.choices("abcdefé ", k=n))

    a, b, edge = prose(900), prose(420), prose(390)
    texts = [None, "", a, a, a[100:700], prose(50) + a + prose(70), b + prose(300), prose(33) + b, prose(20) + b[5:] + a[:450],
             "x" * 1500, "ab " * 400, "This is " * 70, edge + prose(20), edge + prose(20), b + a[:400] + b, prose(2000), a[:399], a[1:401]]
    # One edit every 300 bytes leaves nothing long enough.
    texts.append("".join(c if i % 300 else "#" for i, c in enumerate(a)))
    return texts


def cut(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_spans string")
    return [
        (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes))
        for r in remove_repeated(docs.repartition(4)).orderBy("doc_id").collect()
    ]


def test_cuts_equal_a_count_of_all_strings(spark):
    texts = corpus()
    assert cut(spark, texts) == brute_force(texts)


def test_hot_anchors_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "HOT", 3)
    texts = corpus()
    assert cut(spark, texts) == brute_force(texts)


def test_unique_strings_between_close_copies_of_a_hot_line_stay(spark, monkeypatch):
    monkeypatch.setattr(repeated_strings, "HOT", 3)
    draw, texts = random.Random(5), []
    for _ in range(5):
        line = "".join(draw.choices("abcdef ", k=190))
        own = ["".join(draw.choices("abcdef ", k=n)) for n in (160, 20, 160) * 12]
        texts += [a + line + b + line + c for a, b, c in zip(own[::3], own[1::3], own[2::3], strict=True)]
    assert cut(spark, texts) == brute_force(texts) == [(len(t), 0, 0, t.encode()) for t in texts]


def test_empty_table(spark):
    assert cut(spark, []) == []


def test_copies_of_a_row_repeat_each_other(spark):
    text = "".join(random.Random(8).choices("abcdef ", k=500))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "other"), (1, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated(docs).collect()) == [0, 0, 500, 500]


def test_anchors_that_pass_a_full_filter_change_nothing(spark, monkeypatch):
    texts = corpus()
    monkeypatch.setattr(repeated_strings, "passes", lambda anchors, bits: anchors == anchors)
    assert cut(spark, texts) == brute_force(texts)


def test_no_table_that_grows_with_the_texts_is_sent_whole(spark, capsys):
    docs = spark.createDataFrame(list(enumerate(corpus())), "doc_id long, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        remove_repeated(docs).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "Broadcast" not in capsys.readouterr().out
