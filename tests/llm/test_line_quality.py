"""Line rules and text counts, against a plain reading of the same definitions."""

from __future__ import annotations

import re
from collections import Counter

from bytovka.llm.line_quality import clean_lines

PROSE = "The house stands near the river, and its owners keep two boats there for the summer months of the year."


def clean(spark, texts):
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    return [r for r in clean_lines(docs).orderBy("doc_id").collect()]


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    return len({j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)})


def test_failing_lines_go_and_texts_that_lose_most_are_rejected(spark):
    menu = "Home | News | Offers | Rentals | Contact | About | Help"
    shout = " ".join(["BUY!!", "NOW!!", "CHEAP!!"] * 30)
    cleaned = clean(spark, [f"{menu}\n{PROSE}\nWe use cookies.", f"{PROSE}\n{shout}", PROSE])
    assert [r.clean_text for r in cleaned] == [PROSE] * 3
    assert [r.kept for r in cleaned] == [True, False, True]


def test_repeated_words_and_odd_texts(spark):
    texts = [None, "", " \t\r\n", "a b c", "be " * 40, "a b c d e f g h i a b c d e f g h", f"{PROSE} {PROSE}\x0b{PROSE[:60]}",
             "x y " * 9, "word " * 50000, "1 2 3 4 5 6 7 8 9 2 3 4 5 6 7 8 9 1"]
    for r in clean(spark, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_repeat_words == repeated_words(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_repeated_lines_count_from_the_second_on(spark):
    (r,) = clean(spark, ["one\n\ntwo #\none\n \none\n<two>"])
    assert (r.n_dup_lines, r.n_symbols) == (2, 3)


def test_empty_table(spark):
    assert clean(spark, []) == []
