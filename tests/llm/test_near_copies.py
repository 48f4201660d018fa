"""Groups equal those of a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from bytovka.llm.near_copies import bitmap, most_shared, near_copy_groups, signatures
from bytovka.llm.shingles import shingle_set


def shingles(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width, percent):
    sets, root = [shingles(t, width) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(key, least.get(find(i), key))
    return sorted((key, len(sets[i]), least[find(i)]) for i, (key, _) in enumerate(rows))


def edited(draw, words, n):
    words = list(words)
    for _ in range(n):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def corpus(seed):
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    base = draw.choices(vocabulary, k=150)
    # One large family around the limit of similarity, in which copies of copies drift apart.
    texts = [" ".join(edited(draw, base, draw.randrange(5))) for _ in range(150)]
    for _ in range(30):
        chain = draw.choices(vocabulary, k=draw.choice([4, 6, 7, 9, 40, 300]))
        for _ in range(4):
            texts.append(" ".join(chain))
            chain = edited(draw, chain, max(1, len(chain) // 60))
            chain += ["tail"] * draw.randrange(2)
    passage = " ".join(draw.choices(vocabulary, k=60))
    texts += [passage + " " + " ".join(draw.choices(vocabulary, k=draw.randrange(12))) for _ in range(60)]
    texts += [None, "", " \n", "one", "ONE", "one two", "É x y z", "é x y z", texts[0], texts[0].upper()]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("seed", "width", "percent"), [(1, 4, 85), (2, 4, 85), (1, 5, 80)])
def test_groups_equal_all_pairs(spark, seed, width, percent):
    rows = corpus(seed)
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n int").repartition(5)
    found = near_copy_groups(docs, width=width, percent=percent).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, width, percent)


def test_texts_that_share_an_id_or_have_none_keep_their_links(spark):
    words = [[f"{i}w{j}" for j in range(100)] for i in range(21)]
    rows = [(1, " ".join(w)) for w in words[:20]] + [(10 + i, " ".join([*w, "more"])) for i, w in enumerate(words)]
    docs = spark.createDataFrame([*rows, (None, " ".join(words[20]))], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in near_copy_groups(docs).collect()}
    assert found == {(1, 1), *((10 + i, 1) for i in range(20)), (30, 30), (None, 30)}


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_similar_sets_share_a_signature_whatever_is_frequent():
    draw = np.random.default_rng(4)
    for frequent_share in (0.0, 0.5, 0.95, 1.0):
        counts = np.where(draw.random(1024) < frequent_share, 50, draw.integers(0, 9, 1024)).astype(np.uint16)
        for n in (6, 7, 13, 40, 150, 2000):
            for _ in range(20):
                a = np.unique(draw.integers(0, 1 << 62, n, np.uint64))
                gone = draw.integers(0, int(0.15 * n) + 1)
                added = draw.integers(0, 1 << 62, max(0, int((n - gone) / 0.85) - n), np.uint64)
                b = np.union1d(draw.permutation(a)[gone:], added)
                both = len(np.intersect1d(a, b))
                if 100 * both >= 85 * (len(a) + len(b) - both):
                    assert np.intersect1d(*(signatures(x, counts, 20, 85)[0] for x in (a, b))).size


def test_shingle_counts():
    for text in ("a b c d e", "a a a a a a", "a b", "", None, "x\ty\x0bz\rq  w"):
        assert len(shingle_set(text, 4)) == len(shingles(text))


def test_bitmaps_never_understate_what_two_sets_share():
    draw = np.random.default_rng(4)
    for _ in range(300):
        pool = draw.integers(0, 1 << 63, draw.integers(1, 900), np.uint64)
        a, b = (np.unique(draw.choice(pool, draw.integers(1, len(pool) + 1), replace=False)) for _ in range(2))
        shared = len(np.intersect1d(a, b))
        assert shared <= most_shared(bitmap(a), bitmap(b), len(a), len(b)) <= min(len(a), len(b))
