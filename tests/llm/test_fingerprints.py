"""Fingerprints equal their definition, and groups equal a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from bytovka.llm import fingerprints
from bytovka.llm.fingerprints import fingerprint, fingerprint_groups, similar_fingerprints

TEXTS = ["", " \n", "one", "ONE two", "a b c", "a b c d", "Ä ä É x", "a a a a a a a", "tab\tand\x0bline\x85end end", "x " * 3000]


def by_definition(text, width=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, bits):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if (a ^ b).bit_count() <= bits:
            root[max(find(a), find(b))] = min(find(a), find(b))
    return {n: find(n) for n in nodes}


def test_fingerprints_equal_their_definition():
    for text in [None, *TEXTS]:
        assert fingerprint(text) == by_definition(text)


def signed(n):
    return n - (1 << 64) if n >> 63 else n


@pytest.mark.parametrize(("bits", "cell"), [(3, 1024), (3, 7), (1, 16)])
def test_links_connect_what_all_pairs_connect(spark, tmp_path, monkeypatch, bits, cell):
    monkeypatch.setattr(fingerprints, "CELL", cell)
    draw = random.Random(bits + cell)
    nodes = {0, 1, (1 << 64) - 1}
    for _ in range(120):
        node = draw.getrandbits(64)
        for _ in range(4):
            nodes.add(node)
            for bit in draw.sample(range(64), draw.randint(1, 5)):
                node ^= 1 << bit
    centre = draw.getrandbits(64)  # many fingerprints around one anchor
    nodes |= {centre ^ sum(1 << b for b in draw.sample(range(20, 44), draw.randint(0, 4))) for _ in range(200)}
    table = spark.createDataFrame([(signed(n),) for n in nodes], "node long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in similar_fingerprints(table, str(tmp_path / "work"), bits).collect()]
    found = {n: n for n in nodes}
    while True:  # follow the links until nothing changes
        before = dict(found)
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
        if before == found:
            break
    assert found == components(nodes, bits)


def test_groups_on_odd_rows(spark):
    words = [f"w{i}" for i in range(3000)]
    near = " ".join([*words, "end"])
    rows = [(i + 10, t) for i, t in enumerate(TEXTS)] + [(3, None), (None, "lonely text without id"), (None, near), (7, " ".join(words)), (7, near), (7, near)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, node string")
    found = fingerprint_groups(docs)
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    root = components({by_definition(t) for _, t in rows}, 3)
    least = {}
    for key, text in rows:
        if key is not None:
            node = root[by_definition(text)]
            least[node] = min(key, least.get(node, key))
    expected = [(k, f"{by_definition(t):016x}", least.get(root[by_definition(t)])) for k, t in rows]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert fingerprint_groups(docs.limit(0)).collect() == []
