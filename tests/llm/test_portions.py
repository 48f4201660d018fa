"""Python gets a few texts at a time, whatever number of rows Spark sends together."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa

from bytovka.llm.portions import joined, map_texts


def test_texts_arrive_in_small_portions_and_none_is_lost(spark):
    said = [(None if i % 9 == 0 else i, None if i % 7 == 0 else "é" * (i % 5) * 100) for i in range(500)] + [(2**60 + 1, "long" * 5000)]

    def sizes(frames):
        for f in frames:
            lengths = f["text"].str.len().fillna(0)
            yield pd.DataFrame({"id": f["id"], "text": f["text"], "together": int(lengths.sum() - lengths.max())})

    docs = spark.createDataFrame(said, "id long, text string").coalesce(1)
    found = map_texts(docs, sizes, "id long, text string, together long", size=1000).collect()
    assert [(r.id, r.text) for r in found] == said
    assert max(r.together for r in found) <= 1000


def test_joined_values_keep_their_bounds():
    assert joined(iter([b"a", b"", b"bc"])).to_pylist() == [b"a", b"", b"bc"]
    assert joined([], pa.string()).to_pylist() == []
