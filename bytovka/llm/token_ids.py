"""Byte-level BPE at corpus scale: every distinct word is encoded once, then the ids go back to where the word stands.

Texts are split into words block by block. A block keeps its texts as word
numbers; its distinct words are dealt by their hash, so a word of all blocks is
encoded by one task, and the ids return to the blocks that asked.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .packing import pack, unpack
from .portions import joined, map_texts

#: White space as Unicode defines it; the regex modules disagree about some control characters.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: The same split for texts of Latin letters, ASCII digits and common punctuation, by the faster module.
PLAIN_WORDS = re.compile(r" ?[^\W\d_]+|'(?:s|t|re|ve|m|ll|d)| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
NOT_PLAIN = re.compile(r"[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]")
#: Characters of a block's texts, so that what a task holds doesn't follow the number of rows that arrive together.
BLOCK_CHARS = 1 << 23
#: Encoded words that a task remembers.
KNOWN_WORDS = 100_000


def split_words(text: str) -> list[str]:
    return (WORDS if NOT_PLAIN.search(text) else PLAIN_WORDS).findall(text)


def read_ranks(path: str) -> list[bytes]:
    """The token-byte table of a rank file: the bytes of each id, in order of ids."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


@lru_cache(maxsize=1)
def _encoder(tokens: tuple[bytes, ...]) -> tiktoken.Encoding:
    """Encoder that takes whatever it is given as one word."""
    return tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        n = self[word] = len(self)
        return n


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each portion of texts: its ids, sizes in words, word numbers, and words in order of number."""
    for some in batches:
        numbers, texts = Numbers(), []
        for text in some["text"]:
            words = split_words(text or "")
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
        places = np.concatenate(texts)
        # The commonest words get the lowest numbers, which pack best.
        order = np.argsort(-np.bincount(places, minlength=len(numbers)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        spoken = [w.encode("utf-8", "surrogatepass") for w in numbers]
        body = b"".join(spoken[i] for i in order)
        sizes, places = pack(np.array([len(spoken[i]) for i in order], np.uint32)), pack(rank[places])
        # From what the block holds, so that a repeated task gives the same; equal blocks share their numbers.
        name = hashlib.blake2b(sizes + body + places, digest_size=8).digest()
        yield pd.DataFrame({
            "block": [int.from_bytes(name, "big", signed=True)],
            "ids": [some["id"].tolist()],
            "texts": [pack(np.array([len(t) for t in texts], np.uint32))],
            "places": [places],
            "word_sizes": [sizes],
            "words": [zstandard.ZstdCompressor(level=1).compress(body)],
        })


def _distinct_words(batches: Iterator[pd.DataFrame], n_parts: int) -> Iterator[pd.DataFrame]:
    """The words of each block in up to ``n_parts`` rows, dealt by the words' hashes."""
    for batch in batches:
        for block, sizes, body in zip(batch["block"], batch["word_sizes"], batch["words"], strict=True):
            ends = np.cumsum(unpack(sizes)).tolist()
            data = zstandard.ZstdDecompressor().decompress(body)
            parts: dict[int, tuple[list, list]] = {}
            start = 0
            for number, end in enumerate(ends):
                word = data[start:end]
                numbers, words = parts.setdefault(crc32(word) % n_parts, ([], []))
                numbers.append(number)
                words.append(word)
                start = end
            rows = [(i, block, pack(np.array(n)), pack(np.array([len(w) for w in ws])), b"".join(ws)) for i, (n, ws) in parts.items()]
            yield pd.DataFrame(rows, columns=["part", "block", "numbers", "word_sizes", "words"])


def encode_texts(docs: DataFrame, tokens: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, as (``id_col``, ``token_ids``): little-endian unsigned 32-bit numbers.

    The ids are those that the tiktoken library gives for the table ``tokens``
    without special tokens. A null or empty text has none. Repeated rows and
    ids are encoded as they come; other columns are left out.
    """
    table = docs.sparkSession.sparkContext.broadcast(tuple(tokens))
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = map_texts(
        texts, _blocks, f"block long, ids array<{id_type}>, texts binary, places binary, word_sizes binary, words binary", BLOCK_CHARS
    ).repartition("block")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, known = _encoder(table.value), {}
        for batch in batches:
            for block, numbers, sizes, body in zip(
                batch["block"], batch["numbers"], batch["word_sizes"], batch["words"], strict=True
            ):
                found, start = [], 0
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for end in np.cumsum(unpack(sizes)).tolist():
                    word = body[start:end]
                    if (ids := known.get(word)) is None:
                        ids = known[word] = encoder.encode_ordinary(word.decode("utf-8", "replace"))
                    found.append(ids)
                    start = end
                counts = np.array([len(x) for x in found])
                flat = np.array([i for x in found for i in x])
                yield pd.DataFrame({"block": [block], "numbers": [numbers], "counts": [pack(counts)], "flat": [pack(flat)]})

    # As many parts as the session deals a shuffle into, which is set by the size of the data.
    n_parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = blocks.mapInPandas(lambda rows: _distinct_words(rows, n_parts), "part int, block long, numbers binary, word_sizes binary, words binary")
    encoded = words.repartition("part").mapInPandas(encode, "block long, numbers binary, counts binary, flat binary")

    def reassemble(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        numbers = [unpack(x) for x in words["numbers"]]
        counts = [unpack(x) for x in words["counts"]]
        # ids of word n: flat[start[n]:][:count[n]]
        start, count = (np.zeros(sum(map(len, numbers)), np.int64) for _ in range(2))
        at, flat = 0, [np.zeros(0, "<u4")]
        for n, c, ids in zip(numbers, counts, words["flat"], strict=True):
            start[n], count[n] = at + np.cumsum(c, dtype=np.int64) - c, c
            flat.append(unpack(ids))
            at += len(flat[-1])
        flat = np.concatenate(flat)
        rows = []
        for _, block in texts.iterrows():
            places, first = unpack(block["places"]), 0
            for key, size in zip(block["ids"], unpack(block["texts"]).tolist(), strict=True):
                said = places[first : first + size]
                n = count[said]
                before = np.cumsum(n) - n
                rows.append((key, flat[np.repeat(start[said] - before, n) + np.arange(n.sum())].tobytes()))
                first += size
        return pd.DataFrame(rows, columns=[id_col, "token_ids"])

    return (
        blocks.groupBy("block").cogroup(encoded.groupBy("block"))
        .applyInPandas(reassemble, f"`{id_col}` {id_type}, token_ids binary")
    )


def decode_texts(encoded: DataFrame, tokens: list[bytes], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes of each row's token ids, from the token-byte table ``tokens``."""
    table = encoded.sparkSession.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        look_up = table.value.__getitem__
        return joined(b"".join(map(look_up, np.frombuffer(x.as_buffer(), "<u4").tolist())) for x in column)

    return encoded.withColumn(out, decode(F.col(ids)))

