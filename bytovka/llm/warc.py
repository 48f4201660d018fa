"""Web archives: write page captures as WARC files, read them back, and merge their indexes into capture histories.

Each archive file is one sorted capture run. The merge deals the runs by ranges
of URL key and time, and every task merges its stretch of all runs with a loser
tree, so the histories come out in one global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE = (
    "page_id long, url string, captured_at string, payload_bytes long, payload_digest string, record_type string,"
    " refers_to long, archive string, offset long"
)
#: Capture histories are in this order.
ORDER = ("url_key", "captured_at", "page_id")
#: A WARC file ends every record with two line breaks, which the text writer puts after every row.
RECORD_END = "\r\n\r\n"
#: Digits of base 32 as ``conv`` writes them, and as digests are written.
CONV_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1 of the text's UTF-8 bytes: every five hex digits are four digits of base 32."""
    digest = F.sha1(text.cast("binary"))
    pieces = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*pieces), CONV_DIGITS, BASE32_DIGITS)


def url_key(url: Column) -> Column:
    """Sort key that groups a site's captures: host labels reversed, then port and path, in lower case."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(www\d*\.)?", "")
    host = F.regexp_extract(bare, r"^[^/:?#]*", 0)
    rest = F.substring(bare, F.length(host) + 1, F.length(bare))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def write_captures(pages: DataFrame, path: str, captured_at: Column, min_payload: int = 0) -> None:
    """Write one WARC record for each row of ``pages`` (page_id, url, html) into gzipped archives under ``path``.

    Of captures with the same payload of at least ``min_payload`` bytes, the one
    with the largest page_id is stored as a response; the others become revisit
    records that refer to it and keep only its HTTP header. A null payload is
    empty, a null URL leaves out the target header.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    captures = pages.select(
        "page_id",
        # A line break in an address would end its header.
        F.regexp_replace("url", r"[\r\n]+", "%0A").alias("url"),
        html.alias("html"),
        F.octet_length(html).alias("size"),
        sha1_base32(html).alias("digest"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    # Only payloads captured twice or more, by digest; the pages themselves aren't grouped.
    stored = (
        captures.filter(F.col("size") >= min_payload)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    refers = captures.select("page_id", "digest").join(stored, "digest").filter("page_id < stored_id").distinct()
    found = captures.join(refers, ["page_id", "digest"], "left")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"),
        F.lit("\r\n\r\n"),
    )
    revisit = F.col("stored_id").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.col("page_id").cast("string"),
        F.lit(">\r\nWARC-Date: "),
        F.col("date"),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), "url"), F.lit("")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Refers-To: <urn:page:"),
                F.col("stored_id").cast("string"),
                F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ),
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
    )
    # maxRecordsPerFile keeps an archive small enough to be read by one task.
    found.select(record.alias("value")).write.option("maxRecordsPerFile", 2000).text(
        path, compression="gzip", lineSep=RECORD_END
    )


def parse_archive(data: bytes) -> Iterator[dict]:
    """The captures of one uncompressed archive; lengths are followed, so payloads may hold anything."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(re.findall(r"^([\w-]+): (.*?)\r?$", data[at:end].decode(), re.M))
        block_at = end + 4
        block_end = block_at + int(head["Content-Length"])
        http_end = data.index(b"\r\n\r\n", block_at, block_end) + 4
        length = re.search(rb"\nContent-Length: (\d+)", data[block_at:http_end])
        refers = re.search(r"-?\d+", head.get("WARC-Refers-To", ""))
        yield {
            "page_id": int(re.search(r"-?\d+", head["WARC-Record-ID"])[0]),
            "url": head.get("WARC-Target-URI"),
            "captured_at": head["WARC-Date"],
            "payload_bytes": int(length[1]),
            "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
            "record_type": head["WARC-Type"],
            "refers_to": int(refers[0]) if refers else None,
            "offset": at,
            "payload": data[http_end:block_end],
        }
        at = block_end + 4


def index_archives(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Write the index of the archives under ``path``, one sorted capture run for each, and return it.

    Every record is read back, and the payload of a stored response is checked
    against its digest; a damaged record is an error.
    """
    def index(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                found = []
                for c in parse_archive(gzip.decompress(content)):
                    payload = c.pop("payload")
                    if c["record_type"] == "response":
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if (digest, len(payload)) != (c["payload_digest"], c["payload_bytes"]):
                            raise ValueError(f"damaged record at byte {c['offset']} of {name}")
                    found.append(c | {"archive": name.rpartition("/")[2]})
                rows = pd.DataFrame(found, columns=[x.split()[0] for x in CAPTURE.split(", ")])
                yield rows.astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    found = files.select("path", "content").mapInPandas(index, CAPTURE).withColumn("url_key", url_key(F.col("url")))
    found.sortWithinPartitions("archive", *ORDER).write.parquet(index_path)
    return spark.read.parquet(index_path)


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node keeps the loser of its match, so a step replays one path."""
    k = len(runs)
    if not k:
        return
    ends = [iter(r) for r in runs]
    # An exhausted run sorts after every row; the run's number breaks ties.
    heads = [(0, next(e), i) if r else (1, (), i) for i, (r, e) in enumerate(zip(runs, ends, strict=True))]
    losers: list = [None] * k

    def play(leaf: int) -> int | None:
        """Carry a run up from its leaf; None if it waits for an opponent that hasn't come yet."""
        winner, node = leaf, (leaf + k) // 2
        while node:
            if losers[node] is None:
                losers[node] = winner
                return None
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        return winner

    best = None
    for leaf in range(k):
        won = play(leaf)
        best = won if won is not None else best
    while heads[best][0] == 0:
        yield heads[best][1]
        row = next(ends[best], None)
        heads[best] = (0, row, best) if row is not None else (1, (), best)
        best = play(best)


def capture_histories(runs: DataFrame, range_rows: int = 100_000) -> DataFrame:
    """Merge the index runs of all archives by URL key and time.

    The rows come in one global order of URL key, time and page id: the output's partitions follow each other. The ranges hold about
    ``range_rows`` rows each and cut between any two captures, also of one URL,
    so a much-captured page is spread over tasks.
    """
    at = [runs.columns.index(c) for c in ORDER]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if not rows:
            return
        stretch = pd.concat(rows, ignore_index=True).astype({"refers_to": "Int64"})
        heads: dict[str, list[tuple]] = {}
        keys = stretch.iloc[:, at].itertuples(index=False, name=None)
        for i, (archive, key) in enumerate(zip(stretch["archive"], keys, strict=True)):
            heads.setdefault(archive, []).append((*key, i))
        merged = [row[-1] for row in merge_runs(list(heads.values()))]
        yield stretch.iloc[merged]

    n = max(-(-runs.count() // range_rows), int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = runs.repartitionByRange(n, *ORDER).sortWithinPartitions("archive", *ORDER)
    return dealt.mapInPandas(merge, runs.schema)


def seconds_after(start: datetime, seconds: Column) -> Column:
    """Capture time of a table that only numbers its pages: one second after the other."""
    return F.timestamp_seconds(F.lit(int(start.timestamp())) + seconds)
