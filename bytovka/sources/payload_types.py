"""Which fields landed payloads hold, and with which JSON types, so that a change at the portal is noticed."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "path string, json_type string, occurrences bigint, first_seen timestamp_ntz, last_seen timestamp_ntz"


def json_type(value: object) -> str:
    """'object', 'list', 'text', 'boolean', 'null', 'whole' or 'fraction'; a number is whole by its value."""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "whole" if value == value // 1 else "fraction"
    return {dict: "object", list: "list", str: "text"}[type(value)]


def values(body: dict) -> Iterator[tuple[str, str]]:
    """Path and JSON type of every value in a body, at any depth."""
    waiting = [("", body)]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for at, v in inner:
            yield at, json_type(v)
        waiting += [(at, v) for at, v in inner if isinstance(v, (dict, list))]


def field_types(fetches: DataFrame) -> DataFrame:
    """Every path and JSON type in the bodies of ``fetches`` (body, fetched_at): how often, and first and last seen.

    Bodies that aren't JSON objects are passed over. A task adds up its own
    counts first, so what is shuffled follows the number of different fields.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[tuple[str, str], list] = {}
            for text, at in zip(batch["body"], batch["fetched_at"], strict=True):
                try:
                    body = json.loads(text)
                except ValueError:
                    continue
                for key in values(body) if isinstance(body, dict) else ():
                    seen = found.setdefault(key, [0, at, at])
                    seen[0] += 1
                    seen[1], seen[2] = min(seen[1], at), max(seen[2], at)
            rows = [(*key, *seen) for key, seen in found.items()]
            yield pd.DataFrame(rows, columns=["path", "json_type", "occurrences", "first_seen", "last_seen"])

    counted = fetches.where("body is not null").select("body", "fetched_at").mapInPandas(count, SCHEMA)
    return counted.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
