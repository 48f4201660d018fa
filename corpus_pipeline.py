"""Prepare a document table for training: reject, deduplicate, decontaminate and encode, stage by stage."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytovka.llm.jobs import LIKELY, TOXIC_ROWS, VOCABULARY, labelled_documents
from bytovka.llm.leaks import find_leaks
from bytovka.llm.near_copies import near_copy_groups
from bytovka.llm.portions import joined
from bytovka.llm.repeated_strings import remove_repeated
from bytovka.llm.token_ids import decode_texts, encode_texts, read_ranks
from bytovka.llm.toxicity import score_toxicity, train_toxicity
from bytovka.plans.workspace import new_run_dir
from bytovka.sources.tables import read_table


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a text that names each by id and text, and that column's name; those without an id come last."""
    name = "key"
    while name in docs.columns:
        name += "_"
    number = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("none"))
    return docs.withColumn(name, F.concat_ws("-", number, F.hex(F.xxhash64(F.coalesce("text", F.lit("")))))), name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from all labelled ones, doesn't find toxic."""
    model = train_toxicity(labelled_documents(spark, sf_dir, "toxic", TOXIC_ROWS))
    return score_toxicity(docs, model, score="_toxic").filter(F.col("_toxic") < LIKELY).select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; equal rows are one document.

    A document without an id stays only if no copy has one.
    """
    known, key = with_key(docs)
    first = near_copy_groups(known, key, width=5, percent=80).filter(F.col(key) == F.col("component_id")).select(key).distinct()
    return known.join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def whole_characters(texts: pa.Array) -> pa.Array:
    """UTF-8 texts without the bytes of characters that were cut in two."""
    return joined((t.as_py().decode("utf-8", "ignore").encode() for t in texts), pa.string())


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long strings and passages that stand in several places; characters cut in two go too.

    They are strings of 400 bytes and passages of 50 words, or longer. Each is cut wherever it stands, so none of its copies is left.
    """
    rest = F.arrow_udf(whole_characters, "string")
    cut = remove_repeated(docs, passages=True)
    cut = cut.withColumn("text", F.when(cut["n_removed"] > 0, rest("kept_bytes")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    known, key = with_key(docs)
    leaks = find_leaks(known, read_table(spark, sf_dir, "benchmark"), key)
    return known.join(leaks.select(key).distinct(), key, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents, with the text that they decode to."""
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    decoded = decode_texts(encode_texts(docs, tokens), tokens)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.col("decoded").cast("string").alias("text"),
    )


#: Texts that a Python worker gets at a time. At Spark's usual 10,000, long texts and what is made of them fill an executor.
BATCH_ROWS = 2000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_copies),
    ("repeated strings", cut_repeats),
    ("benchmark leaks", drop_leaked),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder; each result is written, and read by the next stage."""
    folder, docs = new_run_dir(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    usual = spark.conf.get(BATCH_SETTING)
    # Zero and less mean no limit.
    spark.conf.set(BATCH_SETTING, str(min(int(usual), BATCH_ROWS) if int(usual) > 0 else BATCH_ROWS))
    try:
        for i, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
            docs = spark.read.parquet(f"{folder}/{i}")
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return docs
