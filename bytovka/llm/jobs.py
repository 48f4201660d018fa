"""The jobs of this package: each reads its table from a folder, runs one operator over all of it and reports."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import new_run_dir
from ..sources.tables import read_table
from .bitmap_search import rank_documents
from .byte_network import score_quality, train_quality
from .dialogues import rotate_perspectives
from .fingerprints import fingerprint_groups
from .hard_negatives import mine_negatives
from .leaks import find_leaks
from .line_quality import clean_lines
from .near_copies import near_copy_groups
from .repeated_strings import remove_repeated
from .sharding import shard_by_bytes, text_key
from .token_ids import decode_texts, encode_texts, read_ranks
from .toxicity import score_toxicity, train_toxicity
from .warc import capture_histories, index_archives, seconds_after, write_captures

SHARDS = 40
#: Bytes that a record needs besides its text.
RECORD_BYTES = 16
#: The pages table has no capture times; its first page counts as fetched then.
FIRST_CAPTURE = datetime(2026, 1, 1, tzinfo=UTC)

#: A text counts as toxic, or as good, from this probability on.
LIKELY = 0.3
#: Labelled texts that the toxicity and the quality model learn from, for each label.
TOXIC_ROWS, QUALITY_ROWS = 3000, 1500
#: Rank file of the vocabulary for many languages, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def held_out(folds: int, fold: int) -> Column:
    """True for the fold of documents whose labels no model may learn."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def labelled_documents(
    spark: SparkSession, tables_dir: str, label: str, per_label: int, allowed: Column | None = None
) -> DataFrame:
    """Texts with one of their labels, as (doc_id, text, label): up to ``per_label`` rows of each label.

    They are chosen by a hash of their ids among the ``allowed`` ones, before any
    text is read, so only these texts are ever moved.
    """
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col(label).alias("label")).filter("doc_id is not null")
    if allowed is not None:
        labels = labels.filter(allowed)
    no, yes = (labels.filter(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for x in (0, 1))
    return read_table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(no.union(yes)), "doc_id")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put every document into one of 40 shards of near-equal bytes, equal texts next to each other."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES
    docs = read_table(spark, tables_dir, "documents")
    placed = shard_by_bytes(docs, SHARDS, text_key(F.col("text"), F.col("doc_id")), size, ["doc_id"])
    return placed.select(
        "doc_id",
        size.alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def cleaned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document after its failing lines are removed."""
    return clean_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.length("clean_text").alias("clean_chars"),
    )


def rotated_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every conversation from the view of each speaker."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back and list every capture in its URL's history."""
    pages, folder = read_table(spark, tables_dir, "pages"), new_run_dir(spark, "archives")
    write_captures(pages, f"{folder}/warc", seconds_after(FIRST_CAPTURE, F.col("page_id")))
    histories = capture_histories(index_archives(spark, f"{folder}/warc", f"{folder}/index"))
    return histories.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive",
        "offset",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learnt from three quarters of the labelled ones."""
    model = train_toxicity(labelled_documents(spark, tables_dir, "toxic", TOXIC_ROWS, ~held_out(4, 2)))
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), model)
    return scored.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted")
    )


def good_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality with a network learnt from four fifths of the labelled ones."""
    network = train_quality(labelled_documents(spark, tables_dir, "quality", QUALITY_ROWS, ~held_out(5, 0)))
    scored = score_quality(read_table(spark, tables_dir, "documents"), network)
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted")
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn every document into token ids and back."""
    tokens = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = encode_texts(read_table(spark, tables_dir, "documents"), tokens)
    return decode_texts(encoded, tokens).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the group of near copies that every document belongs to, by 4-word shingles and a similarity of 85 percent."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut from every document the long strings that stand anywhere else."""
    return remove_repeated(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the benchmark items that stand in documents, also reworded."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the 20 documents that match the words of each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine hard negatives for every fiftieth embedding (vec_id, embedding, label), with components in steps of 1/256.

    Rows with a null or non-finite component take no part.
    """
    finite = embeddings.filter("forall(embedding, x -> x is not null and abs(x) < double('infinity'))")
    scaled = finite.withColumn("embedding", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))))
    return mine_negatives(scaled, "vec_id % 50 = 0", "vec_id", "embedding", "label")


def fingerprint_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose fingerprints of 3-word shingles differ in up to three bits."""
    return fingerprint_groups(read_table(spark, tables_dir, "documents"))
