"""Jobs over a folder of stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    conversations, decontamination, fill_in_middle, language, mixing, personal_data, repetition, sharding,
    similar_documents, substring_dedup, token_files, toxicity, whitening,
)
from marketlens.llm.shared import fresh_path
from marketlens.tables import read_table

SHARDS = 40
VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def leaked_test_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.leaked_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document; row counts differ by one at most."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def tokenizer_definition(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The JSON text of a tokenizer in ``folder``, by default ``TOKENIZER_DIR``."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def written_tokens(spark: SparkSession, documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``documents`` as token files in the shared folder (or ``folder``)
    and list what the files hold."""
    folder = folder or fresh_path(spark, "token-files")
    token_files.write_token_files(documents, folder, tokenizer_definition(), END_ID)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of each document's ids in its token files."""
    return written_tokens(spark, read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents and epochs chosen to meet the target weights."""
    mixed = mixing.mix_to_weights(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", *mixing.LEVELS, "n_tokens", "epoch")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return repetition.with_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return personal_data.personal_data_report(read_table(spark, tables_dir, "documents"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations without earlier snapshots, as training text."""
    return conversations.format_conversations(read_table(spark, tables_dir, "conversations"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document."""
    documents = read_table(spark, tables_dir, "documents")
    told = language.with_language(documents.select("doc_id", "text"), language.fit(documents))
    return told.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "accepted")


def similarity_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents that each document belongs to."""
    return similar_documents.similar_documents(read_table(spark, tables_dir, "documents"))


def middles_to_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document is cut for filling in its middle, with checksums of
    the rearranged text and of the text rebuilt from it."""
    arranged = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return fill_in_middle.with_restored(arranged).select(
        "doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest whitened components of each embedding, one row for each."""
    stepped = whitening.with_steps(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    model = whitening.fit(stepped)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return whitening.with_components(stepped, model).select(
        "vec_id", "white.deviation", F.posexplode("white.components").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of each document."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, tables_dir, "labels"))
    scored = toxicity.with_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )
