"""From raw documents to training tokens, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All
but the last return the columns of ``documents``; the next stage reads what the
one before it wrote, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import decontamination, language, mixing, queries, similar_documents
from marketlens.llm.shared import saved
from marketlens.tables import read_table

# The columns that stages work with.
NEEDED = {"doc_id", "text", "lang", "source"}


def _select(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` keeps, with the columns of ``docs``.

    Meanwhile all other columns have neutral names, so none clashes with what
    a stage adds.
    """
    neutral = [name if name in NEEDED else f"other_{i}" for i, name in enumerate(docs.columns)]
    return choose(docs.toDF(*neutral)).select(neutral).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the model tells with enough confidence."""
    model = language.fit(docs)
    return _select(docs, lambda own: language.with_language(own, model).where("accepted"))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return _select(docs, similar_documents.one_of_each_class)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    items = read_table(spark, tables_dir, "benchmark")
    return _select(docs, lambda own: decontamination.without_test_items(own, items))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn to the target weights; one drawn in two epochs appears twice."""
    return _select(docs, mixing.mix_to_weights)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files in the shared folder, and where each document lies in them."""
    return queries.written_tokens(spark, docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("test items", without_test_items),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
