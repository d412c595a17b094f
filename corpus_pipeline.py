"""Prepare a text corpus for training, stage by stage.

The documents pass five stages in order: bad quality goes, one document of each group of
near duplicates stays, passages that repeat across documents are cut out, passages of
benchmark items are cut out, and what is left is encoded. Each stage takes the session, the
documents that the stage before has kept, and the folder of the other tables.

Columns other than the text and its length pass through all stages, whatever their names.
Null and empty texts are scored like any other text; those that stay are copies of one
another, so one row of them is left after the second stage. Equal rows are copies as well.
The last stage encodes a null text as an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, decontaminate, near_duplicates, quality, substrings
from fleetscope.llm.jobs import QUALITY_ROWS
from fleetscope.llm.tables import labelled_sample, text_table
from fleetscope.session import run_folder


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject, null and empty texts by their score too."""
    model = quality.train(labelled_sample(docs, text_table(spark, root, "labels"), "quality", QUALITY_ROWS))
    return quality.score(docs, model, "_score").where("_score >= 0.3").drop("_score")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates; all null and empty texts are one group."""
    return near_duplicates.keep_one(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too.

    Those left without a word go; null and empty texts, which had none before, stay.
    """
    docs, names = _set_aside(docs, "n_words", "spans")
    cut = substrings.remove_repeats(docs)
    left = (F.size("spans") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]") | F.col("text").isNull()
    return _measured(cut.where(left), names)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the benchmark passages of those that are contaminated; null texts stay null."""
    docs, names = _set_aside(docs, "n_words", "spans", "items")
    found = decontaminate.find(docs, text_table(spark, root, "benchmark"))
    return _measured(decontaminate.remove(found), names)


def encoded(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.round_trip(docs, path)


def _set_aside(docs: DataFrame, *outputs: str) -> tuple[DataFrame, dict[str, str]]:
    """Rename columns called like an operator's outputs; also each column's name by its former one."""
    names = {c: f"_kept_{c}" if c in outputs else c for c in docs.columns}
    return docs.withColumnsRenamed(names), names


def _measured(changed: DataFrame, names: dict[str, str]) -> DataFrame:
    """The former columns, with the number of characters of the changed texts."""
    changed = changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in names else changed
    return changed.select(*(F.col(f"`{now}`").alias(name) for name, now in names.items()))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is stored and read again."""
    docs, folder = text_table(spark, root, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
