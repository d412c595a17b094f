"""The text operators, each applied to a whole folder of Parquet tables.

Every job takes the session and the folder. All but the filter audit return one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (
    bpe,
    decontaminate,
    fill_in_middle,
    filter_audit,
    language,
    near_duplicates,
    perplexity,
    quality,
    shuffle,
    substrings,
    tensored,
    token_counts,
    toxicity,
)
from fleetscope.llm.tables import labelled_sample, remainder, text_sample, text_table
from fleetscope.session import run_folder

#: Labelled rows that the classifiers are fitted on at most; quality has far more features a text.
QUALITY_ROWS, TOXICITY_ROWS = 2500, 6000


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality.

    The model learns from four fifths of the labelled documents; ``held_out`` marks
    the other documents, on which it can be judged.
    """
    docs, labels = text_table(spark, root, "documents"), text_table(spark, root, "labels")
    sample = labelled_sample(docs, labels.where(remainder(F.col("doc_id"), 5) != 0), "quality", QUALITY_ROWS)
    scored = quality.score(docs.select("doc_id", "text"), quality.train(sample))
    return scored.select(
        "doc_id",
        (remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic.

    The model learns from two thirds of the labelled documents; ``held_out`` marks the
    other documents, on which it can be judged.
    """
    docs, labels = text_table(spark, root, "documents"), text_table(spark, root, "labels")
    sample = labelled_sample(docs, labels.where(remainder(F.col("doc_id"), 3) != 1), "toxic", TOXICITY_ROWS)
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(sample))
    return scored.select(
        "doc_id",
        (remainder(F.col("doc_id"), 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in which items.

    A document is contaminated when such passages make up a twentieth of its words.
    """
    docs = text_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find(docs, text_table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.first)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def shuffled_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in random order in eight shards whose counts differ by one at most."""
    docs = text_table(spark, root, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle.into_shards(docs, 8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, told from its text alone.

    Profiles come from three quarters of the documents with a known language;
    ``held_out`` marks the other documents, on which they can be judged.
    """
    docs = text_table(spark, root, "documents")
    fold = remainder(F.col("doc_id"), 4)
    profiles = language.learn(docs.where(fold != 2))
    return language.identify(docs.select("doc_id", "text"), profiles).select("doc_id", (fold == 2).alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the rules on length, repetition and perplexity."""
    docs = text_table(spark, root, "documents").select("doc_id", "text", "lang")
    language = perplexity.model_language(docs)
    folder = run_folder(spark, "perplexity")
    perplexity.measure(docs, perplexity.learn(docs, language)).drop("text").write.parquet(folder)
    measured = spark.read.parquet(folder)
    return perplexity.judge(measured, perplexity.model_language(measured)).drop("lang", "word_perplexity")


def token_counts_per_document(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each document under a byte-level tokenizer, and whether they exceed 512.

    ``tokenizers`` is the folder of the tokenizer files, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = text_table(spark, root, "documents").select("doc_id", "text")
    frequent = token_counts.frequent_lengths(text_sample(docs, 1500), path)
    return token_counts.count_tokens(docs, path, frequent).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def encoded_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to.

    ``tokenizers`` is the folder of the tokenizer files, by default TOKENIZER_DIR.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = text_table(spark, root, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is in passages of 35 words or more that occur elsewhere too, and what is left."""
    docs = text_table(spark, root, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substrings.remove_repeats(docs).select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.first).alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and how many texts it is linked with."""
    return near_duplicates.find(text_table(spark, root, "documents").select("doc_id", "text"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share 85% of their runs of three words, and the one of each group to keep."""
    return tensored.components(text_table(spark, root, "documents").select("doc_id", "text"))


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of use."""
    return filter_audit.audit(text_table(spark, root, "documents"), text_table(spark, root, "labels"))


def middles_to_fill(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document with its middle moved to the end, and of the text rebuilt from it."""
    moved = fill_in_middle.transform(text_table(spark, root, "documents").select("doc_id", "text"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(), 256).alias("restored_sha256"),
    )
