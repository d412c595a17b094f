"""What the text jobs share: reading tables, session settings and labelled samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.session import configure

#: Texts vary from a few bytes to megabytes, so batches for Python are bounded by bytes too.
BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder, with the settings the operators rely on."""
    configure(spark)
    for key, value in BATCHES.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def remainder(key: Column, parts: int) -> Column:
    """crc32 of the key's decimal text, modulo ``parts``: a fixed split into folds."""
    return F.crc32(key.cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents.

    The rows with the smallest hashes of ``doc_id`` are taken, so the sample is the
    same in every run. Only ids and labels are ranked; texts are read for the sample
    alone. ``rows`` bounds what is broadcast. Null labels are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def text_sample(docs: DataFrame, rows: int) -> DataFrame:
    """The texts of at most ``rows`` documents, the same ones in every run."""
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
