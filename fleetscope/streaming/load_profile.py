"""Per-minute load profile maintained over a stream of session samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.exprs import nearest, round_half_up
from fleetscope.streaming.common import batch_appender, latest_per_key, run_available

KEY = ["dbid", "instance_number", "minute"]
SAMPLE = ["dbid", "instance_number", "sample_id", "sample_time"]


def sample_counts(ash_stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Running counts of on-CPU, waiting and active sessions for every sample of a stream.

    Re-sent copies are dropped first, against the session rows of the last
    ``lateness``, each a state entry of its own; the counts add three numbers
    for each sample. So no state value grows with the number of sessions. State
    older than the watermark goes.
    """
    rows = ash_stream.withWatermark("sample_time", lateness).dropDuplicates([*SAMPLE, "session_id", "session_state"])
    return rows.groupBy(*SAMPLE).agg(
        F.count_if(F.col("session_state") == "ON CPU").alias("cpu"),
        F.count_if(F.col("session_state") == "WAITING").alias("waiting"),
        F.count(F.lit(1)).alias("active"),
    )


def profile_from_counts(counts: DataFrame) -> DataFrame:
    """Load-profile metrics of samples (same rules as the batch job)."""
    agg = counts.groupBy("dbid", "instance_number", nearest("sample_time", "minute").alias("minute")).agg(
        F.avg("cpu").alias("cpu"),
        F.avg("waiting").alias("waiting"),
        F.avg("active").alias("active"),
        F.coalesce(F.var_samp("active"), F.lit(0.0)).alias("_var"),
    )
    return agg.select(
        *KEY,
        round_half_up("cpu", 1).alias("cpu"),
        round_half_up("waiting", 1).alias("waiting"),
        round_half_up("active", 1).alias("active"),
        round_half_up(F.col("_var") / F.col("active"), 1).alias("var_to_mean"),
    )


def stream_load_profile(
    ash_stream: DataFrame, sink: str, checkpoint: str, lateness: str = "6 hours", trigger: dict | None = None
):
    """Start the stream: the counts of samples that a micro-batch changed are
    appended, tagged with the batch id, to a changelog at ``sink``;
    ``read_profile`` gives the current profile. Returns the running query."""
    counts = sample_counts(ash_stream, lateness)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(batch_appender(sink))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_profile(spark: SparkSession, sink: str) -> DataFrame:
    """The current per-minute profile, from the newest counts of each sample."""
    return profile_from_counts(latest_per_key(spark, sink, SAMPLE))


def run_to_end(ash_stream: DataFrame, sink: str, checkpoint: str, lateness: str = "6 hours") -> DataFrame:
    run_available(stream_load_profile(ash_stream, sink, checkpoint, lateness))
    return read_profile(ash_stream.sparkSession, sink)
