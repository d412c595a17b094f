"""Typed CSV export of any table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fleetscope.operators.tables import typed_csv_header, typed_csv_lines
from fleetscope.sinks.storage import write_json


def export_typed_csv(df: DataFrame, path: str, where: str | Column | None = None) -> dict:
    """Write ``df`` as typed CSV text under ``path``.

    Layout: ``header`` (one line naming each column and its type), ``data``
    (one line per row, written in parallel by the executors) and
    ``manifest`` (JSON with the row count, columns and header). The row
    count is observed during the write itself, so the data is read once.
    Every row is written; unsupported column types fail before writing.
    """
    spark = df.sparkSession
    header = typed_csv_header(df if where is None else df.where(where))
    lines = typed_csv_lines(df, where)
    obs = Observation("export_typed_csv")
    lines.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").text(f"{path}/data")
    rows = int(obs.get["rows"])
    spark.createDataFrame([(header,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{path}/header")
    manifest = {"rows": rows, "columns": [f.name for f in df.schema.fields], "header": header}
    write_json(spark, f"{path}/manifest", manifest)
    return manifest
