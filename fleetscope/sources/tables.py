"""Readers for telemetry tables.

``read_table`` reads one table from a folder of Parquet exports with its
declared schema. ``read_telemetry`` is the general loader: Parquet, CSV or a
JDBC source (a warehouse view read in parallel slices), normalised to the
same schema so operators never know where rows came from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the table's declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared schema and map empty strings to NULL."""
    schema = SCHEMAS[name]
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if field.dataType.simpleString() == "string":
                col = F.when(col == "", F.lit(None)).otherwise(col)
            cols.append(col.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_telemetry(
    spark: SparkSession,
    name: str,
    source: str,
    format: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Load a named telemetry relation from Parquet, CSV or JDBC.

    For ``format='jdbc'``, ``source`` is the JDBC URL and ``options`` may carry
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    so the read is split across executors instead of one connection.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown telemetry table {name!r}")
    opts = dict(options or {})
    if format == "parquet":
        df = spark.read.schema(SCHEMAS[name]).options(**opts).parquet(source)
    elif format == "csv":
        opts.setdefault("header", "true")
        # CSV cannot carry nested locks; they are read as text and dropped.
        flat = [f for f in SCHEMAS[name].fields if f.dataType.typeName() != "array"]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in flat)
        df = spark.read.options(**opts).schema(ddl).csv(source)
    elif format == "jdbc":
        opts.setdefault("dbtable", name)
        df = spark.read.format("jdbc").option("url", source).options(**opts).load()
        df = df.toDF(*[c.lower() for c in df.columns])
    else:
        raise ValueError(f"unsupported format {format!r}")
    return _conform(df, name)


def database_names(snapshots: DataFrame) -> DataFrame:
    """Every name that each database has had in the snapshot calendar, in lower case."""
    return snapshots.select("dbid", F.lower("db_name").alias("db_name")).distinct()


def for_target(history: DataFrame, names: DataFrame, pattern: str) -> DataFrame:
    """Keep the rows of the databases that have a name like ``pattern`` (SQL LIKE, in lower case).

    ``names`` comes from ``database_names``. Where ``history`` is stored by
    database, write ``names`` to a table of its own first: it has a few rows a
    database, so Spark sends the chosen ones to the scan while the query runs,
    and the folders of other databases are not opened.
    """
    return history.join(names.where(F.col("db_name").like(pattern)).select("dbid"), "dbid", "left_semi")
