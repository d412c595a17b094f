"""What storing a history by database, day and bucket saves later reads."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import tables
from fleetscope.sinks import ingest, partitions, profiles, versions
from fleetscope.sources.schemas import KEYS, SCHEMAS
from fleetscope.sources.tables import read_table

ASH_KEY = KEYS["ash_samples"]


def executed(frame) -> str:
    frame.count()
    return frame._jdf.queryExecution().executedPlan().toString()


def test_only_chosen_databases_are_read(spark, small):
    plan = executed(tables.for_target(spark, small))
    assert "dynamicpruning" in plan[plan.index("PartitionFilters") :]


def test_profile_is_updated_day_by_day(spark, small, scratch):
    ash = read_table(spark, small, "ash_samples")
    days = sorted(r[0] for r in ash.select(F.to_date("sample_time")).distinct().collect())
    add = lambda rows: profiles.add_days(rows, "sample_time", f"{scratch}/p")
    on = lambda day: ash.where(F.to_date("sample_time") == F.lit(day))
    found = lambda: {r["column_name"]: (r["rows"], r["nulls"], r["distinct_values"]) for r in profiles.read_profile(spark, f"{scratch}/p").collect()}
    for day in reversed(days):
        add(on(day).where("session_id % 2 = 0"))
        add(on(day))
    step_by_step = found()
    exact = ash.agg(*[F.count_distinct(F.col(c).cast("string")).alias(c) for c in ash.columns]).first()
    total = ash.count()
    for name, (rows, nulls, values) in step_by_step.items():
        assert rows == total and nulls == ash.where(F.col(name).isNull()).count()
        assert values == pytest.approx(exact[name], rel=0.05, abs=1 if exact[name] else 0)
    add(on(days[0]))
    assert found() == step_by_step and set(step_by_step) == set(ash.columns)


def test_published_days_keep_their_buckets(spark, small, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    rows = read_table(spark, small, "ash_samples").dropDuplicates(ASH_KEY).withColumn("day", F.to_date("sample_time"))
    partitions.create_day_table(rows, f"{name}.ash", ASH_KEY, buckets=4)
    partitions.create_day_table(rows, f"{name}.plain", ASH_KEY)
    assert partitions.bucket_count(spark, f"{name}.ash") == 4 and partitions.bucket_count(spark, f"{name}.plain") is None
    day = dt.date(2026, 3, 2)
    published = partitions.publish_day_partition(rows.drop("day"), f"{name}.ash", f"{name}.staged", day, "sample_time", ASH_KEY)
    assert published.count() == rows.where(F.col("day") == F.lit(day)).count()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = published.join(spark.table(f"{name}.ash").select(*ASH_KEY, F.col("event").alias("other")), ASH_KEY)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == published.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_each_partition_is_written_by_one_task(spark, scratch):
    rows = spark.range(600).select(F.col("id"), (F.col("id") % 5).alias("dbid")).repartition(6)
    assert ingest.append_new(rows, f"{scratch}/new", ["id"], partition_by=["dbid"]) == 600
    versions.replace_partitions(rows, rows.select("dbid").distinct(), f"{scratch}/versions", ["dbid"], 1)
    for folder in ("new", "versions/data"):
        assert len(list(Path(scratch, folder).rglob("dbid=*/*.parquet"))) == 5
    assert spark.read.parquet(f"{scratch}/new").distinct().count() == 600


def test_days_are_dealt_to_tasks_by_day_and_bucket(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    rows = spark.range(900).select("id", F.date_add(F.lit(dt.date(2026, 3, 1)), (F.col("id") % 3).cast("int")).alias("day")).repartition(6)
    partitions.create_day_table(rows, f"{name}.plain", ["id"])
    partitions.create_day_table(rows, f"{name}.dealt", ["id"], buckets=2)
    assert [len(list(Path(scratch, "db", t).rglob("day=*/*.parquet"))) for t in ("plain", "dealt")] == [3, 6]
    dealt = partitions._in_buckets(rows, ["id"], 2, ["day"])._df
    assert "hashpartitioning(day" in executed(dealt)


@pytest.fixture()
def many_tasks(spark):
    """Keeps Spark from joining small tasks, so that few rows are spread as many would be."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def store(spark, folder: str, name: str, rows: list[dict]) -> str:
    """A table of made-up rows, with nulls in the columns that aren't given."""
    blank, path = dict.fromkeys(SCHEMAS[name].names), f"{folder}/{name}.parquet"
    spark.createDataFrame([blank | row for row in rows], SCHEMAS[name]).write.parquet(path)
    return path


NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_a_chosen_database_is_one_file_a_day(spark, scratch, many_tasks):
    store(spark, scratch, "db_snapshots", [dict(dbid=d, instance_number=1, snap_id=1, db_name=n) for d, n in ((1, "ATST"), (2, "PROD"))])
    sample = dict(instance_number=1, sample_id=1, sample_time=NOON, session_state="ON CPU")
    store(spark, scratch, "ash_samples", [sample | dict(dbid=d, session_id=s) for d in (1, 2) for s in range(40)])
    chosen = tables.for_target(spark, scratch)
    assert chosen.count() == 40
    assert len([f for f in chosen.inputFiles() if "/dbid=1/" in f]) == 1


def test_captures_are_one_file_a_database_and_day(spark, scratch, many_tasks):
    lock = dict(type="TX", id1=1, id2=1, lmode=6, request=0)
    rows = [dict(dbid=d, instance_number=1, captured_at=NOON, sid=s, locks=[lock]) for d in (1, 2) for s in range(40)]
    source = store(spark, scratch, "session_captures", rows)
    assert ingest.ingest_session_captures(spark, source, f"{scratch}/s", f"{scratch}/l") == {"sessions": 80, "locks": 80}
    for folder in ("s", "l"):
        assert len(list(Path(scratch, folder).rglob("day=*/*.parquet"))) == 2
