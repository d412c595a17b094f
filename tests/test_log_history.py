"""Archived-log listings update stored logs, load after load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.plans import tables
from fleetscope.sinks import ingest
from fleetscope.sources.schemas import SCHEMAS
from tests.helpers import rows_of

UTC = dt.timezone.utc


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, hour, tzinfo=UTC)


def listing(sequence: int, dest: str = "S1", **more) -> dict:
    """A made-up listing of a log."""
    base = dict(dbid=1, dbinc_key=1, thread=1, sequence=sequence, first_scn=sequence * 10, next_scn=sequence * 10 + 10,
                first_time=at(1), next_time=at(2), dest=dest, archived="NO", applied=None, completion_time=None,
                blocks=5, block_size=512, name=f"log{sequence}", backup_bs_key=None)
    return base | more


@pytest.fixture()
def load(spark, scratch):
    """Load listings as one file; gives the history and the rejects after it."""
    paths = [f"{scratch}/{name}" for name in ("listings", "logs", "rejects")]

    def run(number: int, *rows: dict):
        source = f"{scratch}/in{number}"
        spark.createDataFrame(list(rows), SCHEMAS["redo_logs"]).coalesce(1).write.mode("ignore").parquet(source)
        ingest.ingest_archived_logs(spark, source, *paths)
        return [ingest.log_history(spark, path) for path in paths[1:]]

    return run


def flags(history):
    columns = ("sequence", "dest", "archived", "applied", "completion_time", "backup_bs_key")
    return sorted(tuple(r[c] for c in columns) for r in history.withColumn("completion_time", F.hour("completion_time")).collect())


def test_a_later_listing_updates_the_log(load):
    history, rejects = load(1, listing(1), listing(2, completion_time=at(9)), listing(2, completion_time=at(8), backup_bs_key=7))
    assert flags(history) == [(1, "S1", "NO", None, None, None), (2, "S1", "NO", None, 8, 7)]
    history, rejects = load(2, listing(1, archived="YES", applied="YES", completion_time=at(10)), listing(20_001))
    assert flags(history) == [(1, "S1", "YES", "YES", 10, None), (2, "S1", "NO", None, 8, 7), (20_001, "S1", "NO", None, None, None)]
    assert rejects.count() == 0
    again, _ = load(1)
    assert rows_of(again) == rows_of(history)


def test_conflicting_listings_are_set_aside_whenever_they_come(load):
    history, rejects = load(1, listing(1), listing(1, dest="LOCAL"), listing(1, archived="YES"))
    assert history.count() == 2 and rejects.count() == 0
    history, rejects = load(2, listing(1, name="other"))
    assert flags(history) == [(1, "LOCAL", "NO", None, None, None)]
    assert sorted((r["name"], r["archived"]) for r in rejects.collect()) == [("log1", "NO"), ("log1", "YES"), ("other", "NO")]


def test_a_partition_can_become_empty(load):
    load(1, listing(1))
    history, rejects = load(2, listing(1, blocks=None))
    assert history.count() == 0 and rejects.count() == 2


def test_a_load_reads_and_writes_only_the_partitions_it_touches(spark, load, scratch):
    load(1, listing(1), listing(50_001), listing(1, dbid=2))
    history, _ = load(2, listing(1, archived="YES"))
    commits = spark.read.parquet(f"{scratch}/logs/commits")
    assert [tuple(r) for r in commits.where("version = 2").select("dbid", "log_block").collect()] == [(1, 0)]
    assert history.count() == 3


def test_a_load_that_died_is_repeated(spark, load, scratch):
    """The history is committed last, so a load without that commit is as if it had not been."""
    history, _ = load(1, listing(1))
    spark.createDataFrame([listing(1, archived="YES")], SCHEMAS["redo_logs"]).write.mode("append").parquet(f"{scratch}/in2")
    raw = spark.read.schema(SCHEMAS["redo_logs"]).parquet(f"{scratch}/in2").withColumn("log_block", F.lit(0).cast("long"))
    ingest.append_new(raw, f"{scratch}/listings", raw.columns, partition_by=ingest.LOG_PARTS)
    assert flags(history)[0][2] == "NO"
    assert flags(load(2, listing(1, archived="YES"))[0])[0][2] == "YES"


def test_empty_tables_can_be_loaded(spark, scratch):
    for name in ("redo_logs", "session_captures"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    assert tables.ingest_archived_logs(spark, scratch).count() == 0
    assert tables.ingest_session_captures(spark, scratch).count() == 0
