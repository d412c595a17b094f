"""Capacity planning on small rows and on the given tables. The small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import planning
from fleetscope.plans import planning as jobs
from fleetscope.plans.common import newest, table

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)
SAMPLES = "dbid long, instance_number long, sample_id long, session_id long, sample_time timestamp"


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def sampled(spark, loads):
    """``loads``: (instance, hour, rows in that hour)."""
    rows = [(1, i, h * 1000 + n, n, at(h + n / 1000)) for i, h, count in loads for n in range(count)]
    return spark.createDataFrame(rows + rows[:5], SAMPLES)  # some rows were sent twice


def forecasts(df, database=1):
    """Actual and forecast load of a database by instance and hour."""
    rows = df.where(F.col("dbid") == database).collect()
    return {(r["instance_number"], r["hour"].astimezone(UTC)): (r["actual"], r["forecast"]) for r in rows}


def test_forecast_is_the_mean_of_the_same_clock_hour(spark):
    ash = sampled(spark, [(1, 9, 36), (1, 33, 72), (1, 57, 360), (2, 57, 36)])
    found = forecasts(planning.load_forecast(ash, at(57.5)))
    assert len(found) == 2 * 48
    assert found[1, at(57)] == pytest.approx((1.0, 0.15))  # from 0.1 and 0.2
    assert found[1, at(81)] == (None, pytest.approx((0.1 + 0.2 + 1.0) / 3))
    assert found[1, at(56)] == (0.0, 0.0)  # hours without samples have no load
    assert found[2, at(57)] == (pytest.approx(0.1), None)  # nothing known before the test
    assert found[2, at(81)] == (None, pytest.approx(0.1))
    assert found[2, at(80)] == (None, pytest.approx(0.1))  # a clock hour not yet seen: the mean load


def test_forecast_of_an_empty_table_is_empty(spark):
    assert planning.load_forecast(spark.createDataFrame([], SAMPLES), START).count() == 0


def test_forecast_beats_the_mean_load_and_does_not_see_the_test_day(spark, data_dir):
    ash = table(spark, os.path.join(data_dir, "sf0.01"), "ash_samples")
    hour = lambda agg: newest(ash, agg).replace(minute=0, second=0, microsecond=0)
    last, cut = newest(ash, F.max("sample_time")), hour(F.max("sample_time")) - dt.timedelta(hours=23)
    secs = (cut - hour(F.min("sample_time"))).total_seconds()
    result = planning.load_forecast(ash, last)
    earlier = ash.where(F.col("sample_time") < F.lit(cut))
    means = earlier.dropDuplicates(planning.SAMPLE_KEY).groupBy(*planning.INSTANCE).agg((F.count("*") * 10 / secs).alias("mean"))
    error = lambda guess: F.avg(F.abs(F.col(guess) - F.col("actual"))).alias(guess)
    errors = result.where("actual IS NOT NULL").join(means, planning.INSTANCE).groupBy(*planning.INSTANCE).agg(error("forecast"), error("mean")).collect()
    assert len(errors) == means.count() > 0
    assert all(e["forecast"] <= 0.6 * e["mean"] for e in errors), errors

    again = planning.load_forecast(earlier, last).select(*planning.INSTANCE, "hour", F.col("forecast").alias("again"))
    tested = result.where("actual IS NOT NULL").join(again, [*planning.INSTANCE, "hour"])
    assert tested.where("abs(forecast - again) < 1e-9").count() == 24 * len(errors)


def snapshots(spark, rows):
    return spark.createDataFrame(
        [(d, 1, s, at(s - 1), at(s)) for d, s in rows],
        "dbid long, instance_number long, snap_id long, begin_interval_time timestamp, end_interval_time timestamp",
    )


def test_peaks_that_do_not_coincide(spark):
    values = {1: [0, 360_000, 1_080_000, 1_440_000], 2: [0, 720_000, 1_080_000]}  # hundredths of a second
    stats = spark.createDataFrame(
        [(d, 1, s, "osstat", "BUSY_TIME", float(v)) for d, row in values.items() for s, v in enumerate(row, 1)],
        "dbid long, instance_number long, snap_id long, stat_source string, stat_name string, value double",
    )
    calendar = snapshots(spark, [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3)])
    found = {r["dbid"]: r for r in planning.coincident_peak(stats, calendar.union(calendar)).collect()}
    # Cores by hour: 1, 2, 1 and 2, 1; the fleet has 3, 3, 1 and its peak is the earlier hour.
    assert (found[1]["own_peak_cores"], found[1]["own_peak_hour"].astimezone(UTC), found[1]["cores_at_fleet_peak"]) == (2.0, at(2), 1.0)
    assert (found[2]["own_peak_cores"], found[2]["own_peak_hour"].astimezone(UTC), found[2]["cores_at_fleet_peak"]) == (2.0, at(1), 2.0)
    assert {r["fleet_peak_hour"].astimezone(UTC) for r in found.values()} == {at(1)}


def test_what_changed_between_two_periods(spark):
    statements = spark.createDataFrame(
        [(1, 1, 2, "a", 3_000_000), (1, 1, 3, "a", 1_000_000), (1, 1, 4, "b", 2_000_000), (1, 1, 4, "c", 0)],
        "dbid long, instance_number long, snap_id long, sql_id string, elapsed_time_delta long",
    )
    waits = spark.createDataFrame(
        [(1, 1, s, e, c, v) for e, c, row in [("read", "User I/O", [10, 15, 15, 15]), ("sleep", "Idle", [0, 9, 99, 999])] for s, v in enumerate((x * 1_000_000 for x in row), 1)],
        "dbid long, instance_number long, snap_id long, event_name string, wait_class string, time_waited_micro long",
    )
    found = planning.period_comparison(statements, waits, snapshots(spark, [(1, s) for s in range(1, 5)]), at(4), hours=1.5)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "EVENT", "read", 5.0, 0.0, -5.0),
        (1, "SQL", "a", 3.0, 1.0, -2.0),
        (1, "SQL", "b", 0.0, 2.0, 2.0),
    ]


def test_forecast_job_covers_every_instance(spark, small):
    found = jobs.load_forecast(spark, small)
    instances = table(spark, small, "ash_samples").select("dbid", "instance_number").distinct().count()
    assert found.count() == instances * 48
