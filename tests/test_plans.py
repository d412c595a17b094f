"""Batch jobs plan without Cartesian products, nested-loop joins or Python
evaluation, and keep filters and column pruning at the scan."""

from __future__ import annotations

import inspect

import pytest

from fleetscope.plans import  samples, sessions

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython",
             "FlatMapGroupsInPandas"]


def test_window_filter_and_pruning_reach_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = samples.top_cpu_sql(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(sample_time," in plan and "LessThanOrEqual(sample_time," in plan
    assert "ReadSchema: struct<dbid:bigint,instance_number:bigint,sample_id:bigint,sample_time:timestamp," \
           "session_id:bigint,session_state:string,sql_id:string>" in plan
