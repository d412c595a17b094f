"""Jobs over the catalog, grants, disks and backup logs of each database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators import catalog as ops
from fleetscope.operators import recovery
from fleetscope.plans.common import records


def disk_group_members(spark: SparkSession, root: str) -> DataFrame:
    """All disks with their disk group; disks of no group have none."""
    return ops.disk_group_members(
        records(spark, root, "database_details", "disks"), records(spark, root, "database_details", "disk_groups")
    )


def broken_objects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid objects and unusable indexes with their remedy."""
    return ops.broken_objects(
        records(spark, root, "database_details", "catalog_objects"), records(spark, root, "database_details", "catalog_indexes")
    )


def column_usage(spark: SparkSession, root: str) -> DataFrame:
    """How often each column occurred in predicates, by kind."""
    return ops.column_usage(
        records(spark, root, "database_details", "column_predicates"), records(spark, root, "database_details", "catalog_objects")
    )


def index_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which watched indexes were used."""
    return ops.index_usage(
        records(spark, root, "database_details", "index_monitoring"), records(spark, root, "database_details", "catalog_objects")
    )


def sequence_cache_advice(spark: SparkSession, root: str) -> DataFrame:
    """Larger cache sizes for busy sequences."""
    return ops.sequence_cache_advice(
        records(spark, root, "instance_details", "object_cache"), records(spark, root, "database_details", "sequences")
    )


def effective_privileges(spark: SparkSession, root: str) -> DataFrame:
    """System privileges of each user and role, held directly or through one role."""
    grants = records(spark, root, "database_details", "grants")
    return ops.effective_privileges(
        grants.where(F.col("kind") == "PRIVILEGE").withColumnRenamed("granted", "privilege"),
        grants.where(F.col("kind") == "ROLE").withColumnRenamed("granted", "granted_role"),
    )


def backup_log_errors(spark: SparkSession, root: str) -> DataFrame:
    """Backup runs whose log has an error code of the backup tool."""
    return recovery.backup_log_errors(records(spark, root, "database_details", "backup_logs"), ["dbid", "run_id"]).where("failed")
