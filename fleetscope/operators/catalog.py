"""Dictionary audits over exported catalog views (usage, privileges, storage).

Every join carries ``dbid`` so catalogs of different databases never mix;
ids such as object or user numbers are only unique within a database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _names(objects: DataFrame, **columns: str) -> DataFrame:
    """One owner and name per object id; repeated exports of an object are equal."""
    key, owner, name = columns["key"], columns["owner"], columns["name"]
    first = objects.groupBy("dbid", F.col("object_id").alias(key)).agg(F.min(F.struct("owner", "object_name")).alias("_o"))
    return first.select("dbid", key, F.col("_o.owner").alias(owner), F.col("_o.object_name").alias(name))


def column_usage(predicates: DataFrame, objects: DataFrame) -> DataFrame:
    """Per column: counts of equality, equi-join, other join, range, LIKE and NULL predicates."""
    return predicates.join(_names(objects, key="object_id", owner="owner", name="table_name").alias("n"), ["dbid", "object_id"], "left").select(
        "dbid", "n.owner", "table_name", "column_name", "equality_preds", "equijoin_preds", "nonequijoin_preds",
        "range_preds", "like_preds", "null_preds",
    )


def index_usage(monitoring: DataFrame, objects: DataFrame) -> DataFrame:
    """Whether each watched index is still monitored (flag 65536) and was used (flag 1), and over what period."""
    watched = monitoring.select(
        "dbid", "object_id", "table_object_id",
        (F.col("index_flags").bitwiseAND(65536) != 0).alias("monitoring"),
        (F.col("usage_flags").bitwiseAND(1) != 0).alias("used"),
        "start_monitoring", "end_monitoring",
    )
    return (
        watched.join(_names(objects, key="object_id", owner="owner", name="index_name"), ["dbid", "object_id"], "left")
        .join(_names(objects, key="table_object_id", owner="table_owner", name="table_name"), ["dbid", "table_object_id"], "left")
        .select("dbid", "owner", "index_name", "table_owner", "table_name", "monitoring", "used", "start_monitoring", "end_monitoring")
    )


def broken_objects(objects: DataFrame, indexes: DataFrame) -> DataFrame:
    """Invalid objects and unusable indexes (at any level) with their remedy:
    ``COMPILE``, ``COMPILE BODY`` or ``REBUILD``."""
    body = F.col("object_type").isin("PACKAGE BODY", "TYPE BODY")
    none = F.lit(None).cast("string")
    invalid = objects.where(F.col("status") == "INVALID").select(
        "dbid", "owner", F.col("object_name").alias("name"),
        F.regexp_replace("object_type", " BODY$", "").alias("object_type"),
        none.alias("partition_name"), none.alias("subpartition_name"),
        F.when(body, F.lit("COMPILE BODY")).otherwise(F.lit("COMPILE")).alias("remedy"),
    )
    unusable = indexes.where(F.col("status") == "UNUSABLE").select(
        "dbid", "owner", F.col("index_name").alias("name"), F.lit("INDEX").alias("object_type"),
        "partition_name", "subpartition_name", F.lit("REBUILD").alias("remedy"),
    )
    return invalid.unionByName(unusable).distinct()


# Owners whose sequences are the database's own.
SYSTEM_OWNERS = ["SYS", "SYSTEM"]


def sequence_cache_advice(object_cache: DataFrame, sequences: DataFrame) -> DataFrame:
    """Suggested cache size for busy, small-cache sequences.

    For sequences outside the system owners with cache size at most 20 that
    are locked in the newest capture of an instance:
    ``round(sum(locks / (cache_size + 0.25) + 20))``. Only local entries that
    hold a latch count, not copies reached over a database link.
    """
    seq = sequences.where(~F.col("sequence_owner").isin(SYSTEM_OWNERS) & (F.col("cache_size") <= 20)).select(
        "dbid", F.col("sequence_owner").alias("owner"), F.col("sequence_name").alias("name"), "cache_size"
    )
    capture = ["dbid", "instance_number", "captured_at"]
    newest = object_cache.groupBy(*capture[:2]).agg(F.max("captured_at").alias("captured_at"))
    busy = object_cache.where((F.col("type") == "SEQUENCE") & F.col("db_link").isNull() & (F.col("child_latch") > 0)).select(*capture, "owner", "name", "locks")
    return busy.join(newest, capture, "left_semi").join(seq, ["dbid", "owner", "name"]).groupBy(
        "dbid", "owner", "name", "cache_size"
    ).agg(F.round(F.sum(F.col("locks") / (F.col("cache_size") + 0.25) + 20), 0).cast("long").alias("suggested_cache"))


def effective_privileges(sys_grants: DataFrame, role_grants: DataFrame) -> DataFrame:
    """System privileges held directly or through one role.

    ``sys_grants`` is ``(dbid, grantee, privilege)``; ``role_grants`` is
    ``(dbid, grantee, granted_role)``. Grants to ``PUBLIC`` reach every
    grantee through the role branch. One hop only, as roles granted to
    roles are not followed.
    """
    direct = sys_grants.select("dbid", "grantee", "privilege", F.lit(None).cast("string").alias("via_role"))
    roles = role_grants.select("dbid", "grantee", F.col("granted_role").alias("role"))
    via = roles.join(sys_grants.select("dbid", F.col("grantee").alias("role"), "privilege"), ["dbid", "role"]).select(
        "dbid", "grantee", "privilege", F.col("role").alias("via_role")
    )
    grantees = sys_grants.select("dbid", "grantee").unionByName(role_grants.select("dbid", "grantee")).distinct()
    public = grantees.join(
        sys_grants.where(F.col("grantee") == "PUBLIC").select("dbid", "privilege"), "dbid"
    ).where(F.col("grantee") != "PUBLIC").select("dbid", "grantee", "privilege", F.lit("PUBLIC").alias("via_role"))
    return direct.unionByName(via).unionByName(public).distinct()


def disk_group_members(disks: DataFrame, disk_groups: DataFrame, pattern: str = "%") -> DataFrame:
    """Disks whose path matches ``pattern`` (LIKE), with their disk group."""
    groups = disk_groups.select("dbid", "group_number", F.col("name").alias("group_name"))
    return disks.where(F.col("path").like(pattern)).join(groups, ["dbid", "group_number"], "left").select(
        "dbid", "group_name", "disk_number", F.col("name").alias("disk_name"), "path", "total_mb", "free_mb"
    )
