"""Fixed input contracts of the telemetry tables.

Schemas are declared, never inferred: a warehouse export has one layout per
table, and a declared schema lets the Parquet reader prune columns without
touching file footers for type discovery. All times are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, D, T, B = LongType(), StringType(), DoubleType(), TimestampType(), BooleanType()

LOCK = StructType(
    [
        StructField("type", S, True),
        StructField("id1", L, True),
        StructField("id2", L, True),
        StructField("lmode", L, True),
        StructField("request", L, True),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "db_snapshots": _schema(
        ("dbid", L), ("instance_number", L), ("snap_id", L), ("db_name", S),
        ("begin_interval_time", T), ("end_interval_time", T), ("startup_time", T),
    ),
    "stat_values": _schema(
        ("dbid", L), ("instance_number", L), ("snap_id", L),
        ("stat_source", S), ("stat_name", S), ("value", D),
    ),
    "wait_totals": _schema(
        ("dbid", L), ("instance_number", L), ("snap_id", L), ("event_name", S),
        ("wait_class", S), ("total_waits", L), ("time_waited_micro", L),
    ),
    "ash_samples": _schema(
        ("dbid", L), ("instance_number", L), ("snap_id", L), ("sample_id", L),
        ("sample_time", T), ("session_id", L), ("session_serial", L), ("user_id", L),
        ("session_state", S), ("event", S), ("event_id", L), ("wait_class", S),
        ("sql_id", S), ("sql_child_number", L), ("sql_exec_id", L), ("sql_exec_start", T),
        ("sql_plan_line_id", L), ("current_obj", L), ("p1", L), ("p2", L),
    ),
    "sql_stats": _schema(
        ("dbid", L), ("instance_number", L), ("snap_id", L), ("sql_id", S),
        ("plan_hash_value", L), ("module", S), ("executions_delta", L),
        ("buffer_gets_delta", L), ("disk_reads_delta", L), ("rows_processed_delta", L),
        ("cpu_time_delta", L), ("elapsed_time_delta", L), ("iowait_delta", L),
    ),
    "sql_texts": _schema(("dbid", L), ("sql_id", S), ("command_type", L), ("sql_text", S)),
    "param_history": _schema(
        ("dbid", L), ("instance_number", L), ("snap_id", L), ("parameter_name", S), ("value", S),
    ),
    "session_captures": _schema(
        ("dbid", L), ("instance_number", L), ("captured_at", T), ("sid", L), ("serial", L),
        ("username", S), ("osuser", S), ("program", S), ("machine", S), ("module", S),
        ("status", S), ("logon_time", T), ("last_call_et", L), ("sql_id", S),
        ("sql_child_number", L), ("event", S), ("wait_class", S), ("seconds_in_wait", L),
        ("paddr", S), ("taddr", S), ("pga_used_mem", L), ("pga_alloc_mem", L),
        ("pga_max_mem", L), ("locks", ArrayType(LOCK, True)),
    ),
    "segment_stats": _schema(
        ("dbid", L), ("owner", S), ("table_name", S), ("partition_name", S),
        ("subpartition_name", S), ("level", S), ("tablespace_name", S),
        ("tablespace_status", S), ("tablespace_contents", S), ("segment_space_management", S),
        ("block_size", L), ("blocks", L), ("segment_blocks", L), ("ini_trans", L),
        ("num_rows", L), ("avg_row_len", L), ("iot_name", S), ("cluster_name", S),
        ("compression", S), ("row_movement", S), ("last_analyzed", T),
        ("has_long_column", B), ("has_bitmap_join_index", B), ("has_function_index", B),
    ),
    "datafiles": _schema(
        ("dbid", L), ("dbinc_key", L), ("file_id", L), ("file_name", S), ("tablespace_name", S),
        ("status", S), ("create_scn", L), ("drop_scn", L), ("read_only", B), ("bytes", L),
        ("free_bytes", L),
    ),
    "backup_files": _schema(
        ("dbid", L), ("dbinc_key", L), ("file_id", L), ("tablespace_name", S), ("read_only", B),
        ("create_scn", L), ("ckp_scn", L), ("ckp_time", T), ("backup_type", S),
        ("incr_level", L), ("incr_scn", L), ("bs_key", L), ("piece_handle", S),
        ("piece_status", S), ("start_time", T), ("completion_time", T), ("piece_bytes", L),
        ("block_size", L), ("blocks", L),
    ),
    "redo_logs": _schema(
        ("dbid", L), ("dbinc_key", L), ("thread", L), ("sequence", L), ("first_scn", L),
        ("next_scn", L), ("first_time", T), ("next_time", T), ("dest", S), ("archived", S),
        ("applied", S), ("completion_time", T), ("blocks", L), ("block_size", L), ("name", S),
        ("backup_bs_key", L),
    ),
}

# Natural keys: rows equal on these columns are re-sent copies of one fact.
KEYS: dict[str, list[str]] = {
    "db_snapshots": ["dbid", "instance_number", "snap_id"],
    "stat_values": ["dbid", "instance_number", "snap_id", "stat_source", "stat_name"],
    "wait_totals": ["dbid", "instance_number", "snap_id", "event_name"],
    "ash_samples": ["dbid", "instance_number", "sample_id", "session_id"],
    "sql_stats": ["dbid", "instance_number", "snap_id", "sql_id", "plan_hash_value"],
    "sql_texts": ["dbid", "sql_id"],
    "param_history": ["dbid", "instance_number", "snap_id", "parameter_name"],
    "session_captures": ["dbid", "instance_number", "captured_at", "sid"],
    "datafiles": ["dbid", "dbinc_key", "file_id"],
    "backup_files": ["dbid", "bs_key", "file_id"],
}
