"""Table schemas and readers for exported telemetry."""

from fleetscope.sources.schemas import SCHEMAS, KEYS
from fleetscope.sources.tables import read_table, read_telemetry, for_target

__all__ = ["SCHEMAS", "KEYS", "read_table", "read_telemetry", "for_target"]
