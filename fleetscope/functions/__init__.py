"""Shared column expressions and small DataFrame helpers."""

from fleetscope.functions.exprs import (
    as_number,
    as_timestamp,
    dedupe,
    nearest,
    period,
    reset_delta,
    round_half_up,
    seconds_between,
    share,
    top_n,
    window_since,
)

__all__ = [
    "as_number",
    "as_timestamp",
    "dedupe",
    "nearest",
    "period",
    "reset_delta",
    "round_half_up",
    "seconds_between",
    "share",
    "top_n",
    "window_since",
]
