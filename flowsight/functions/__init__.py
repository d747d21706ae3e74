"""Column expressions shared by the jobs."""

from flowsight.functions.expr import (
    BUCKET_ORDER,
    DUR_BINS_LEFT,
    DUR_BINS_RIGHT,
    RISK_BUCKETS,
    bucket_of,
    dur_bin_left,
    dur_bin_right,
    dur_bin_right_label,
    pct,
    round_half_up,
    safe_div,
    severity_level,
    traffic_label,
)

__all__ = [
    "BUCKET_ORDER",
    "DUR_BINS_LEFT",
    "DUR_BINS_RIGHT",
    "RISK_BUCKETS",
    "bucket_of",
    "dur_bin_left",
    "dur_bin_right",
    "dur_bin_right_label",
    "pct",
    "round_half_up",
    "safe_div",
    "severity_level",
    "traffic_label",
]
