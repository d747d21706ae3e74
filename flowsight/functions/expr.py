"""Column-level building blocks.

All helpers return Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk buckets: lower bound (inclusive) and name, in ascending order.
RISK_BUCKETS = [(0.0, "Low"), (25.0, "Medium"), (50.0, "High"), (75.0, "Critical")]
BUCKET_ORDER = {"Low": 1, "Medium": 2, "High": 3, "Critical": 4}


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round half away from zero (Spark's ``round`` semantics) after casting to double."""
    return F.round(F.col(c) if isinstance(c, str) else c, digits).cast("double")


def safe_div(num: Column, den: Column, zero: object = None) -> Column:
    """num / den as double; ``zero`` (null by default) where den is 0 or null."""
    return F.when(den.isNull() | (den == 0), F.lit(zero).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """100 x num / den rounded half away from zero; 0 when den is 0."""
    return round_half_up(safe_div(num * F.lit(100.0), den, 0.0), digits)


def traffic_label(label: Column | str = "label") -> Column:
    """'Attack' for label 1, 'Normal' otherwise."""
    col = F.col(label) if isinstance(label, str) else label
    return F.when(col == 1, F.lit("Attack")).otherwise(F.lit("Normal"))


def severity_level(weight: Column | str = "severity_weight") -> Column:
    """Severity level derived from a 0..1 weight."""
    w = F.col(weight) if isinstance(weight, str) else weight
    return (
        F.when(w == 0, "None")
        .when(w >= 0.9, "Critical")
        .when(w >= 0.7, "High")
        .when(w >= 0.5, "Medium")
        .when(w.isNotNull(), "Low")
    )


def bucket_of(score: Column | str) -> Column:
    """Risk bucket of a 0-100 score: [0,25) Low, [25,50) Medium, [50,75) High, else Critical."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when((s >= 0) & (s < 25), "Low")
        .when((s >= 25) & (s < 50), "Medium")
        .when((s >= 50) & (s < 75), "High")
        .otherwise("Critical")
    )


# Left-closed duration bins (label, exclusive upper bound); the first bin is exactly zero.
DUR_BINS_LEFT = [
    "0: 0s",
    "1: <1ms",
    "2: 1-10ms",
    "3: 10-100ms",
    "4: 0.1-1s",
    "5: 1-10s",
    "6: >=10s",
]


def dur_bin_left(dur: Column | str = "dur") -> Column:
    """Left-closed duration bin label; negatives fall in '<1ms', null in '>=10s'."""
    d = F.col(dur) if isinstance(dur, str) else dur
    return (
        F.when(d == 0, DUR_BINS_LEFT[0])
        .when(d < 0.001, DUR_BINS_LEFT[1])
        .when(d < 0.01, DUR_BINS_LEFT[2])
        .when(d < 0.1, DUR_BINS_LEFT[3])
        .when(d < 1, DUR_BINS_LEFT[4])
        .when(d < 10, DUR_BINS_LEFT[5])
        .otherwise(DUR_BINS_LEFT[6])
    )


# Right-closed duration bins (label, inclusive upper bound), in bin order 0..6.
DUR_BINS_RIGHT = ["<=0", "0-1ms", "1-10ms", "10-100ms", "0.1-1s", "1-10s", ">10s"]


def dur_bin_right(dur: Column | str = "dur") -> Column:
    """Bin order 0..6 of right-closed duration bins; null duration goes to the last bin."""
    d = F.col(dur) if isinstance(dur, str) else dur
    return (
        F.when(d <= 0, 0)
        .when(d <= 0.001, 1)
        .when(d <= 0.01, 2)
        .when(d <= 0.1, 3)
        .when(d <= 1, 4)
        .when(d <= 10, 5)
        .otherwise(6)
    )


def dur_bin_right_label(order: Column) -> Column:
    """Label of a right-closed bin order."""
    return F.element_at(F.array(*[F.lit(x) for x in DUR_BINS_RIGHT]), order + 1)
