"""Cleaning: one pass that standardises values and flags problems, never dropping a row.

Output columns: ``flow_id`` (global key in train-then-test file order), ``orig_id`` (the
record number of the file), ``split``, the 50 feature columns with cleaned values, six
quality flags and eight derived traffic measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowsight.sources.catalog import CATEGORY_FIXES
from flowsight.sources.flows import FLOW_COLUMNS, POS_BLOCK, POS_FILE, POS_ROW, POSITION

# Every flow column but the record number: the identity of a flow for duplicate checks.
FEATURE_COLS = [n for n, _ in FLOW_COLUMNS if n != "id"]
_NUMERIC = (T.LongType, T.IntegerType, T.DoubleType)
# Numeric columns scanned for negative values (record number and label excluded).
NEGATIVE_SCAN_COLS = [n for n, t in FLOW_COLUMNS if isinstance(t, _NUMERIC) and n not in ("id", "label")]
FLAG_COLS = [
    "flag_label_mismatch",
    "flag_negative",
    "flag_invalid_ftp_login",
    "flag_zero_duration",
    "is_duplicate",
    "in_both_splits",
]
# The flags that compare a row with all others.
REPEAT_COLS = ["is_duplicate", "in_both_splits"]
DERIVED_COLS = [
    "is_attack",
    "total_bytes",
    "total_pkts",
    "bytes_per_sec",
    "pkts_per_sec",
    "byte_ratio",
    "src_byte_share",
    "bytes_per_pkt",
]
CLEAN_COLS = ["flow_id", "orig_id", "split"] + FEATURE_COLS + FLAG_COLS + DERIVED_COLS

# Audit indicators produced by ``standardise`` for the cleaning report.
AUDIT_COLS = [
    "_a_text",
    "_a_dash",
    "_a_cat_missing",
    "_a_cat_fixed",
    "_a_ttl",
]


def _canonical_category(raw_cat: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for kv in CATEGORY_FIXES.items() for x in kv])
    filled = F.coalesce(F.nullif(F.trim(raw_cat), F.lit("")), F.lit("Normal"))
    return filled, F.coalesce(F.try_element_at(mapping, F.lower(filled)), filled)


def assign_flow_ids(raw: DataFrame) -> DataFrame:
    """Add ``flow_id`` = position in train-then-test file order, counted from 1 without gaps.

    Rows are numbered within the blocks that the scan reads, and moved up by the rows of earlier
    blocks.  No fact row moves: only the table of counts, with a row for each block, is put in
    order and sent to every worker.
    """
    if not set(POSITION) <= set(raw.columns):
        raise ValueError("raw flows need their scan position; load them with keep_position=True")
    block = ["split", POS_FILE, POS_BLOCK]
    counts = raw.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"), F.min(POS_ROW).alias("_first"))
    earlier = Window.orderBy(F.col("split") != "train", POS_FILE, POS_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*block, (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    numbered = raw.join(F.broadcast(offsets), block).withColumn("flow_id", (F.col("_offset") + F.col(POS_ROW)).cast("bigint"))
    return numbered.drop("_offset", *POSITION)


def standardise(raw: DataFrame, audit: bool = False) -> DataFrame:
    """Value-level cleaning and row flags that need no other row.

    Categorical text is trimmed (protocol and service lower case, state upper case),
    service '-' becomes 'none', blank categories become 'Normal' and spelling variants map
    to the canonical name; ``is_ftp_login`` above 1 is capped and flagged.
    """
    proto = F.lower(F.trim("proto"))
    service = F.lower(F.trim("service"))
    state = F.upper(F.trim("state"))
    filled, fixed = _canonical_category(F.col("attack_cat"))
    neg = F.coalesce(F.least(*NEGATIVE_SCAN_COLS) < 0, F.lit(False))  # the least ignores nulls
    bad_ftp = F.coalesce(F.col("is_ftp_login") > 1, F.lit(False))
    out = raw.select(
        "*",
        (
            ~proto.eqNullSafe(F.col("proto"))
            | ~service.eqNullSafe(F.col("service"))
            | ~state.eqNullSafe(F.col("state"))
        ).alias("_a_text"),
        (service == "-").alias("_a_dash"),
        (F.col("attack_cat").isNull() | (F.trim("attack_cat") == "")).alias("_a_cat_missing"),
        (fixed != filled).alias("_a_cat_fixed"),
        ((F.col("sttl") > 255) | (F.col("dttl") > 255)).alias("_a_ttl"),
        neg.cast("int").alias("flag_negative"),
        bad_ftp.cast("int").alias("flag_invalid_ftp_login"),
        F.coalesce(F.col("dur") <= 0, F.lit(False)).cast("int").alias("flag_zero_duration"),
        fixed.alias("_cat"),
        proto.alias("_proto"),
        F.when(service == "-", F.lit("none")).otherwise(service).alias("_service"),
        state.alias("_state"),
    )
    out = (
        out.withColumn("proto", F.col("_proto"))
        .withColumn("service", F.col("_service"))
        .withColumn("state", F.col("_state"))
        .withColumn("attack_cat", F.col("_cat"))
        .withColumn(
            "is_ftp_login",
            F.when(bad_ftp, F.lit(1)).otherwise(F.col("is_ftp_login")).cast("int"),
        )
        .withColumn(
            "flag_label_mismatch",
            ((F.col("label") == 0) != (F.col("attack_cat") == "Normal")).cast("int"),
        )
        .drop("_proto", "_service", "_state", "_cat")
    )
    if not audit:
        out = out.drop(*AUDIT_COLS)
    return out


def row_hashes(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes, _h1 and _h2, that rows share only if they agree in ``columns``, nulls included."""
    nulls = F.array(*[F.col(c).isNull() for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_h{seed}") for seed in (1, 2)]


def find_repeats(df: DataFrame, subset: list[str], key: str = "flow_id") -> DataFrame:
    """Keys of repeated rows, as ``_key``, with the flags that ``flag_repeats`` explains.

    Only two 64-bit hashes of each row are compared, which tell even 10^15 rows apart.
    """
    marks = df.select(F.col(key).alias("_key"), "split", *row_hashes(subset))
    first = lambda split: F.min(F.when(F.col("split") == split, F.col("_key"))).alias(f"_{split}")
    groups = marks.groupBy("_h1", "_h2").agg(first("train"), first("test"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    in_test = F.col("split") == "test"
    repeated = (F.col("_key") != F.when(in_test, F.col("_test")).otherwise(F.col("_train"))).cast("int")
    seen = (in_test & F.col("_train").isNotNull()).cast("int")
    flagged = marks.join(groups, ["_h1", "_h2"]).select("_key", repeated.alias("is_duplicate"), seen.alias("in_both_splits"))
    return flagged.where("is_duplicate + in_both_splits > 0")


def flag_repeats(df: DataFrame, subset: list[str], key: str = "flow_id", found: DataFrame | None = None) -> DataFrame:
    """Flag repeats: ``is_duplicate`` within a split, ``in_both_splits`` for test rows found in training.

    Rows are the same if they agree in ``subset``, nulls included.  All but the one with the
    lowest ``key`` (unique) of a split are duplicates.

    Rows move once, with the columns that are read later, to meet the table of flagged keys
    (``found``, if ``find_repeats`` has made it before); Spark broadcasts that table when it is small.
    """
    flagged = found if found is not None else find_repeats(df, subset, key)
    joined = df.join(flagged, F.col(key) == F.col("_key"), "left").drop("_key")
    return joined.fillna(0, ["is_duplicate", "in_both_splits"])


def add_derived(df: DataFrame) -> DataFrame:
    """Traffic measures derived per row; duration clipped at one microsecond, counts at one."""
    dur_safe = F.greatest(F.col("dur"), F.lit(1e-6))
    total_bytes = F.col("sbytes") + F.col("dbytes")
    total_pkts = F.col("spkts") + F.col("dpkts")
    return df.select(
        "*",
        F.col("label").cast("int").alias("is_attack"),
        total_bytes.cast("bigint").alias("total_bytes"),
        total_pkts.cast("bigint").alias("total_pkts"),
        (total_bytes / dur_safe).alias("bytes_per_sec"),
        (total_pkts / dur_safe).alias("pkts_per_sec"),
        (F.col("sbytes") / (F.col("dbytes") + 1)).alias("byte_ratio"),
        (F.col("sbytes") / F.greatest(total_bytes, F.lit(1))).alias("src_byte_share"),
        (total_bytes / F.greatest(total_pkts, F.lit(1))).alias("bytes_per_pkt"),
    )


def clean_flows(raw: DataFrame, audit: bool = False, repeats: bool = True) -> DataFrame:
    """The clean fact table from the raw union (loaded with ``keep_position=True``).

    Only the flags of repeated rows (``REPEAT_COLS``) need other rows.  Without ``repeats`` they
    are left out; then no row moves, and a job reads only the columns it uses.
    """
    std = standardise(assign_flow_ids(raw), audit=audit)
    out = add_derived((flag_repeats(std, FEATURE_COLS) if repeats else std).withColumnRenamed("id", "orig_id"))
    columns = [c for c in CLEAN_COLS if repeats or c not in REPEAT_COLS]
    return out.select(*columns, *(AUDIT_COLS if audit else []))


# Steps of the cleaning report, in order, with the indicator that counts rows affected.
REPORT_STEPS = [
    ("column_names", None),
    ("categorical_text", "_a_text"),
    ("service_dash", "_a_dash"),
    ("attack_cat_missing", "_a_cat_missing"),
    ("attack_cat_labels", "_a_cat_fixed"),
    ("label_consistency", "flag_label_mismatch"),
    ("negative_values", "flag_negative"),
    ("ttl_range", "_a_ttl"),
    ("is_ftp_login", "flag_invalid_ftp_login"),
    ("zero_duration", "flag_zero_duration"),
    ("duplicates_within_split", "is_duplicate"),
    ("train_test_overlap", "in_both_splits"),
    ("derived_features", None),
    ("keys", None),
]


def cleaning_report(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """One row per cleaning step: rows affected, rows before and after (never dropped).

    Value-level indicators come from one pass over the raw rows; duplicate and overlap
    counts from the clean table (built here when not given).
    """
    clean = clean if clean is not None else clean_flows(raw)
    std = standardise(raw, audit=True)
    row_level = dict(REPORT_STEPS)
    from_raw = [s for s, c in REPORT_STEPS if c and c not in ("is_duplicate", "in_both_splits")]
    a = std.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.coalesce(F.sum(F.col(row_level[s]).cast("int")), F.lit(0)).cast("bigint").alias(s) for s in from_raw],
    )
    b = clean.agg(
        F.coalesce(F.sum("is_duplicate"), F.lit(0)).cast("bigint").alias("duplicates_within_split"),
        F.coalesce(F.sum("in_both_splits"), F.lit(0)).cast("bigint").alias("train_test_overlap"),
    )
    wide = a.crossJoin(b).select("*", *[F.lit(0).cast("bigint").alias(s) for s, c in REPORT_STEPS if c is None])
    stack = ", ".join(f"'{s}', `{s}`" for s, _ in REPORT_STEPS)
    return wide.selectExpr(f"stack({len(REPORT_STEPS)}, {stack}) as (step, affected)", "_rows").select(
        "step",
        F.col("affected").cast("bigint").alias("affected"),
        F.col("_rows").alias("rows_before"),
        F.col("_rows").alias("rows_after"),
    )


def cleaning_summary_by_split(flows: DataFrame) -> DataFrame:
    """Per split: rows and the total of each quality flag."""
    return flows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(c).cast("bigint").alias(c) for c in FLAG_COLS],
    )


# Names of the five quality-flag totals and the flag column each sums.
QUALITY_FLAGS = [
    ("duplicate_in_split", "is_duplicate"),
    ("test_row_seen_in_train", "in_both_splits"),
    ("zero_duration", "flag_zero_duration"),
    ("invalid_ftp_login", "flag_invalid_ftp_login"),
    ("label_mismatch", "flag_label_mismatch"),
]


def quality_flag_totals(flows: DataFrame) -> DataFrame:
    """Five flag totals from a single scan, unpivoted to (flag, rows_flagged)."""
    wide = flows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in QUALITY_FLAGS])
    return wide.unpivot([], [n for n, _ in QUALITY_FLAGS], "flag", "rows_flagged")
