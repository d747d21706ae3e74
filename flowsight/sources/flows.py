"""Raw flow files: declared schema, tolerant header matching, split tagging.

A sensor export is one or more files per split.  Every reader here declares the 51-column
schema, matches file headers ignoring case, surrounding blanks and a leading byte-order
mark, fails when a required column is missing, and never trims or recodes values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, D, S, I, TS = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.TimestampType()

# The sensor export, in file order: (name, type).
FLOW_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", L), ("dur", D), ("proto", S), ("service", S), ("state", S),
    ("spkts", L), ("dpkts", L), ("sbytes", L), ("dbytes", L), ("rate", D),
    ("sttl", L), ("dttl", L), ("sload", D), ("dload", D), ("sloss", L), ("dloss", L),
    ("sinpkt", D), ("dinpkt", D), ("sjit", D), ("djit", D),
    ("swin", L), ("stcpb", L), ("dtcpb", L), ("dwin", L),
    ("tcprtt", D), ("synack", D), ("ackdat", D), ("smean", L), ("dmean", L),
    ("trans_depth", L), ("response_body_len", L),
    ("ct_srv_src", L), ("ct_state_ttl", L), ("ct_dst_ltm", L), ("ct_src_dport_ltm", L),
    ("ct_dst_sport_ltm", L), ("ct_dst_src_ltm", L), ("is_ftp_login", I), ("ct_ftp_cmd", L),
    ("ct_flw_http_mthd", L), ("ct_src_ltm", L), ("ct_srv_dst", L), ("is_sm_ips_ports", I),
    ("attack_cat", S), ("label", I), ("srcip", S), ("sport", L), ("dstip", S), ("dsport", L),
    ("stime", TS), ("ltime", TS),
]
FLOW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLOW_COLUMNS])
FLOW_NAMES = [n for n, _ in FLOW_COLUMNS]
# Output order of the raw union: every column but the record number, then id and split.
RAW_ORDER = [n for n in FLOW_NAMES if n != "id"] + ["id", "split"]

# Hidden position columns carried from the scan so that file order can become a key: the file, the
# block of it that one task reads, and a number that rises by one from row to row of the block.
POS_FILE = "_src_file"
POS_BLOCK = "_src_block"
POS_ROW = "_src_row"
POSITION = [POS_FILE, POS_BLOCK, POS_ROW]


def normalise_name(name: str) -> str:
    """Header name as matched: byte-order mark removed, blanks stripped, lower case."""
    return name.replace("\ufeff", "").strip().lower()


def conform(df: DataFrame, source: str = "input") -> DataFrame:
    """Rename columns to their normalised names, check all flow columns exist, cast to the schema."""
    renamed = df.toDF(*[normalise_name(c) for c in df.columns])
    have = set(renamed.columns)
    missing = [n for n in FLOW_NAMES if n not in have]
    if missing:
        raise ValueError(f"{source}: missing required flow columns {missing}")
    extra = [c for c in renamed.columns if c in POSITION]
    return renamed.select(*[F.col(n).cast(t).alias(n) for n, t in FLOW_COLUMNS], *extra)


def read_flow_file(
    spark: SparkSession, path: str, split: str, fmt: str = "parquet", keep_position: bool = False
) -> DataFrame:
    """Read one split of flow records and tag it.

    ``fmt`` is ``parquet`` or ``csv`` (headered, UTF-8 with optional byte-order mark).
    With ``keep_position`` the scan also yields each row's place (``POSITION``), so that a
    global key in file order can be assigned without a global sort.
    """
    if fmt == "csv":
        # Every column is read as text and cast afterwards: the header decides the names,
        # the declared schema decides the types.
        raw = spark.read.option("header", True).option("encoding", "UTF-8").csv(path)
        if keep_position:
            block = F.col("_metadata.file_block_start")
            raw = raw.select("*", *_position(block, F.monotonically_increasing_id()))
    elif fmt == "parquet":
        raw = spark.read.parquet(path)
        if keep_position:
            raw = raw.select("*", *_position(F.lit(0).cast("bigint"), F.col("_metadata.row_index")))
    else:
        raise ValueError(f"unsupported flow file format {fmt!r}")
    out = conform(raw, path).withColumn("split", F.lit(split))
    cols = RAW_ORDER + (POSITION if keep_position else [])
    return out.select(*cols)


def _position(block: F.Column, row: F.Column) -> list[F.Column]:
    return [F.col("_metadata.file_path").alias(POS_FILE), block.alias(POS_BLOCK), row.alias(POS_ROW)]


def load_raw(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    fmt: str = "parquet",
    keep_position: bool = False,
) -> DataFrame:
    """Union of the training and test files, each row tagged with its split."""
    train = read_flow_file(spark, train_path, "train", fmt, keep_position)
    test = read_flow_file(spark, test_path, "test", fmt, keep_position)
    return train.unionByName(test)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_raw_dir(spark: SparkSession, data_dir: str, keep_position: bool = False) -> DataFrame:
    """Raw union of ``flow_train`` and ``flow_test`` stored in one folder."""
    return load_raw(
        spark,
        table_path(data_dir, "flow_train"),
        table_path(data_dir, "flow_test"),
        keep_position=keep_position,
    )
