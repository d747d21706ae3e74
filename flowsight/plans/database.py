"""The flow database: dimension, fact and summary tables, constraints and keyed merges."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.plans.clean import row_hashes
from flowsight.plans.queries import segment_summary
from flowsight.session import saved
from flowsight.sources.tables import reconcile, write_table

# Keys that are sent to every worker.
_FEW_KEYS = 200_000


def check_constraints(flows: DataFrame, attack_types: DataFrame) -> DataFrame:
    """Violations of the declared constraints, one row per constraint, from two aggregations.

    The foreign key check is a left anti join against the (ten-row, broadcast) dimension.
    """
    f = flows.agg(
        (F.count(F.lit(1)) - F.count_distinct("flow_id")).alias("flow_id_unique"),
        F.count_if(F.col("orig_id").isNull()).alias("orig_id_not_null"),
        F.count_if(F.col("proto").isNull()).alias("proto_not_null"),
        F.count_if(F.col("service").isNull()).alias("service_not_null"),
        F.count_if(F.col("state").isNull()).alias("state_not_null"),
        F.count_if(~F.coalesce(F.col("split").isin("train", "test"), F.lit(False))).alias("split_valid"),
        F.count_if(~F.coalesce(F.col("label").isin(0, 1), F.lit(False))).alias("label_valid"),
    )
    fk = flows.join(F.broadcast(attack_types.select("attack_cat")), "attack_cat", "left_anti").agg(
        F.count(F.lit(1)).alias("attack_cat_known")
    )
    d = attack_types.agg(
        F.count_if(~F.coalesce(F.col("severity_weight").between(0, 1), F.lit(False))).alias("severity_range"),
        (F.count(F.lit(1)) - F.count_distinct("attack_cat")).alias("attack_type_unique"),
    )
    names = [
        "flow_id_unique", "orig_id_not_null", "proto_not_null", "service_not_null", "state_not_null",
        "split_valid", "label_valid", "attack_cat_known", "severity_range", "attack_type_unique",
    ]
    wide = f.crossJoin(fk).crossJoin(d).select(*[F.col(n).cast("bigint").alias(n) for n in names])
    long = wide.unpivot([], names, "constraint_name", "violations")
    return long.withColumn("ok", F.col("violations") == 0)


def build_flow_database(flows: DataFrame, dim: DataFrame, base: str) -> DataFrame:
    """Replace-write the dimension, fact and summary tables under ``base`` and reconcile the fact load.

    Raises when the loaded fact table does not match its source.
    """
    root = base.rstrip("/")
    write_table(dim, f"{root}/dim_attack_type")
    loaded = write_table(flows, f"{root}/network_flows", partition_by=["split"])
    write_table(segment_summary(loaded), f"{root}/segment_summary")
    check = reconcile(flows, loaded)
    if not check.first()["match"]:
        raise RuntimeError("fact table load does not reconcile with its source")
    return check


def merge_into(target: str, updates: DataFrame, keys: list[str], buckets: int = 64) -> DataFrame:
    """Upsert ``updates`` into the keyed parquet table at ``target`` and return the new contents.

    Rows whose key exists are replaced, others inserted; of updates sharing a key one stands.
    The table lies in hash buckets, whose number the first merge fixes; choose it so that a
    bucket is some hundred MB.  A merge reads the buckets that its keys fall into and rewrites
    those where a row really changes, so merging the same rows again writes nothing.  New
    buckets go to a folder ``v=<n>`` of their own: a failed merge leaves the table as it was.

    Rows are compared by their keys and two 64-bit hashes, in one join that also tells which keys
    are stored already.  The first merge has nothing to compare and writes its rows at once.  Whole stored rows move only if more than
    ``_FEW_KEYS`` of them are replaced; else each task copies the buckets that it reads.
    """
    spark = updates.sparkSession
    folder, buckets, current = _buckets(spark, target, buckets)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int").alias("bucket")
    at, values = ["bucket", *keys], [c for c in updates.columns if c not in keys]
    together = updates.select("*", bucket).repartition("bucket").dropDuplicates(at)  # so that few tasks write to a bucket
    if not current and not updates.isEmpty():
        together.write.partitionBy("bucket").parquet(f"{folder}/v=0")
        return read_merged(spark, target, updates)

    incoming = saved(together, "incoming")
    sizes = {r["bucket"]: r["count"] for r in incoming.groupBy("bucket").count().collect()}
    kept = _read_buckets(spark, current, list(sizes), incoming)
    hit, changed = list(sizes), incoming
    if any(b in current for b in sizes):
        hashed = lambda df, name: df.select(*at, F.struct(*row_hashes(values)).alias(name))
        compared = hashed(incoming, "_new").join(hashed(kept, "_old"), at, "left").where("not _new <=> _old")
        new = saved(compared.select(*at, F.col("_old").isNotNull().alias("_known")), "new")
        count, known = new.agg(F.count(F.lit(1)), F.count_if("_known")).first()
        if not count:
            return read_merged(spark, target, updates)
        if count < sum(sizes.values()):
            same = [F.col(f"i.{c}").eqNullSafe(F.col(f"n.{c}")) for c in at]
            changed = saved(incoming.alias("i").join(new.alias("n"), reduce(and_, same), "left_semi"), "changed").hint("rebalance", "bucket")
            hit = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        kept = kept.where(F.col("bucket").isin(hit))
        replaced = new.where("_known").select(*at)
        if known > _FEW_KEYS:
            kept = kept.join(replaced, at, "left_anti").hint("rebalance", "bucket")
        elif known:
            kept = kept.join(F.broadcast(replaced), at, "left_anti")
    if hit:
        version = 1 + max((v for v, _ in current.values()), default=-1)
        rows = kept.select(*incoming.columns).unionByName(changed)
        rows.write.partitionBy("bucket").parquet(f"{folder}/v={version}")
    return read_merged(spark, target, updates)


def read_merged(spark: SparkSession, target: str, like: DataFrame) -> DataFrame:
    """Contents of a table maintained by ``merge_into``, with the columns of ``like``."""
    _, _, current = _buckets(spark, target, 1)
    return _read_buckets(spark, current, list(current), like).select(*like.columns)


def _read_buckets(spark: SparkSession, current: dict[int, tuple[int, str]], wanted: list[int], like: DataFrame) -> DataFrame:
    columns = like.drop("bucket")
    paths = [current[b][1] for b in wanted if b in current]
    if not paths:
        return columns.limit(0).withColumn("bucket", F.lit(None).cast("int"))
    rows = spark.read.schema(columns.schema).parquet(*paths)
    return rows.withColumn("bucket", F.regexp_extract(F.col("_metadata.file_path"), "/bucket=([0-9]+)/", 1).cast("int"))


def _buckets(spark: SparkSession, target: str, buckets: int) -> tuple[str, int, dict[int, tuple[int, str]]]:
    """Folder of the table, its number of buckets, and each bucket's newest version and path."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def numbered(path, name: str) -> list[tuple[int, object]]:
        found = [status.getPath() for status in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(((int(p.getName()[len(name) :]), p) for p in found if p.getName().startswith(name)), key=lambda x: x[0])

    made = numbered(root, "buckets=")
    if not made:
        return f"{target}/buckets={buckets}", buckets, {}
    buckets, folder = made[0]
    current = {}
    for version, path in numbered(folder, "v="):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            current |= {b: (version, p.toString()) for b, p in numbered(path, "bucket=")}
    return folder.toString(), buckets, current
