"""One function per published result, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the parquet tables ``flow_train``, ``flow_test``,
``attack_types`` and ``feature_catalog``.  Most jobs clean the flows as they read them
(``traffic``).  Those that report or store repeated rows share the whole clean fact table: it is
built once per session and folder and persisted (memory then disk, so a lost executor only
recomputes its blocks).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsight.ml.sampling import holdout
from flowsight.plans import clean as C
from flowsight.plans import database as DB
from flowsight.plans import drift as D
from flowsight.plans import hosts as H
from flowsight.plans import risk as R
from flowsight.plans import patterns as T
from flowsight.plans import profile as P
from flowsight.plans import queries as Q
from flowsight.session import scratch_path, table_path_of_run
from flowsight.sources.tables import write_table
from flowsight.sources import catalog as K
from flowsight.sources import files as FI
from flowsight.sources.flows import load_raw_dir, read_flow_file, table_path

_CACHE: dict[tuple, DataFrame] = {}


def _key(spark: SparkSession, data_dir: str, what: str) -> tuple:
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), what)


def _cached(spark: SparkSession, data_dir: str, what: str, build) -> DataFrame:
    k = _key(spark, data_dir, what)
    df = _CACHE.get(k)
    if df is None:
        df = build().persist(StorageLevel.MEMORY_AND_DISK)
        _CACHE[k] = df
    return df


def raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw union of both splits with the scan position kept for keying."""
    return load_raw_dir(spark, data_dir, keep_position=True)


def flows(spark: SparkSession, data_dir: str, whole: bool = False) -> DataFrame:
    """The clean fact table of a data folder (built once per session).

    Its rows and the flags of repeated rows are persisted apart: a job that sums flags joins the
    few columns it reads, and no whole row moves.  Jobs that store every column ask for the
    ``whole`` table, persisted with the flags in place.
    """
    if whole:
        return _cached(spark, data_dir, "clean", lambda: C.clean_flows(raw_flows(spark, data_dir)))
    rows = _cached(spark, data_dir, "rows", lambda: C.clean_flows(raw_flows(spark, data_dir), repeats=False))

    def find_repeats() -> DataFrame:
        rows.count()  # stores the rows; else the two sides of the search would each clean them at the same time
        return C.find_repeats(rows, C.FEATURE_COLS)

    repeats = _cached(spark, data_dir, "repeats", find_repeats)
    return C.flag_repeats(rows, C.FEATURE_COLS, found=repeats).select(*C.CLEAN_COLS)


def traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flows without the flags of repeated rows, for jobs that do not ask for them.

    Nothing is stored or moved: each job reads the columns it needs from the files.
    """
    return C.clean_flows(raw_flows(spark, data_dir), repeats=False)


def dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attack-type dimension with severity levels (ten rows)."""
    return _cached(
        spark,
        data_dir,
        "dim",
        lambda: K.attack_severity_dim(K.read_attack_types(spark, table_path(data_dir, "attack_types"))),
    )


def release(spark: SparkSession | None = None) -> None:
    """Unpersist every cached table and forget fitted models (of one session, or all)."""
    for k in list(_CACHE):
        if spark is None or k[0] == spark.sparkContext.applicationId:
            _CACHE.pop(k).unpersist()
    for k in list(_MODELS):
        if spark is None or k[0] == spark.sparkContext.applicationId:
            _MODELS.pop(k)


# ---------------------------------------------------------------- loading and cleaning


def load_raw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_dir(spark, data_dir)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_report(load_raw_dir(spark, data_dir), flows(spark, data_dir))


def cleaning_summary_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_summary_by_split(flows(spark, data_dir))


def quality_flag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.quality_flag_totals(flows(spark, data_dir))


def attack_severity_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attack-type dimension table and return it as read back."""
    return write_table(dim(spark, data_dir), table_path_of_run(spark, "attack_severity_dim"))


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.feature_dictionary(K.read_feature_catalog(spark, table_path(data_dir, "feature_catalog")))


# ---------------------------------------------------------------- query catalogue


def attack_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.attack_vs_normal(traffic(spark, data_dir))


def attack_rate_by_proto(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.attack_rate_by_proto(traffic(spark, data_dir))


def attack_rate_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.attack_rate_by_service(traffic(spark, data_dir))


def attack_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.attack_rate_by_state(traffic(spark, data_dir))


def attack_category_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.attack_category_impact(traffic(spark, data_dir), dim(spark, data_dir))


def service_dominant_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.service_dominant_attack(traffic(spark, data_dir))


def top_attack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_attack_segments(traffic(spark, data_dir))


def scan_like_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.scan_like_flows(traffic(spark, data_dir))


def context_counters_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.context_counters_by_category(traffic(spark, data_dir))


def hot_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.hot_destination_flows(traffic(spark, data_dir))


def services_above_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.services_above_baseline(traffic(spark, data_dir))


def top_three_categories_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_three_categories_per_service(traffic(spark, data_dir))


def duration_bin_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duration_bin_trend(traffic(spark, data_dir))


def sbytes_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.sbytes_quantile_bins(traffic(spark, data_dir))


def ttl_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.ttl_fingerprints(traffic(spark, data_dir))


def high_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.high_rate_outliers(traffic(spark, data_dir))


def land_flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.land_flag_rate(traffic(spark, data_dir))


def class_mix_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.class_mix_by_split(traffic(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segment summary table and return it as read back."""
    return write_table(Q.segment_summary(traffic(spark, data_dir)), table_path_of_run(spark, "segment_summary"))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.kpi_overview(traffic(spark, data_dir))


def attack_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.attack_by_type(traffic(spark, data_dir), dim(spark, data_dir))


def proto_service_category_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.proto_service_category_matrix(traffic(spark, data_dir))


def duration_bins_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duration_bins_by_category(traffic(spark, data_dir))




# ---------------------------------------------------------------- profile and patterns


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.raw_profile(load_raw_dir(spark, data_dir))


def categorical_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.categorical_value_counts(load_raw_dir(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe_numeric(load_raw_dir(spark, data_dir))


def log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.log_histograms(load_raw_dir(spark, data_dir))


def category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.category_medians(traffic(spark, data_dir))


def category_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.category_box_summary(traffic(spark, data_dir))


def proto_group_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.proto_group_crosstab(traffic(spark, data_dir))


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.chi_square_independence(traffic(spark, data_dir))


def mann_whitney_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.mann_whitney_tests(traffic(spark, data_dir))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix (a few hundred rows, computed once per session and folder)."""
    return _cached(spark, data_dir, "spearman", lambda: T.spearman_matrix(traffic(spark, data_dir)))


def label_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.label_correlates(spearman_matrix(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.feature_drift(traffic(spark, data_dir))


def skewed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.skewed_features(traffic(spark, data_dir))


# ---------------------------------------------------------------- hosts, time, sketches


def source_host_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.source_host_summary(traffic(spark, data_dir))


def hourly_attack_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.hourly_attack_trend(traffic(spark, data_dir))


def port_scan_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.port_scan_hosts(traffic(spark, data_dir))


def approx_peers_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.approx_peers_per_host(traffic(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.approx_rate_quantiles(traffic(spark, data_dir))


# ---------------------------------------------------------------- database, files, splits


def rule_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_thresholds(traffic(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    attack_types = K.read_attack_types(spark, table_path(data_dir, "attack_types"))
    return DB.check_constraints(traffic(spark, data_dir), attack_types)


def build_flow_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables, replacing those of an earlier call, and reconcile."""
    return DB.build_flow_database(flows(spark, data_dir, whole=True), dim(spark, data_dir), table_path_of_run(spark, "flow_db"))


def merge_flow_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the training file, the test file, then the test file again (a re-delivery)."""
    target = scratch_path(spark, "flows_keyed")
    keys = ["split", "id"]
    DB.merge_into(target, read_flow_file(spark, table_path(data_dir, "flow_train"), "train"), keys)
    test = read_flow_file(spark, table_path(data_dir, "flow_test"), "test")
    DB.merge_into(target, test, keys)
    return DB.merge_into(target, test, keys)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return FI.file_inventory(spark, [table_path(data_dir, "flow_train"), table_path(data_dir, "flow_test")])


def normal_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    normal = traffic(spark, data_dir).where((F.col("split") == "train") & (F.col("label") == 0))
    return holdout(normal.select("flow_id")).select("flow_id", "part")


# ---------------------------------------------------------------- models

_MODELS: dict[tuple, object] = {}


def _memo(spark: SparkSession, data_dir: str, what: str, build):
    k = _key(spark, data_dir, what)
    if k not in _MODELS:
        _MODELS[k] = build()
    return _MODELS[k]


def _split(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return traffic(spark, data_dir).where(F.col("split") == name)


def feature_spec(spark: SparkSession, data_dir: str):
    """Feature preprocessing fitted on the clean training rows (once per session and folder)."""
    from flowsight.ml.features import fit_features

    return _memo(spark, data_dir, "features", lambda: fit_features(_split(spark, data_dir, "train")))


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both splits as (flow_id, split, label, attack_cat, features), written as a table."""
    from flowsight.ml.features import transform

    spec = feature_spec(spark, data_dir)
    out = transform(traffic(spark, data_dir), spec, ["flow_id", "split", "label", "attack_cat"])
    return write_table(out, scratch_path(spark, "feature_matrix"))


def binary_models(spark: SparkSession, data_dir: str):
    from flowsight.ml.supervised import train_binary

    return _memo(
        spark,
        data_dir,
        "binary",
        lambda: train_binary(
            _split(spark, data_dir, "train"), _split(spark, data_dir, "test"), feature_spec(spark, data_dir),
            scratch_path(spark, "binary_models"),
        ),
    )


def multiclass_models(spark: SparkSession, data_dir: str):
    from flowsight.ml.supervised import train_multiclass

    classes = [r[0] for r in dim(spark, data_dir).select("attack_cat").orderBy("attack_cat").collect()]
    return _memo(
        spark,
        data_dir,
        "multiclass",
        lambda: train_multiclass(
            _split(spark, data_dir, "train"), _split(spark, data_dir, "test"), feature_spec(spark, data_dir), classes,
            scratch_path(spark, "multiclass_models"),
        ),
    )


def anomaly_models(spark: SparkSession, data_dir: str):
    from flowsight.ml.anomaly import anomaly_scores as fit_and_score

    return _memo(
        spark,
        data_dir,
        "anomaly",
        lambda: fit_and_score(
            _split(spark, data_dir, "train"), _split(spark, data_dir, "test"), feature_spec(spark, data_dir),
            scratch_path(spark, "anomaly_models"),
        ),
    )


def train_binary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_models(spark, data_dir).predictions


def binary_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return binary_models(spark, data_dir).metrics


def train_multiclass_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return multiclass_models(spark, data_dir).predictions


def multiclass_class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return multiclass_models(spark, data_dir).reports


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_models(spark, data_dir)[0]


def anomaly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly_models(spark, data_dir)[1]


def local_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier factor of every test flow against the normal training flows."""
    from flowsight.ml.outliers import local_outlier_scores as score

    normal = _split(spark, data_dir, "train").where(F.col("label") == 0)
    return score(normal, _split(spark, data_dir, "test"), ["orig_id", "label", "attack_cat"])


def calibrated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated attack probability and alert of every test flow; also writes threshold and curve."""
    from flowsight.ml.calibration import calibrated_alerts as alerts

    out_dir = scratch_path(spark, "alerts")
    return alerts(_split(spark, data_dir, "train"), _split(spark, data_dir, "test"), out_dir, ["orig_id", "label"]).scored


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the chosen tree-ensemble models (top 20 named, others 0).

    When a chosen model is not a tree ensemble, its task's random forest is reported.
    """
    from flowsight.ml.supervised import feature_importances

    names = feature_spec(spark, data_dir).names
    rows = []
    for task, res in (("binary", binary_models(spark, data_dir)), ("multiclass", multiclass_models(spark, data_dir))):
        trees = [f for f in res.candidates if hasattr(f.model, "featureImportances")]
        chosen = res.best if res.best in trees else (trees[0] if trees else None)
        if chosen is not None:
            rows += [(task, chosen.kind, f, v, r) for f, v, r in feature_importances(chosen.model, names)]
    return spark.createDataFrame(rows, "task string, model string, feature string, importance double, rank int")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-precision drop of the chosen binary model per shuffled feature, categories included."""
    from flowsight.ml.supervised import permutation_importance as perm

    res = binary_models(spark, data_dir)
    spec = feature_spec(spark, data_dir)
    return perm(res.best.model, _split(spark, data_dir, "test"), spec, [*spec.numeric, "proto", "service", "state"])


# ---------------------------------------------------------------- streams


def stream_window_attack_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both splits into ten-minute window counts per service (fresh table and checkpoint)."""
    from flowsight.streaming.windows import run_window_counts

    base = scratch_path(spark, "window_counts")
    return run_window_counts(
        spark, table_path(data_dir, "flow_train"), table_path(data_dir, "flow_test"), f"{base}/counts", f"{base}/checkpoint"
    )


# ---------------------------------------------------------------- risk from the trained models

# KPI items that these tables cannot provide.
UNAVAILABLE_KPIS = ["Geolocation of sources"]


def model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary and category predictions of the chosen models, one row per test flow."""
    b = binary_models(spark, data_dir).predictions
    m = multiclass_models(spark, data_dir).predictions
    return b.join(m, "flow_id")


def flow_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rows of every clean test flow scored from the trained detectors and classifiers."""

    def build():
        test = _split(spark, data_dir, "test")
        risk = R.score_risk(
            test, anomaly_scores(spark, data_dir), model_predictions(spark, data_dir),
            R.rule_thresholds(traffic(spark, data_dir)), dim(spark, data_dir),
        )
        written = write_table(risk, scratch_path(spark, "model_flow_risk"))
        R.check_no_rows_lost(test, written)
        return written

    return _memo(spark, data_dir, "flow_risk", build)


def kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    from flowsight.plans.kpis import kpi_table as build

    return build(
        traffic(spark, data_dir), flow_risk(spark, data_dir), binary_model_metrics(spark, data_dir),
        multiclass_class_reports(spark, data_dir), anomaly_model_metrics(spark, data_dir), UNAVAILABLE_KPIS,
    )


def recommendation_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    from flowsight.plans.kpis import recommendation_evidence as build

    mc = multiclass_models(spark, data_dir)
    return build(
        traffic(spark, data_dir), flow_risk(spark, data_dir), binary_models(spark, data_dir).predictions,
        anomaly_scores(spark, data_dir), mc.reports, mc.best.kind,
    )


def service_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    classes = [r[0] for r in dim(spark, data_dir).select("attack_cat").orderBy("attack_cat").collect()]
    return Q.service_category_crosstab(traffic(spark, data_dir), classes)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per candidate model of the three families, with the figures each family uses."""
    b = binary_model_metrics(spark, data_dir).select(
        F.lit("binary").alias("family"), "model", "average_precision", "roc_auc", "recall", "fpr", "precision",
        F.lit(None).cast("double").alias("macro_f1"), "accuracy",
    )
    rep = multiclass_class_reports(spark, data_dir)
    m = (
        rep.groupBy("model")
        .agg(
            F.max(F.when(F.col("class_name") == "macro avg", F.col("f1"))).alias("macro_f1"),
            F.max(F.when(F.col("class_name") == "macro avg", F.col("recall"))).alias("recall"),
            F.max(F.when(F.col("class_name") == "macro avg", F.col("precision"))).alias("precision"),
            F.max(F.when(F.col("class_name") == "accuracy", F.col("f1"))).alias("accuracy"),
        )
        .select(
            F.lit("multiclass").alias("family"), "model", F.lit(None).cast("double").alias("average_precision"),
            F.lit(None).cast("double").alias("roc_auc"), "recall", F.lit(None).cast("double").alias("fpr"), "precision",
            "macro_f1", "accuracy",
        )
    )
    a = anomaly_model_metrics(spark, data_dir).select(
        F.lit("anomaly").alias("family"), "model", "average_precision", "roc_auc", "recall", "fpr", "precision",
        F.lit(None).cast("double").alias("macro_f1"), F.lit(None).cast("double").alias("accuracy"),
    )
    return b.unionByName(m).unionByName(a)


def duration_bin_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duration_bin_traffic(traffic(spark, data_dir))
