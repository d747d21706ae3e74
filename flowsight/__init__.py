"""flowsight: network-flow threat analytics expressed as Spark DataFrame jobs.

Layers
------
sources    readers and writers for flow files, the attack-type dimension, the feature catalog and keyed tables
functions  column expressions shared by many jobs (bins, buckets, rounding, safe ratios)
operators  reusable distributed operators: exact rank statistics, top-k, evaluation metrics, tests
plans      the analytical jobs: cleaning, query catalogue, profiling, threat patterns, risk, dashboards
ml         feature preprocessing, anomaly detectors and classifiers on MLlib and grouped pandas
streaming  Structured Streaming versions of risk scoring and windowed attack counts
jobs       one function per published result, taking (spark, data_dir)
"""

__all__ = ["sources", "functions", "operators", "plans", "ml", "streaming", "jobs"]
