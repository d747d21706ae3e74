"""Feature preprocessing fitted on small made-up flows."""

from __future__ import annotations

from pyspark.sql import functions as F

from flowsight.ml.features import fit_features, transform


def test_rows_are_read_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def measure(i):
        reads.add(1)
        return float(i)

    flows = spark.range(400).select(
        measure("id").alias("dur"),
        F.when(F.col("id") < 350, "tcp").otherwise("udp").alias("proto"),
        F.when(F.col("id") % 2 == 0, "dns").alias("service"),
        F.lit("FIN").alias("state"),
    )
    spec = fit_features(flows)
    assert reads.value == 400
    slots = ["proto=__rare__", "proto=tcp", "service=__rare__", "service=dns", "state=FIN"]
    assert [n for n in spec.names if "<unseen>" not in n] == ["dur", *slots]
    first = transform(flows, spec, []).first()["features"].toArray().tolist()
    assert first[1:] == [0, 1, 0, 0, 1, 0, 1, 0]
    assert abs(spec.median["dur"] - 199.5) <= 1
