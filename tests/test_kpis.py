"""Headline KPIs of a few built rows, with answers worked out by hand."""

from __future__ import annotations

from flowsight.plans.kpis import kpi_table


def test_kpis_of_built_rows(spark):
    # Made-up flows: three attacks, two of them on port 80 in the same hour.
    flows = spark.sql(
        """
        select *, timestamp_seconds(at) as stime from values
            (1, 'Exploits', 'http', 80L, 'a', 3600), (1, 'Exploits', 'http', 80L, 'a', 7199),
            (1, 'Worms', 'dns', 53L, 'b', 7200), (0, 'Normal', 'dns', 53L, 'c', 7200)
            as t(label, attack_cat, service, dsport, srcip, at)
        """
    )
    risk = spark.sql(
        """
        select * from values
            ('tcp', 'http', 'FIN', 90.0D, 'Critical'), ('tcp', 'http', 'FIN', 80.0D, 'High'),
            ('udp', 'dns', 'CON', 5.0D, 'Low'), ('udp', 'dns', 'CON', 5.0D, 'Low')
            as t(proto, service, state, risk_score, risk_bucket)
        """
    )
    binary = spark.sql("select 'forest' as model, 0.9D as average_precision, 0.8D as recall, 0.1D as fpr")
    reports = spark.sql("select * from values ('forest', 'macro avg', 0.5D), ('forest', 'accuracy', 0.7D) as t(model, class_name, f1)")
    anomaly = spark.sql("select 'distance' as model, 0.6D as average_precision, 0.4D as recall")
    rows = kpi_table(flows, risk, binary, reports, anomaly, ["Geolocation of sources"], min_segment_flows=2).collect()
    got = {r["kpi"]: (r["value"], r["unit"]) for r in rows}
    assert len(got) == len(rows)
    assert got["Attack rate"] == ("75.0", "%")
    assert got["Top attack type"] == ("Exploits", "attack type")
    assert got["Most attacked service"] == ("http", "service")
    assert got["Most attacked port"] == ("80", "port")
    assert got["Peak attack hour"] == ("1970-01-01 01:00:00", "hour, UTC")
    assert got["Attacking hosts"] == ("2", "hosts")
    assert got["Best anomaly recall"] == ("0.4", "share")
    assert got["High-risk flows"] == ("1", "flows")
    assert got["Critical and high share"] == ("50.0", "%")
    assert got["High-risk segments"] == ("1", "segments")
    assert got["Geolocation of sources"] == ("N/A", None)
