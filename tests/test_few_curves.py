"""Clusters of load curves where there are few of them; the readings are made up."""

import pytest

from gridlog.plans import meter
from gridlog.session import work_path

READINGS = ("meter_id long, Voltage double, global struct<active_power:double, intensity:double, reactive_power:double>, "
            "submetering struct<submeter_1:double, submeter_2:double, submeter_3:double>, time long")


@pytest.mark.parametrize("days", [0, 1, 2, 3, 4, 6])
def test_few_meter_days(spark, days):
    rows = [(1, 230.0, (1.0 + (h == d), 1.0, 0.0), (0.0, 0.0, 0.0), d * 86400 + h * 3600) for d in range(days) for h in range(24)]
    folder = work_path(spark, "few-days")
    spark.createDataFrame(rows, READINGS).write.parquet(f"{folder}/meter_readings.parquet")
    found = meter.daily_profile_clusters(spark, folder).collect()
    assert len(found) == days
    assert len({r["cluster"] for r in found}) == min(days, 4) if days <= 4 else {r["cluster"] for r in found} <= set(range(4))
