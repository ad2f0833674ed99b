import pytest

from flowlens.plans import dashboard
from tests.oracle import assert_same

QUERIES = [
    "true_positive_rate", "total_anomalies", "false_alarm_share", "anomaly_rate", "normal_count",
    "max_error", "dashboard_kpis", "anomalies_by_protocol", "top_attack_types", "predictions_over_time",
    "anomaly_heatmap", "top_errors", "system_health", "score_trend", "anomaly_timeline",
    "anomaly_rate_series", "traffic_volume", "recent_anomalies", "attack_frequency", "failing_devices",
]


@pytest.mark.parametrize("name", QUERIES)
def test_dashboard_matches_sql(spark, sf001, name):
    df = getattr(dashboard, name)(spark, sf001)
    assert_same(df, getattr(dashboard, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", QUERIES)
def test_dashboard_on_odd_rows(spark, odd, name):
    df = getattr(dashboard, name)(spark, odd)
    assert_same(df, getattr(dashboard, name.upper() + "_SQL"), odd)
