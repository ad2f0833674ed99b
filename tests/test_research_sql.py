import pytest

from flowlens.plans import evaluation, research
from tests.oracle import assert_same

RESEARCH = ["exact_f2", "split_summary", "mark_attacks", "name_protocols", "sample_flows", "stratified_split",
            "encode_labels", "distinct_labels", "protocol_summary"]
EVALUATION = ["calibrate_threshold", "confusion_matrix", "detection_rates", "roc_auc"]


@pytest.mark.parametrize("name", RESEARCH)
def test_research_matches_sql(spark, sf001, name):
    assert_same(getattr(research, name)(spark, sf001), getattr(research, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", EVALUATION)
def test_evaluation_matches_sql(spark, sf001, odd, name):
    for tables in (sf001, odd):
        assert_same(getattr(evaluation, name)(spark, tables), getattr(evaluation, name.upper() + "_SQL"), tables)


@pytest.mark.parametrize("name", RESEARCH)
def test_research_odd_rows(spark, odd, name):
    assert_same(getattr(research, name)(spark, odd), getattr(research, name.upper() + "_SQL"), odd)
