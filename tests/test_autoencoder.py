"""The trained detector: gradients, stored features, saved scores and the live run."""

import math
import os

import numpy as np
import pytest
from flowlens.plans import scoring
from flowlens.sources.messages import land_flows
from flowlens.sources.tables import flow_messages, flow_samples


def test_input_shift_by_hand(spark, sf001):
    got = {r.feature: r for r in scoring.input_shift_report(spark, sf001).collect()}
    live = land_flows(flow_messages(spark, sf001)).where("label = 'BENIGN'").toPandas()
    flows = flow_samples(spark, sf001).where("split = 'train' and label = 'BenignTraffic'").toPandas()
    assert len(got) == 31 and got["igmp"].train_mean is None and got["igmp"].shift is None
    for name, column in [("time_to_live", "duration"), ("rate", "rate"), ("iat", "iat")]:
        now = live[name].astype(float).replace([np.inf, -np.inf], np.nan)
        then = flows[column].replace([np.inf, -np.inf], np.nan).dropna()
        r = got[name]
        assert (r.live_n, r.live_missing) == (now.count(), now.isna().sum())
        assert (r.live_mean, r.train_mean) == pytest.approx((now.mean(), then.mean()))
        assert r.shift == pytest.approx((now.mean() - then.mean()) / then.std(ddof=0))
