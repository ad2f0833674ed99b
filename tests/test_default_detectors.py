"""Scores of the default detectors against pandas over all 31 model inputs."""

import os

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from flowlens.plans import scoring
from flowlens.schemas import MODEL_INPUTS, snake


def test_research_scores_cover_every_model_input(spark, odd):
    table = pq.read_table(os.path.join(odd, "flow_samples.parquet"))
    flows = table.to_pandas()
    columns = {snake(c): "duration" if c == "Time_To_Live" else snake(c) for c in MODEL_INPUTS if c != "IGMP"}      # no igmp: always 0
    benign = flows["label"] == "BenignTraffic"
    fitted = pd.DataFrame({c: flows[f].where(np.isfinite(flows[f])) for c, f in columns.items()})[(flows["split"] == "train") & benign]
    x = pd.DataFrame({c: table[f].fill_null(0).to_numpy() for c, f in columns.items()})                               # NaN stays
    z = (x - fitted.mean()) / fitted.std(ddof=0).replace(0, 1)
    error = ((z ** 2).sum(axis=1) / 31).where(np.isfinite(x).all(axis=1))
    cut = np.percentile(error[(flows["split"] == "validation") & benign].dropna(), 95)
    got = {r["flow_id"]: r for r in scoring.score_flows_batch(spark, odd).collect()}
    test = flows["split"] == "test"
    assert set(got) == set(flows["flow_id"][test])
    for k, e in zip(flows["flow_id"][test], error[test]):
        if np.isnan(e):
            assert got[k]["error"] is None and got[k]["flagged"] is None
        else:
            assert abs(got[k]["error"] - e) <= 1e-9 * max(1, e) and got[k]["flagged"] == (e > cut)
