import os

from pyspark.sql import functions as F

from flowlens.operators.monitoring import top_attack_types
from flowlens.sources.messages import RECORD_KEY, land_flows
from flowlens.sources.tables import flow_messages
from flowlens.streaming import jobs


def test_landing_restart_adds_no_duplicates(spark, odd, tmp_path):
    raw = flow_messages(spark, odd)
    src, out = str(tmp_path / "src"), str(tmp_path / "landed")
    first = raw.filter(F.col("kafka_offset") % 2 == 0)
    first.write.mode("append").parquet(src)
    q = jobs.start_landing(spark, src, out, checkpoint=str(tmp_path / "ck"))
    q.awaitTermination()
    # the second file repeats every record of the first (replays) and adds the rest
    raw.write.mode("append").parquet(src)
    jobs.start_landing(spark, src, out, checkpoint=str(tmp_path / "ck")).awaitTermination()
    jobs.start_landing(spark, src, out, checkpoint=str(tmp_path / "ck")).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select(*RECORD_KEY).distinct().count()
    expected = land_flows(raw)
    assert got.count() == expected.count()
    cols = [c for c in expected.columns]
    assert got.select(*cols).exceptAll(expected.select(*cols)).filter("parse_ok").count() == 0
