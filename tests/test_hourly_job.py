"""The hourly job started again: after a stop, and over input that has grown."""

import pytest
from pyspark.sql import functions as F

from geotide.plans import hourly


def test_rerun_reads_new_input_and_restart_reuses_its_tables(spark, sf_tiny, tmp_path, monkeypatch):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    for name in ("precincts", "lexicon", "complaints"):
        spark.read.parquet(f"{sf_tiny}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    posts = spark.read.parquet(f"{sf_tiny}/posts.parquet")
    early = F.pmod(F.hash("post_id"), F.lit(2)) == 0
    posts.filter(early).write.parquet(f"{data}/posts.parquet")

    def stop(*_):
        raise InterruptedError
    with monkeypatch.context() as patched:
        patched.setattr(hourly, "held_out_predictions", stop)
        with pytest.raises(InterruptedError):
            hourly.hourly_incident_job(spark, data, out)
    with monkeypatch.context() as patched:
        patched.setattr(hourly, "model_rows", stop)
        first = hourly.hourly_incident_job(spark, data, out).count()

    posts.filter(~early | early.isNull()).write.mode("append").parquet(f"{data}/posts.parquet")
    again = hourly.hourly_incident_job(spark, data, out)
    wanted = hourly.hourly_feature_frame(spark, data, str(tmp_path / "frame")).filter("split = 'test'")
    keys = {tuple(r) for r in again.select("precinct", "hour").collect()}
    assert keys == {tuple(r) for r in wanted.select("precinct", "hour").collect()}
    assert len(keys) > first
