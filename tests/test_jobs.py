"""Jobs that write: new versions, partitions, ordered files and publications."""

import glob
import json
import os

import pytest

from fleetlens.plans import ingest_jobs, public_jobs, publish_jobs, stages
from fleetlens.sources.tables import table_path


def assert_same_rows(found, wanted):
    assert found.columns == wanted.columns
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()


def test_ingest_job_replay_appends_nothing(spark, small_dir, tmp_out):
    history = os.path.join(tmp_out, "history")
    spark.read.parquet(table_path(small_dir, "observations")).write.parquet(history)
    args = (table_path(small_dir, "payloads"), table_path(small_dir, "providers"), history,
            os.path.join(tmp_out, "quarantine"))
    first = ingest_jobs.ingest_vehicle_polls_job(spark, *args).count()
    second = ingest_jobs.ingest_vehicle_polls_job(spark, *args).count()
    assert first > 0 and second == 0
    stored = spark.read.parquet(history)
    assert stored.select("obs_id").distinct().count() == stored.count()


def test_publication_files(spark, small_dir, tmp_out):
    out = publish_jobs.publish_clean_trips_job(spark, small_dir, os.path.join(tmp_out, "pub"))
    routed, clean, public = (publish_jobs.read_stage(spark, os.path.join(tmp_out, "pub"), stage) for stage in out)
    assert_same_rows(routed, stages.routed(spark, small_dir))
    assert_same_rows(clean, stages.clean(spark, small_dir))
    assert public.count() == publish_jobs.publish_clean_trips(spark, small_dir).count()
    assert "vehicle_id" not in public.columns and "provider_id" not in public.columns
    layer = os.path.join(tmp_out, "zones")
    public_jobs.zone_layer_job(spark, small_dir, layer)
    text = "".join(open(f).read() for f in sorted(glob.glob(os.path.join(layer, "part-*"))))
    doc = json.loads(text)
    assert len(doc["features"]) == public_jobs.zone_start_layer(spark, small_dir).count()
