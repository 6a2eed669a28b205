"""Refreshing the public trips step by step equals computing them at once."""

from pyspark.sql import functions as F

from fleetlens.operators import trips as tr
from fleetlens.plans import refresh_jobs, stages
from fleetlens.plans.ingest_jobs import ingest_vehicle_polls
from fleetlens.sources.tables import read_table
from tests.compare import assert_rows_close, spark_rows

OPEN = ["trip_id"]


def landed(spark, small_dir, tmp_out, name, share):
    """A copy of the tables in which only part of the payloads and stored routes have arrived."""
    for table in ("observations", "providers", "payloads", "route_responses"):
        rows = read_table(spark, small_dir, table)
        if table == "payloads":
            rows = rows.where(F.col("payload_id") % 10 < share)
        if table == "route_responses":
            rows = rows.where(F.col("request_id") % 10 < share)
        rows.write.parquet(f"{tmp_out}/{name}/{table}.parquet")
    return f"{tmp_out}/{name}"


def at_once(spark, tables):
    """The same result from all tables together."""
    history = read_table(spark, tables, "observations").unionByName(ingest_vehicle_polls(spark, tables))
    history.write.parquet(f"{tables}/all/observations.parquet")
    read_table(spark, tables, "route_responses").write.parquet(f"{tables}/all/route_responses.parquet")
    return tr.pseudonymize_clean(stages.clean(spark, f"{tables}/all"), "x")


def test_steps_equal_one_run(spark, small_dir, tmp_out):
    target = f"{tmp_out}/publication"
    first = refresh_jobs.refresh_job(spark, landed(spark, small_dir, tmp_out, "early", 4), target)
    columns = [c for c in first.columns if c not in OPEN]
    early = spark_rows(first, columns)
    tables = landed(spark, small_dir, tmp_out, "late", 10)
    second = refresh_jobs.refresh_job(spark, tables, target)
    rows = spark_rows(second, columns)
    assert_rows_close(rows, spark_rows(at_once(spark, tables), columns))
    assert rows != early and second.select("trip_id").distinct().count() == len(rows)
    runs = refresh_jobs.finished_runs(spark, target)
    rejected = spark.read.parquet(f"{target}/quarantine").count()
    # The same landing again changes nothing.
    assert spark_rows(refresh_jobs.refresh_job(spark, tables, target), second.columns) == spark_rows(second, second.columns)
    assert refresh_jobs.finished_runs(spark, target) == runs and len(runs) == 2
    assert spark.read.parquet(f"{target}/quarantine").count() == rejected > 0
    assert_rows_close(spark_rows(refresh_jobs.refresh_public_dataset(spark, small_dir), columns), rows)
