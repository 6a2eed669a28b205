"""From newly landed feed responses to the refreshed public trip file, in one job.

A publication lives in a folder of its own. Every run adds the new sightings and writes the
stage files segments, routed, clean and public there. Only vehicles that changed since the
run before are computed again: those with new sightings, and those with a trip whose stored
route has changed. The rows of all others are taken over from the stage files. A run counts
once it is entered in the table ``runs``; what an interrupted run left behind is ignored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.config import Settings
from fleetlens.operators import history as hist
from fleetlens.operators import segments as seg
from fleetlens.operators import trips as tr
from fleetlens.plans import stages
from fleetlens.plans.ingest_jobs import add_rejected, new_rows
from fleetlens.session import scratch_path
from fleetlens.sources import files
from fleetlens.sources.tables import OBSERVATIONS, SEGMENT_FILE, STAGE_FILES, read_table

VEHICLE = ["provider_id", "vehicle_id"]
STAGES = {"segments": SEGMENT_FILE, **STAGE_FILES}
RUNS = "run int, folder string"


def read_run(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """A stage file of one run: ``segments``, ``routed``, ``clean`` or ``public``."""
    return files.read_stage_csv(spark, f"{folder}/{stage}", STAGES[stage])


def finished_runs(spark: SparkSession, target: str) -> list[str]:
    """The folders of all finished runs of a publication, oldest first."""
    runs = files.read_grown_table(spark, f"{target}/runs", spark.createDataFrame([], RUNS).schema)
    return [r["folder"] for r in runs.orderBy("run").collect()]


def rerouted_vehicles(routed: DataFrame, routes: DataFrame) -> DataFrame:
    """Vehicles with a trip whose road distance, time or line is not that of the stored routes (any more)."""
    trips = routed.where("mode = 'trip'").join(tr.latest_routes(routes), tr.ENDPOINTS, "left")
    had = F.col("distance_source") == "route"
    same = [F.when(had, F.col(c)).eqNullSafe(F.col(f"r_{c}")) for c in ("distance_m", "route_s", "geometry")]
    return trips.where(~reduce(lambda a, b: a & b, same)).select(*VEHICLE).distinct()


def refresh_job(spark: SparkSession, tables: str, target: str, settings: Settings = Settings()) -> DataFrame:
    """Bring the publication in the folder ``target`` up to date with ``tables`` and return its public trips.

    The first run computes all vehicles. A run without any change writes nothing.
    """
    before = finished_runs(spark, target)
    history = read_table(spark, tables, "observations")
    if before:
        history = history.unionByName(spark.read.schema(OBSERVATIONS).parquet(*(f"{f}/sightings" for f in before)))
    new, rejected = new_rows(spark, read_table(spark, tables, "payloads"), read_table(spark, tables, "providers"), history)
    add_rejected(rejected, f"{target}/quarantine")
    new, routes = stages.materialize(new), stages.routes(spark, tables)
    history = history.unionByName(new)

    if before:
        changed = new.select(*VEHICLE).union(rerouted_vehicles(read_run(spark, before[-1], "routed"), routes).select(*VEHICLE))
        changed = stages.materialize(changed.distinct())
        if changed.isEmpty():
            return read_run(spark, before[-1], "public")
        # Written, as several steps read it. It also keeps the union of joined parts out of their
        # plan: Spark 4.1 may take such a union for partitioned by vehicle when it isn't.
        path = scratch_path(spark, "changed-histories")
        history.join(changed, VEHICLE, "left_semi").select(history.columns).write.parquet(path)
        history = spark.read.schema(OBSERVATIONS).parquet(path)

    folder = f"{target}/run-{len(before) + 1:06d}-{uuid.uuid4().hex[:8]}"
    new.write.mode("errorifexists").parquet(f"{folder}/sightings")

    def write(stage: str, rows: DataFrame) -> DataFrame:
        """Write the changed vehicles' rows with those taken over, and read the changed ones back."""
        rows = rows.select(*STAGES[stage].names)
        if before:
            rows = rows.unionByName(read_run(spark, before[-1], stage).join(changed, VEHICLE, "left_anti").select(*STAGES[stage].names))
        files.write_stage_csv(rows, f"{folder}/{stage}", compression="gzip")
        rows = read_run(spark, folder, stage)
        return rows.join(changed, VEHICLE, "left_semi").select(rows.columns) if before else rows

    segments = write("segments", seg.segments_from_compacted(hist.compact_observations(history, settings), settings))
    routed = write("routed", tr.attach_routes(segments, routes))
    write("clean", stages.clean_of(routed, settings))
    public = tr.pseudonymize_clean(read_run(spark, folder, "clean"), stages.secret(spark), settings)
    files.write_stage_csv(tr.public_order(public), f"{folder}/public")
    spark.createDataFrame([(len(before) + 1, folder)], RUNS).coalesce(1).write.mode("append").parquet(f"{target}/runs")
    return read_run(spark, folder, "public")


def refresh_public_dataset(spark: SparkSession, root: str) -> DataFrame:
    """The public trips after all landed feed responses, as a new publication."""
    return refresh_job(spark, root, scratch_path(spark, "publication"))
