"""Reports against plain recounts of the small tables."""

from collections import Counter

from pyspark.sql import functions as F

from fleetlens.plans import occupancy_jobs, public_jobs, report_jobs


def test_publication_risk_counts_groups(spark, small_dir):
    rows = {r.trip_id: r for r in spark.read.parquet(f"{small_dir}/public_trips.parquet").collect()}.values()
    want = Counter()
    for known, ends in (("start", ["start"]), ("end", ["end"]), ("both", ["start", "end"])):
        for size in Counter(tuple(r[f"{e}_{c}"] for e in ends for c in ("ts", "lat", "lon")) for r in rows).values():
            want[known, size] += size
    assert {(r.known, r.group_size): r.n_trips for r in report_jobs.publication_risk_report(spark, small_dir).collect()} == want


def test_maps_agree_with_the_layers(spark, small_dir):
    change = report_jobs.zone_demand_change(spark, small_dir).collect()
    assert len(change) == spark.read.parquet(f"{small_dir}/zones.parquet").count()
    assert sum(r.n_before + r.n_after for r in change) <= sum(r.n_trips for r in public_jobs.zone_start_layer(spark, small_dir).collect())
    layer = {r.stop_id: r.n_starts for r in public_jobs.stop_start_layer(spark, small_dir).collect()}
    assert {r.stop_id: r.n_starts for r in report_jobs.busy_stop_map(spark, small_dir, 1).collect()} == {k: n for k, n in layer.items() if n > 1}


def test_availability_and_use(spark, small_dir):
    days = report_jobs.zone_daily_availability(spark, small_dir)
    parked = public_jobs.zone_parked_availability(spark, small_dir).agg(F.sum("n_vehicles")).first()[0]
    assert round(days.agg(F.sum(F.col("mean_vehicles") * F.col("n_ticks"))).first()[0]) == parked
    use = report_jobs.provider_daily_utilization(spark, small_dir).collect()
    assert len(use) == occupancy_jobs.daily_available_fleet(spark, small_dir).where("provider_id is not null").count()
    assert all(r.share is None or r.share == r.n_used / r.n_available for r in use)


def test_nearby_places_have_routes(spark, small_dir):
    found = report_jobs.nearby_poi_routes(spark, small_dir)
    row = found.agg(F.count("*"), F.max("distance_m"), F.count("foot_time_s"), F.count_distinct("stop_id", "poi_id")).first()
    assert row[0] == row[3] > 0 and row[1] < 2000 and row[2] > 0
