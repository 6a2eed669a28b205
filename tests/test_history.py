"""Golden cases and laws of the history operators on rows built here."""

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlens.config import Settings
from fleetlens.operators import history as hist
from fleetlens.operators import segments as seg
from fleetlens.operators.sequence import with_neighbors
from fleetlens.sources.tables import OBSERVATIONS

T0 = datetime(2026, 5, 4, 23, 52)


def obs(spark, rows):
    return spark.createDataFrame(rows, OBSERVATIONS)


def sample(spark):
    step = timedelta(minutes=4)
    rows = []
    i = 0
    # Vehicle "7" of provider 0: parked, moves, parked across midnight, moves again.
    for k, pos in enumerate([(52.5, 13.4)] * 5 + [(52.51, 13.41)] * 4 + [(52.52, 13.42)]):
        i += 1
        rows.append((i, "7", 0, T0 + k * step, pos[0], pos[1]))
    # Same id under provider 1: a different vehicle.
    for k in range(3):
        i += 1
        rows.append((100 + i, "7", 1, T0 + k * step, 52.4, 13.3))
    # Placeholder id with several rows per poll and equal times (ties broken by obs_id).
    for k in range(4):
        for j in range(3):
            i += 1
            rows.append((1000 + i, "0", 0, T0 + k * step, 52.45 + 0.001 * j, 13.35))
    # A swapped row.
    rows.append((5000, "9", 2, T0, 13.36, 52.47))
    rows.append((5001, "9", 2, T0 + step, 52.47, 13.36))
    return obs(spark, rows)


def test_neighbors_match_plain_window(spark):
    df = sample(spark)
    w = Window.partitionBy("provider_id", "vehicle_id").orderBy("ts", "obs_id")
    want = {r["obs_id"]: (r["p"], r["n"]) for r in df.select(
        "obs_id", F.lag("obs_id").over(w).alias("p"), F.lead("obs_id").over(w).alias("n")).collect()}
    for hours in (1, 6, 48):
        got = {r["obs_id"]: (r["p"], r["n"]) for r in with_neighbors(
            df, ["provider_id", "vehicle_id"], ["ts", "obs_id"], ["lat"], chunk_hours=hours).select(
            "obs_id", F.col("_prev.obs_id").alias("p"), F.col("_next.obs_id").alias("n")).collect()}
        assert got == want


def test_compaction_keeps_run_ends_and_is_idempotent(spark):
    df = sample(spark)
    once = hist.compact_observations(df)
    ids = {r[0] for r in once.select("obs_id").collect()}
    # Vehicle 7/0: rows 1..5 parked -> keep 1 and 5; 6..9 parked -> keep 6 and 9; 10 last.
    assert {1, 5, 6, 9, 10} <= ids and not ({2, 3, 4, 7, 8} & ids)
    twice = hist.compact_observations(once)
    assert sorted(r[0] for r in twice.select("obs_id").collect()) == sorted(ids)


def test_compaction_keeps_every_move(spark):
    df = sample(spark)
    before = seg.moved_exactly()
    full = seg.build_segments(df).filter(before).count()
    kept = seg.build_segments(hist.compact_observations(df)).filter(before).count()
    assert full == kept


def test_deduplicate_takes_lowest_id_and_is_idempotent(spark):
    df = sample(spark)
    d = hist.deduplicate_observations(df)
    assert d.filter((F.col("vehicle_id") == "0")).count() == 4
    assert {r[0] for r in d.filter(F.col("vehicle_id") == "0").select("obs_id").collect()} == {1014, 1017, 1020, 1023}
    assert d.count() == hist.deduplicate_observations(d).count()


def test_repair_twice_equals_once(spark):
    df = sample(spark)
    once = hist.repair_swapped_coordinates(df).drop("swapped")
    twice = hist.repair_swapped_coordinates(once).drop("swapped")
    assert sorted(once.collect()) == sorted(twice.collect())
    row = once.filter(F.col("obs_id") == 5000).first()
    assert (row.lat, row.lon) == (52.47, 13.36)


def test_segments_classify_on_the_grid(spark):
    rows = [(1, "1", 0, T0, 52.50001, 13.40001), (2, "1", 0, T0 + timedelta(minutes=4), 52.50002, 13.40002),
            (3, "1", 0, T0 + timedelta(minutes=8), 52.50002, 13.40102)]
    s = seg.infer_segments(obs(spark, rows)).orderBy("obs_id").collect()
    assert [r.mode for r in s] == ["accessible", "trip"]
    assert s[0].end_ts == T0 + timedelta(minutes=4)


def test_validation_reasons(spark):
    rows = [(1, "a", 0, T0, 52.5, 13.4), (1, "b", 0, T0, 52.5, 13.4), (2, "c", 9, T0, 52.5, 13.4),
            (3, None, 0, T0, 52.5, 13.4), (None, "d", 0, T0, 52.5, 13.4)]
    providers = spark.createDataFrame([(0, "zero")], "provider_id int, name string")
    valid, rejected = hist.validate_observations(obs(spark, rows), providers)
    got = sorted((r.obs_id or -1, r.reason) for r in rejected.collect())
    assert got == [(-1, "null_column"), (1, "duplicate_id"), (1, "duplicate_id"), (2, "unknown_provider"),
                   (3, "null_column")]
    assert valid.count() == 0


def test_daily_export_cuts_the_day_before_pairing(spark):
    day = datetime(2026, 6, 6)
    rows = [(1, "1", 0, day, 52.5, 13.4), (2, "1", 0, day + timedelta(hours=1), 13.4, 52.5),
            (3, "1", 0, day + timedelta(hours=2), 52.6, 13.5), (4, "1", 0, day + timedelta(days=1), 52.6, 13.5)]
    out = seg.daily_export(obs(spark, rows), day + timedelta(days=1), Settings()).orderBy("obs_id").collect()
    assert [(r.obs_id, r.mode, r.duration_s) for r in out] == [(2, "trip", 3600.0)]


def physical_plan(df):
    """The plan as it is before any stage has run."""
    spark, name = df.sparkSession, "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "false")
        return df.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(name, before)


def test_neighbors_of_rows_with_nulls_and_repeated_ids(spark):
    later = T0 + timedelta(days=9)
    rows = [(1, "7", 0, T0, None, 13.4), (2, "7", 0, later, 52.5, None), (3, "7", 0, None, 52.5, 13.4), (4, None, 0, T0, 52.5, 13.4),
            (5, None, 0, later, 52.5, 13.4), (6, "8", None, T0, 52.5, 13.4), (7, "9", 1, T0, 52.5, 13.4), (7, "9", 1, T0, 52.5, 13.4)]
    found = with_neighbors(obs(spark, rows), hist.KEY, hist.ORDER, ["lat"]).select("obs_id", "_prev", "_next").collect()
    ids = lambda side: sorted((r.obs_id, r[side] and r[side].obs_id or 0) for r in found)
    assert ids("_prev") == [(1, 3), (2, 1), (3, 0), (4, 0), (5, 4), (6, 0), (7, 0), (7, 7)]
    assert ids("_next") == [(1, 2), (2, 0), (3, 1), (4, 5), (5, 0), (6, 0), (7, 0), (7, 7)]
    # A neighbour whose position is missing is still a neighbour.
    assert {r.obs_id: r._prev for r in found}[2].lat is None


def test_rows_are_shuffled_without_copies_of_their_columns(spark):
    lines = physical_plan(hist.compaction_flags(sample(spark))).splitlines()
    under = [lines[i + 1] for i, line in enumerate(lines) if "- Exchange hashpartitioning" in line and "_chunk" in line]
    assert under and not any("struct(" in line for line in under)


def test_the_first_part_of_a_history_is_shuffled_once(spark, tmp_out):
    sample(spark).write.parquet(f"{tmp_out}/rows")
    held = spark.createDataFrame([], OBSERVATIONS).withColumn("bounds", F.lit(True))
    newest = str(T0 + timedelta(minutes=36))
    kept = hist.advance_compaction(held, spark.read.parquet(f"{tmp_out}/rows"), newest, 30)
    assert physical_plan(kept).count("Scan parquet") == 1
    assert {r.obs_id for r in kept.collect()} == {r.obs_id for r in hist.compact_observations(sample(spark)).collect()}
    assert hist.advance_compaction(held, held, None, 30).count() == 0
