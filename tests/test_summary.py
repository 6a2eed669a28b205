"""Both quantile methods agree with each other and with a sorted list."""

import random

from fleetlens.functions.summary import ranked_quantiles, summarize, summarize_ranked


def interp(vals, q):
    vals = sorted(vals)
    pos = (len(vals) - 1) * q
    lo, hi = int(pos // 1), int(-(-pos // 1))
    return vals[lo] if lo == hi else (hi - pos) * vals[lo] + (pos - lo) * vals[hi]


def test_summaries_agree(spark):
    rnd = random.Random(1)
    # One hot value (a third of the rows), NULL groups and values, a one-row group and an all-NULL group.
    rows = [(rnd.choice([0, 1, None]), rnd.choice([rnd.random() * 100, 5.0, 5.0, None])) for _ in range(3000)]
    rows += [(3, 1.0), (4, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    a = {r.g: r for r in summarize(df, "v", ["g"]).collect()}
    b = {r.g: r for r in summarize_ranked(df, "v", ["g"]).collect()}
    assert set(a) == set(b)
    for g in a:
        vals = [v for k, v in rows if k == g and v is not None]
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            want = interp(vals, q) if vals else None
            for got in (getattr(a[g], name), getattr(b[g], name)):
                assert (got is None and want is None) or abs(got - want) < 1e-9
        assert a[g].n == b[g].n and a[g].std == b[g].std
    whole = summarize_ranked(df, "v").first()
    assert abs(whole.p50 - interp([v for _, v in rows if v is not None], 0.5)) < 1e-9


def test_ranked_quantiles_compute_their_input_once(spark):
    rows = spark.range(9).selectExpr("if(id < 4, null, id % 2) as g", "cast(id as double) as v")
    found = ranked_quantiles(rows, "v", ["g"], (0.5,), ("median",))
    assert "Range (" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.g: r.median for r in found.collect()} == {None: 1.5, 0: 6.0, 1: 6.0}
