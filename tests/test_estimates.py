"""Approximate jobs stay within their stated error of exact answers computed in SQL."""

import math
import os

import pytest

import oracle
from civicload.jobs import reports
from civicload.jobs.reference_sql import _CURRENT, _TYPED
from civicload.jobs.reports_sql import _NSTATE, _SENT


@pytest.fixture(scope="module")
def data(tables_root):
    d = os.path.join(tables_root, "sf0.01")
    return d, oracle.duck(d)


def test_distinct_companies_within_5_percent(spark, data):
    d, con = data
    exact = dict(con.execute(f"""WITH {_CURRENT} SELECT {_NSTATE}, count(DISTINCT t_company) FROM cur
        WHERE t_state IS NOT NULL AND t_company IS NOT NULL GROUP BY 1""").fetchall())
    got = {r["state"]: r["companies_est"] for r in reports.approx_distinct_companies_by_state(spark, d).collect()}
    assert set(got) == set(exact)
    for s, n in exact.items():
        assert abs(got[s] - n) <= 0.05 * n


def test_distinct_ids_by_month_within_5_percent(spark, data):
    d, con = data
    exact = {r[0]: (r[1], r[2]) for r in con.execute(f"""WITH {_TYPED} SELECT CAST(date_trunc('month', date_received) AS DATE),
        count(*), count(DISTINCT id) FROM typed WHERE date_received IS NOT NULL GROUP BY 1""").fetchall()}
    got = {r["month"]: (r["rows"], r["ids_est"]) for r in reports.approx_distinct_complaints_by_month(spark, d).collect()}
    assert set(got) == set(exact)
    for m, (rows, ids) in exact.items():
        assert got[m][0] == rows
        assert abs(got[m][1] - ids) <= 0.05 * ids


def test_lag_quantiles_are_data_values_near_target_rank(spark, data):
    d, con = data
    lags = {}
    for p, lag in con.execute(f"""WITH {_CURRENT} SELECT t_product, ({_SENT}) - t_date FROM cur
            WHERE t_product IS NOT NULL AND ({_SENT}) - t_date IS NOT NULL""").fetchall():
        lags.setdefault(p, []).append(lag)
    got = reports.approx_lag_quantiles_by_product(spark, d).collect()
    assert {r["product"] for r in got} == set(lags)
    for r in got:
        xs = sorted(lags[r["product"]])
        n = len(xs)
        assert r["complaints"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in xs
            target = math.ceil(q * n)
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            if n < 100:
                assert lo <= target <= hi
            else:
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_companies_cover_true_leaders(spark, data):
    d, con = data
    exact = con.execute(f"""WITH {_CURRENT} SELECT t_company, count(*) AS n FROM cur
        WHERE t_company IS NOT NULL GROUP BY 1 ORDER BY n DESC""").fetchall()
    total = sum(n for _, n in exact)
    got = {r["company"]: r["complaints_est"] for r in reports.approx_top_companies(spark, d).collect()}
    assert len(got) == min(20, len(exact))
    true = dict(exact)
    for c, est in got.items():
        assert abs(est - true[c]) <= 0.001 * total
    twentieth = exact[min(20, len(exact)) - 1][1]
    for c, n in exact:
        if n > twentieth + 0.002 * total:
            assert c in got


def test_sample_is_repeatable_and_sized(spark, data):
    d, con = data
    a = reports.sample_complaints_by_state(spark, d, fraction=0.1, seed=7)
    b = reports.sample_complaints_by_state(spark.newSession(), d, fraction=0.1, seed=7)
    ids_a = sorted(r["id"] for r in a.select("id").collect())
    assert ids_a == sorted(r["id"] for r in b.select("id").collect())
    assert len(ids_a) == len(set(ids_a))
    sizes = dict(con.execute(f"""WITH {_CURRENT} SELECT {_NSTATE}, count(*) FROM cur
        WHERE t_state IS NOT NULL GROUP BY 1""").fetchall())
    from pyspark.sql import functions as F
    from civicload.functions import norm_state
    got = {r[0]: r[1] for r in a.groupBy(norm_state("state")).count().collect()}
    for s, n in sizes.items():
        k = got.get(s, 0)
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


@pytest.mark.parametrize("data", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_a_recent_mean(spark, tables_root, data):
    d = os.path.join(tables_root, data)
    actual = {(r.product, r.month): r.complaints for r in reports.monthly_complaints_by_product(spark, d).collect()}
    got = reports.forecast_monthly_complaints(spark, d).collect()
    months = sorted({m for _, m in actual})
    first = months[-3]
    assert {r.month for r in got} == set(months[-3:]) and len(got) == 3 * len({p for p, m in actual if m < first})
    assert all(r.complaints_est >= 0 for r in got)
    mean = {p: sum(actual.get((p, m), 0) for m in months[-9:-3]) / 6 for p, _ in actual}
    own = sum(abs(r.complaints_est - actual.get((r.product, r.month), 0)) for r in got)
    plain = sum(abs(mean[r.product] - actual.get((r.product, r.month), 0)) for r in got)
    assert own <= 1.1 * plain + sum(actual.get((r.product, r.month), 0) for r in got) ** 0.5
