"""Approximate reports against exact answers computed by brute force."""

import datetime as dt
import os

import duckdb
import pytest

from changelake.plans import quality, reports

TABLES = {
    "customers": ("customer_changes", "customer_id"),
    "orders": ("order_changes", "order_id"),
    "items": ("item_changes", "item_id"),
    "payments": ("payment_changes", "payment_id"),
    "shippings": ("shipping_changes", "shipping_id"),
}


def _exact(root, sql_per_table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    out = {}
    for t, (tab, key) in TABLES.items():
        path = os.path.join(root, f"{tab}.parquet")
        for row in con.execute(sql_per_table.format(path=path, key=key)).fetchall():
            out[(t,) + tuple(row[:-1])] = row[-1]
    return out


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_changed_keys_within_five_percent(spark, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    exact = _exact(
        root,
        "SELECT CAST(make_timestamp(event_ts_ms * 1000) AS DATE), count(DISTINCT coalesce(after_{key}, before_{key})) "
        "FROM '{path}' WHERE event_ts_ms IS NOT NULL GROUP BY 1",
    )
    got = {(r["table"], r["day"]): r["keys"] for r in quality.approx_changed_keys_per_day(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_hot_keys_bounds(spark, root_name):
    root = os.path.join(os.environ["TEST_DATA_DIR"], root_name)
    con = duckdb.connect()
    got = {(r["table"], r["key"]): r["rows"] for r in quality.approx_hot_keys(spark, root).collect()}
    for t, (tab, key) in TABLES.items():
        path = os.path.join(root, f"{tab}.parquet")
        n = con.execute(f"SELECT count(*) FROM '{path}'").fetchall()[0][0]
        counts = dict(con.execute(f"SELECT coalesce(after_{key}, before_{key}), count(*) FROM '{path}' GROUP BY 1").fetchall())
        for k, c in counts.items():
            if c > 0.01 * n:
                assert (t, k) in got, (t, k)
                assert abs(got[(t, k)] - c) <= 0.001 * n
            if c < 0.005 * n:
                assert (t, k) not in got


def test_lag_quantiles_are_actual_lags_near_their_rank(spark, sf01):
    con = duckdb.connect()
    got = {r["table"]: r for r in quality.ingest_lag_quantiles(spark, sf01).collect()}
    for t, (tab, _) in TABLES.items():
        path = os.path.join(sf01, f"{tab}.parquet")
        lags = [r[0] for r in con.execute(f"SELECT epoch_us(kafka_ts) // 1000 - event_ts_ms FROM '{path}' WHERE event_ts_ms IS NOT NULL ORDER BY 1").fetchall()]
        n = len(lags)
        assert got[t]["rows"] == n
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            v = got[t][col]
            assert v in lags
            ranks = [i for i, x in enumerate(lags) if x == v]
            target = q * n
            assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks), (t, col)


def test_forecast_is_the_weekday_average_of_the_last_four_weeks(spark, sf01):
    got = {r["day"]: r for r in reports.daily_revenue_forecast(spark, sf01).collect()}
    con = duckdb.connect()
    path = os.path.join(sf01, "order_changes.parquet")
    daily = dict(
        con.execute(
            f"""WITH l AS (SELECT * FROM '{path}' QUALIFY row_number() OVER (PARTITION BY coalesce(after_order_id, before_order_id)
                ORDER BY event_ts_ms DESC NULLS LAST, source_lsn DESC, kafka_ts) = 1)
                SELECT after_order_date, sum(after_total_amount) FROM l WHERE op <> 'd' AND after_order_date IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    last = max(daily)
    assert sorted(got) == [last + dt.timedelta(days=d) for d in range(1, 8)]
    for day, row in got.items():
        same = [last - dt.timedelta(days=k) for k in range(28) if (last - dt.timedelta(days=k)).weekday() == day.weekday()]
        expect = sum(daily.get(d, 0) for d in same) / len(same)
        assert abs(float(row["forecast"]) - float(expect)) < 0.01
        assert row["basis_weeks"] == 4
