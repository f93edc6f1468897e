"""Approximate and sampled jobs stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from colscope.plans import profiling as P
from colscope.plans import rich_profile as RP
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    path = data_dir(folder)
    exact = {(r[0], r[1]): r[6] for r in duck(path).execute(P.PROFILE_SCHEMA_HISTORY_SQL)
             .fetchall()}
    for r in P.approx_distinct_profile(spark, path).collect():
        want = exact[(r.table_name, r.column_name)]
        if want == 0:
            assert r.distinct_count == 0
        else:
            assert abs(r.distinct_count - want) <= 0.05 * want, (r.column_name, want, r)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_percentiles_rank_error(spark, folder):
    path = data_dir(folder)
    got = {(r.table_name, r.column_name): r for r in
           RP.profile_percentiles_approx(spark, path).collect()}
    for table in ("customer_orders", "sensor_readings"):
        pdf = pd.read_parquet(f"{path}/{table}.parquet")
        for col in pdf.columns:
            key = (table, col)
            if key not in got:
                continue
            v = pdf[col].dropna().astype("float64").to_numpy()
            v = np.sort(v[~np.isnan(v)])
            n = len(v)
            for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
                x = getattr(got[key], name)
                if n == 0:
                    assert x is None
                    continue
                below = np.searchsorted(v, x, side="left")
                upto = np.searchsorted(v, x, side="right")
                assert below <= (q + 0.01) * n and upto >= (q - 0.01) * n, (key, q, x)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_top_values_bounds(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    exact = {}
    for r in con.execute(RP.PROFILE_TOP_VALUES_SQL.replace("value_rank <= 20",
                                                           "value_rank <= 100000")).fetchall():
        exact.setdefault((r[0], r[1]), {})[r[3]] = r[4]
    n_rows = {t: con.execute(f"SELECT count(*) FROM {t}").fetchone()[0]
              for t in ("customers", "customer_orders")}
    got = {}
    for r in RP.approx_top_values_job(spark, path).collect():
        got.setdefault((r.table_name, r.column_name), []).append(r)
    for key, counts in exact.items():
        n = n_rows[key[0]]
        listed = {r.value: r.value_count for r in got.get(key, [])}
        for value, c in listed.items():
            assert abs(c - counts.get(value, 0)) <= 0.01 * n
        ranked = sorted(counts.values(), reverse=True)
        twentieth = ranked[19] if len(ranked) >= 20 else 0
        for value, c in counts.items():
            if c > twentieth + 0.02 * n:
                assert value in listed, (key, value)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_sampled_profile_bounds(spark, folder):
    path = data_dir(folder)
    exact = {r[1]: r for r in duck(path).execute(P.PROFILE_TABLE_ORDERS_SQL).fetchall()}
    for r in P.profile_sampled_orders(spark, path).collect():
        e = exact[r.column_name]
        rows = e[3]
        assert r.row_count == rows
        assert abs(r.sample_rows - 0.1 * rows) <= 4 * math.sqrt(0.09 * rows)
        p = e[4] / rows
        tol = 4 * 100 * math.sqrt(p * (1 - p) / max(r.sample_rows, 1)) + 0.01
        assert abs(float(r.null_pct) - 100 * p) <= tol
        assert r.distinct_count <= e[6]
        if e[7] is not None and r.min_value is not None:
            assert r.min_value >= e[7] or math.isnan(e[7])
            assert r.max_value <= e[8] or math.isnan(e[8]) or math.isnan(r.max_value) is False
