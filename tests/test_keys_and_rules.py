"""Key inference and rule-suite runs against brute-force pandas versions."""

import datetime as dt
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from colscope.plans import rich_profile as RP
from tests.conftest import data_dir

BUSINESS = ["customers", "customer_orders", "sensor_readings"]
WAREHOUSE = ["customer", "orders", "lineitem", "part", "supplier", "nation", "region"]


def _load(folder, names):
    return {n: pd.read_parquet(f"{folder}/{n}.parquet") for n in names}


def _strip(name):
    m = re.match(r"^[A-Za-z]{1,2}_(.+)$", name)
    return m.group(1) if m else None


def _name_match(t, c, u, k):
    if t == u:
        return False
    if c.endswith("_id") and k == "id" and c[:-3] and u in (c[:-3], c[:-3] + "s"):
        return True
    return _strip(c) is not None and _strip(c) == _strip(k)


def brute_keys(tables):
    out = {}
    for t, df in tables.items():
        for c in df.columns:
            s = df[c]
            pk = len(s) > 0 and s.notna().all() and not s.duplicated().any()
            best = None
            for u, udf in tables.items():
                for k in udf.columns:
                    if not _name_match(t, c, u, k):
                        continue
                    if (np.issubdtype(s.dtype, np.number) != np.issubdtype(udf[k].dtype, np.number)):
                        continue
                    target = udf[k].dropna()
                    nn = s.dropna()
                    if len(target) == 0 or len(nn) == 0:
                        continue
                    if target.nunique() < 0.95 * len(target):
                        continue
                    share = nn.isin(set(target)).sum() / len(nn)
                    if share >= 0.95 and (best is None or (-share, u) < (-best[0], best[1])):
                        best = (share, u, k)
            out[(t, c)] = (bool(pk), best is not None, best[1] if best else None,
                           best[2] if best else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,names", [(RP.infer_keys_job, BUSINESS),
                                       (RP.infer_keys_warehouse, WAREHOUSE)])
def test_infer_keys_matches_brute_force(spark, folder, job, names):
    path = data_dir(folder)
    got = {(r.table_name, r.column_name): (r.is_primary_key, r.is_foreign_key,
                                           r.fk_target_table, r.fk_target_column)
           for r in job(spark, path).collect()}
    assert got == brute_keys(_load(path, names))


def _hours(latest, now):
    return (now.replace(minute=0, second=0, microsecond=0)
            - latest.replace(minute=0, second=0, microsecond=0)) // dt.timedelta(hours=1)


def _half_up(num, den):
    return None if den == 0 else (20000 * num + den) // (2 * den)


def brute_suite(folder):
    tables = _load(folder, BUSINESS)
    suite = pd.read_parquet(f"{folder}/check_suite.parquet")
    now = dt.datetime(2024, 7, 5, tzinfo=dt.timezone.utc)
    email_re = re.compile(r"[^@\s]+@[^@\s]+\.[^@\s]+")
    uuid_re = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
    url_re = re.compile(r"https?://\S+")
    out = {}
    for r in suite.itertuples():
        key = (r.table_name, r.column_name, r.position)
        df = tables.get(r.table_name)
        if df is None or r.column_name not in df.columns:
            out[key] = ("missing_column", None)
            continue
        s = df[r.column_name]
        nn = s.dropna()
        name = r.check_name
        if name == "unique":
            v = int((nn.value_counts() >= 2).sum())
        elif name == "not_null":
            v = int(s.isna().sum())
        elif name == "no_null_drift":
            rate = _half_up(int(s.isna().sum()), len(s))
            v = int(rate is not None and rate > float(r.baseline_pct) * float(r.threshold_multiplier) * 100 + 1e-9)
        elif name == "no_empty_strings":
            rate = _half_up(int((nn == "").sum()), len(nn))
            v = int(rate is not None and rate > float(r.max_pct) * 100)
        elif name == "no_outliers":
            # pandas folds NaN into NULL; Arrow keeps them apart (NaN is outside).
            arr = pq.read_table(f"{folder}/{r.table_name}.parquet",
                                columns=[r.column_name]).column(0).combine_chunks()
            valid = arr.is_valid().to_numpy(zero_copy_only=False)
            x = arr.cast(pa.float64()).fill_null(0.0).to_numpy()
            v = int((valid & ((x < r.lower_bound) | (x > r.upper_bound) | np.isnan(x))).sum())
        elif name == "no_orphans":
            target = set(tables[r.target_table][r.target_column].dropna())
            v = int(len(set(nn) - target))
        elif name == "accepted_values":
            v = int(len(set(nn.astype(str)) - set(r.accepted_values)))
        elif name == "patterns":
            cand = nn[nn != ""]
            counts = [cand.map(lambda x, p=p: bool(p.fullmatch(x))).sum()
                      for p in (email_re, uuid_re, url_re)]
            best = int(np.argmax(counts))
            if len(cand) and counts[best] >= float(r.min_match) * len(cand):
                pat = (email_re, uuid_re, url_re)[best]
                v = int(cand[~cand.map(lambda x: bool(pat.fullmatch(x)))].nunique())
            else:
                v = 0
        elif name == "data_freshness":
            latest = pd.Timestamp(nn.max())
            latest = latest.tz_localize("UTC") if latest.tzinfo is None else latest
            v = int(_hours(latest.to_pydatetime(), now) > r.max_hours)
        out[key] = ("fail" if v > 0 else "pass", v)
    return out
