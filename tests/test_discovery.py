"""Keys, links, formats and drifts found from values, against brute force."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from colscope.operators import key_search
from colscope.operators.distributions import distribution_drift, summarize_distributions
from colscope.operators.formats import format_violations, learn_formats
from colscope.operators.key_search import composite_keys, foreign_keys_by_value
from colscope.plans import discovery
from colscope.sources.tables import discover_tables
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def smallest_keys(rows, columns, usable):
    """All smallest identifying sets, by trying every set of up to three columns."""
    rows = list(set(rows))
    keys = []
    for size in (1, 2, 3):
        for s in itertools.combinations(usable, size):
            if not any(set(k) <= set(s) for k in keys) and rows and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                keys.append(s)
    return sorted([columns[i] for i in k] for k in keys)


def test_composite_keys_equal_brute_force(spark, scratch):
    rng = random.Random(2)
    for number in range(4):
        rows = [(i // 12, i % 12 // 3, rng.choice("ab"), f"é{i % 3}", float(i), rng.random() < 0.5, None if i == 7 else i)
                for i in range(120)]
        rows = rng.sample(rows, [120, 60, 1, 0][number]) * 2
        df = spark.createDataFrame(rows, "day int, hour long, kind string, part string, value double, flag boolean, gap int")
        found = composite_keys(df, "t", f"{scratch}/{number}")
        usable = [0, 1, 2, 3, 5] + [6] * all(r[6] is not None for r in rows)
        assert sorted(r.key_columns for r in found.collect()) == smallest_keys(rows, df.columns, usable)


def test_only_likely_keys_are_tried_on_all_rows(spark, scratch, monkeypatch):
    # One pair of 400,000 rows agrees in (a, b), and (a, c) is a key. Times without a zone count too.
    df = spark.range(400_000).selectExpr(
        "id div 4 as a", "if(id = 399999, 2, id % 4) as b", "concat('c', id % 4) as c", "id % 1000 as d", "id % 7 as e",
        "timestamp_ntz'2024-03-31 01:00:00' + make_interval(0, 0, 0, 0, 0, cast(id % 90 as int)) as f")
    tried, identifying = [], key_search._identifying

    def listed(rows, sets, distinct, part=1):
        tried.extend(sets if part == 1 else [])
        return identifying(rows, sets, distinct, part)

    monkeypatch.setattr(key_search, "_identifying", listed)
    found = sorted(r.key_columns for r in composite_keys(df.unionAll(df.limit(9)), "t", scratch).collect())
    sets = [s for n in (1, 2, 3) for s in itertools.combinations(df.columns, n)]
    unique = [s for s in sets if df.groupBy(*s).count().where("count > 1").isEmpty()]
    assert found == sorted(list(s) for s in unique if not any(set(k) < set(s) for k in unique)) and ["a", "c"] in found
    assert len(tried) < len(sets) / 3


def test_swapped_and_shifted_values_are_no_copies(spark, scratch):
    rows = [("a", "bc", None, 1), ("ab", "c", None, 1), ("a", "bc", 1, None), ("", "abc", None, 1)]
    df = spark.createDataFrame(rows, "x string, y string, u int, v int")
    assert composite_keys(df, "t", scratch).count() == 0
    keys = composite_keys(df.where("v is not null").select("x", "y"), "t", scratch + "-text").collect()
    assert [r.key_columns for r in keys] == [["x"], ["y"]]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_foreign_keys_equal_brute_force(spark, sf):
    tables = discover_tables(spark, folder=data_dir(sf), include=discovery.LINKED_TABLES)
    columns = {}
    for table, df in tables.items():
        for name, kind in df.dtypes:
            if kind in ("tinyint", "smallint", "int", "bigint", "string"):
                values = [r[0] for r in df.select(F.col(f"`{name}`")).collect() if r[0] is not None]
                if values:
                    columns[table, name] = (kind == "string", values, set(values))
    want = []
    for (c, (text, values, own)), (k, (other, held, keys)) in itertools.product(columns.items(), columns.items()):
        if c[0] != k[0] and text == other and len(keys) * 100 >= len(held) * 95:
            inside = sum(v in keys for v in values)
            if inside * 100 >= len(values) * 95:
                want.append((*c, *k, round(100 * inside / len(values), 6), round(100 * len(own & keys) / len(keys), 6)))
    got = [(*r[:4], round(r[4], 6), round(r[5], 6)) for r in discovery.foreign_keys_by_value(spark, data_dir(sf)).collect()]
    assert sorted(got) == sorted(want)


def test_links_of_a_table_with_tens_of_millions_of_rows(spark, scratch):
    # 95 times the rows exceed the range of an integer.
    tables = {"many": spark.range(23_000_000).selectExpr("id % 4 as kind"), "kinds": spark.range(4).toDF("code")}
    link, = foreign_keys_by_value(tables, scratch).where("table_name = 'many'").collect()
    assert (link.target_table, link.target_column, link.included_pct, link.used_pct) == ("kinds", "code", 100, 100)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_format_violations_equal_sql(spark, sf):
    assert_same(discovery.format_violations(spark, data_dir(sf)), duck(data_dir(sf)), discovery.FORMAT_VIOLATIONS_SQL)


def test_codes_of_any_length_and_case_follow_their_format(spark):
    codes = [f"AB-{i}" for i in range(80)] + ["x-1", "Éá-٣٤", "AB1234", "AB-", "", None]
    long = ["-" * 300 + str(i) for i in range(80)] + ["-" * 299 + "1"] + [None] * 5
    df = spark.createDataFrame(list(zip(codes, long, map(str, range(86)))), "code string, rule string, free string")
    formats = learn_formats(df.withColumn("free", F.expr("repeat('.', free)")), "t")
    assert {(r.column_name, r.n_records) for r in formats.collect()} == {("code", 82), ("rule", 80)}
    found = {(r.column_name, r.value, r["shape"]) for r in format_violations({"t": df}, formats).collect()}
    assert found == {("code", "AB1234", "A9"), ("code", "AB-", "A-"), ("rule", "-" * 299 + "1", "-" * 299 + "9")}
    assert format_violations({"t": df.limit(0)}, learn_formats(df.limit(0), "t")).count() == 0


def greatest_distance(now, then):
    at = np.concatenate([now, then])
    share = lambda values: np.searchsorted(np.sort(values), at, side="right") / len(values)
    return np.abs(share(now) - share(then)).max()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distribution_drift_is_within_its_error(spark, sf):
    values = {}
    for table, when in (("customer_orders", "created_at"), ("sensor_readings", "ts")):
        frame = discover_tables(spark, folder=data_dir(sf), include=[table])[table]
        for name, kind in frame.dtypes:
            if kind in ("tinyint", "smallint", "int", "bigint", "float", "double") or kind.startswith("decimal"):
                rows = frame.selectExpr(f"date_format({when}, 'yyyy-MM')", f"double({name})").where(f"{when} is not null").collect()
                for month, v in rows:
                    if v is not None and v == v:
                        values.setdefault((table, name), {}).setdefault(month, []).append(v)
    want = {(*column, now): (then, len(months[now]), len(months[then]), greatest_distance(months[now], months[then]))
            for column, months in values.items() for then, now in itertools.pairwise(sorted(months))}
    got = discovery.distribution_drift(spark, data_dir(sf)).collect()
    assert len(got) == len(want)
    for r in got:
        then, n, previous, distance = want[r.table_name, r.column_name, str(r.month)[:7]]
        assert (str(r.previous_month)[:7], r.n_values, r.previous_n_values) == (then, n, previous)
        assert r.distance == pytest.approx(distance, abs=0.02)


def test_summaries_of_parts_merge_into_one_month(spark):
    rows = spark.range(40_000).selectExpr("double(id) as v", "date'2024-01-01' as m")
    later = spark.range(40_000).selectExpr("double(id) + 10000 as v", "date'2024-02-01' as m")
    parts = [summarize_distributions(p, "t", F.col("m")) for p in (rows.where("v < 9000"), rows.where("v >= 9000"), later)]
    one, = distribution_drift(parts[0].unionAll(parts[1]).unionAll(parts[2])).collect()
    assert (one.n_values, one.previous_n_values) == (40_000, 40_000)
    assert one.distance == pytest.approx(0.25, abs=0.02)
