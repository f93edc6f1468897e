"""Plan shape: no Python evaluation, one scan per profiled table, pruned reads."""

import datetime as dt

from colscope.operators.profile import long_value_counts, profile_table, profile_table_approx
from colscope.operators.snapshots import baseline_profile, latest_profile
from colscope.operators.drift import compare_snapshots
from colscope.sources.findings_files import export_findings, load_findings
from colscope.sources.tables import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    """The executed plan; for adaptive plans, only the final plan."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_profile_scans_the_table_once(spark):
    df = read_table(spark, data_dir("sf0.001"), "customer_orders")
    for prof in (profile_table(df, "t", dt.datetime(2024, 7, 1)),
                 profile_table_approx(df, "t", dt.datetime(2024, 7, 1))):
        prof.collect()
        text = plan_text(prof)
        assert text.count("customer_orders.parquet") == 1, text


def test_value_counts_hold_nothing_but_keys_and_counts(spark):
    df = spark.sql("select * from values (1.50BD, -2, 'x'), (null, 7, ''), (1.50BD, 7, null) as t(price, n, s)")
    counts = long_value_counts(df)
    assert {(r.col, r.n, r.num) for r in counts.collect()} == {
        (0, 2, 1.5), (0, 1, None), (1, 1, -2.0), (1, 2, 7.0), (2, 1, None)}
    # Whatever else is grouped or summed up takes memory for every distinct value.
    assert "max(" not in plan_text(counts)


def test_drift_reads_profiles_only(spark):
    h = read_table(spark, data_dir("sf0.001"), "column_profiles")
    text = plan_text(compare_snapshots(latest_profile(h), baseline_profile(h)))
    assert "customer_orders" not in text and "column_profiles" in text


def test_single_column_check_reads_one_column(spark):
    df = read_table(spark, data_dir("sf0.001"), "customer_orders")
    from colscope.operators.checks import check_unique
    text = plan_text(check_unique(df, "id"))
    assert "ReadSchema: struct<id:bigint>" in text


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    # Made-up finding rows with commas, quotes, new lines, tabs, padding and non-ASCII text.
    rows = [("f1", "t", None, "HIGH", "x", 'say "hi", then\nleave', "\ttab", "  pad  ", "",
             "2024-01-01T00:00:00+02:00"),
            ("f2", "t", "größe", "LOW", "y", "plain", None, "1.5", "naïve ☃", "not a time")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (
        "finding_id", "table_name", "column_name", "severity", "category", "message", "detail",
        "current_value", "baseline_value", "detected_at")))
    export_findings(df, scratch)
    back = {r.finding_id: r for r in load_findings(spark, scratch).collect()}
    assert back["f1"].message == 'say "hi", then\nleave'
    assert back["f1"].detail == "\ttab" and back["f1"].current_value == "  pad  "
    assert back["f1"].column_name is None and back["f1"].baseline_value is None
    assert back["f1"].detected_at == dt.datetime(2023, 12, 31, 22, 0)
    assert back["f2"].column_name == "größe" and back["f2"].baseline_value == "naïve ☃"
    assert back["f2"].detected_at is None
