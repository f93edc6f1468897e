"""Deriving check rules from profiles.

Rules are rows of a rules table (see ``schemas.RULE_SCHEMA``), one per check,
numbered per column from 1 in the order they are derived. Parameters a check
does not use are NULL. Columns with no rule give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colscope.functions.rates import pct
from colscope.operators.cardinality import with_cardinality
from colscope.operators.common import literal_frame
from colscope.operators.percentiles import exact_percentiles
from colscope.operators.top_values import top_values
from colscope.schemas import PCT, RULE_COLUMNS, RULE_SCHEMA

NULL_DRIFT_MULTIPLIER = 3
MIN_EMPTY_STRING_LIMIT = 30


def _rule(check: str, cond: Column, **params: Column) -> Column:
    fields = {f.name: F.lit(None).cast(f.dataType) for f in RULE_SCHEMA.fields[4:]}
    fields.update({k: v.cast(RULE_SCHEMA[k].dataType) for k, v in params.items()})
    return F.when(cond, F.struct(F.lit(check).alias("check_name"),
                                 *[v.alias(k) for k, v in fields.items()]))


def _explode_rules(frame: DataFrame, rules: list[Column]) -> DataFrame:
    """One row per emitted rule, numbered per column in emission order."""
    listed = frame.select("table_name", "column_name",
                          F.array_compact(F.array(*rules)).alias("rules"))
    return listed.select("table_name", "column_name",
                         F.posexplode("rules").alias("pos", "rule")) \
        .select("table_name", "column_name", "rule.check_name",
                (F.col("pos") + 1).cast("int").alias("position"),
                *[F.col("rule." + c).alias(c) for c in RULE_COLUMNS[4:]])


def empty_string_limit(rate: Column) -> Column:
    """``max(30, round(2 × rate))``, the round half to even."""
    return F.greatest(F.lit(MIN_EMPTY_STRING_LIMIT).cast("decimal(10,0)"),
                      F.bround(rate * 2, 0))


def suggest_from_history(c: DataFrame, b: DataFrame) -> DataFrame:
    """Key, not-null, null-drift and empty-string rules from profile rows.

    A key (rows, no NULLs, every row distinct) gets ``unique`` and
    ``not_null`` and nothing else; otherwise a column with rows and no NULLs
    gets ``not_null``; a column whose null rate is above zero in both runs
    gets ``no_null_drift`` against the baseline's rate; a column with empty
    strings gets ``no_empty_strings``.
    """
    base = b.select("table_name", "column_name", F.col("null_pct").alias("b_null_pct"))
    frame = c.join(base, ["table_name", "column_name"], "left")
    rows, nulls = F.col("row_count"), F.col("null_count")
    key = (rows > 0) & (nulls == 0) & (F.col("distinct_count") == rows)
    rate = pct(F.col("empty_string_count"), rows - nulls)
    rules = [
        _rule("unique", key),
        _rule("not_null", key),
        _rule("not_null", ~key & (nulls == 0) & (rows > 0)),
        _rule("no_null_drift", ~key & (F.col("b_null_pct") > 0) & (F.col("null_pct") > 0),
              baseline_pct=F.col("b_null_pct"),
              threshold_multiplier=F.lit(NULL_DRIFT_MULTIPLIER)),
        _rule("no_empty_strings", ~key & (rate > 0), max_pct=empty_string_limit(rate)),
    ]
    return _explode_rules(frame, rules).select(
        "table_name", "column_name", "check_name", "position", "baseline_pct",
        "threshold_multiplier", "max_pct")


def outlier_bounds(percentiles: DataFrame) -> DataFrame:
    """``lower_bound``/``upper_bound`` at 1.5 IQR outside the quartiles, 2 places
    rounded half to even; only where the IQR is above zero."""
    iqr = F.col("p75") - F.col("p25")
    return percentiles.where(iqr > 0).select(
        "table_name", "column_name",
        F.bround(F.col("p25") - 1.5 * iqr, 2).alias("lower_bound"),
        F.bround(F.col("p75") + 1.5 * iqr, 2).alias("upper_bound"))


def suggest_outlier_rules(df: DataFrame, table_name: str, profile: DataFrame,
                          percentiles: DataFrame | None = None) -> DataFrame:
    """Outlier ranges for the non-key numeric columns of one table, from its
    ``percentiles`` if they are known already."""
    keys = {r.column_name for r in with_cardinality(profile)
            .where(F.col("is_key") & (F.col("table_name") == table_name))
            .select("column_name").collect()}
    numeric = [f.name for f in df.schema.fields
               if f.dataType.typeName() in _NUMERIC and f.name not in keys]
    if not numeric:
        return literal_frame(
            df.sparkSession, [], "table_name string, column_name string, lower_bound double, upper_bound double")
    if percentiles is None:
        return outlier_bounds(exact_percentiles(df, table_name, numeric))
    return outlier_bounds(percentiles.where(
        (F.col("table_name") == table_name) & F.col("column_name").isin(numeric)))


_NUMERIC = {"byte", "short", "integer", "long", "float", "double", "decimal"}


def suggest_accepted_values(df: DataFrame, table_name: str, profile: DataFrame,
                            max_values: int = 20, max_distinct_pct: float = 5) -> DataFrame:
    """Accepted-values lists for low-cardinality, non-unique columns.

    A column qualifies with 1 to ``max_values`` distinct non-null values, a
    distinct share below ``max_distinct_pct`` and some value repeated. The list
    holds every distinct value as text, most frequent first, then by text.
    """
    card = with_cardinality(profile).where(
        (F.col("table_name") == table_name)
        & F.col("distinct_count").between(1, max_values)
        & (F.col("distinct_pct") < F.lit(max_distinct_pct)) & ~F.col("is_unique"))
    eligible = [r.column_name for r in card.select("column_name").collect()]
    scalar = {f.name for f in df.schema.fields
              if f.dataType.typeName() not in ("array", "map", "struct", "binary", "variant")}
    cols = [c for c in eligible if c in scalar]
    if not cols:
        return literal_frame(
            df.sparkSession, [], "table_name string, column_name string, accepted_values array<string>")
    tops = top_values(df, table_name, k=max_values, columns=cols)
    return tops.groupBy("table_name", "column_name").agg(
        F.array_sort(F.collect_list(F.struct("value_rank", "value"))).alias("ranked")) \
        .select("table_name", "column_name",
                F.transform("ranked", lambda s: s["value"]).alias("accepted_values"))


def suggest_checks(rich: DataFrame, baseline: DataFrame | None = None,
                   accepted: DataFrame | None = None) -> DataFrame:
    """The full rule suite from a rich profile.

    ``rich`` is a profile with ``is_primary_key``, ``is_foreign_key``,
    ``fk_target_table``, ``fk_target_column``, ``p25`` and ``p75`` columns;
    ``accepted`` holds accepted-values lists. Order per column: key rules
    (and nothing else), not null, null drift, empty strings, outliers,
    foreign key, accepted values.
    """
    card = with_cardinality(rich)
    if baseline is not None:
        card = card.join(baseline.select("table_name", "column_name",
                                         F.col("null_pct").alias("b_null_pct")),
                         ["table_name", "column_name"], "left")
    else:
        card = card.withColumn("b_null_pct", F.lit(None).cast(PCT))
    if accepted is not None:
        card = card.join(accepted, ["table_name", "column_name"], "left")
    else:
        card = card.withColumn("accepted_values", F.lit(None).cast("array<string>"))
    rows, nulls = F.col("row_count"), F.col("null_count")
    key = F.coalesce(F.col("is_primary_key"), F.lit(False)) | (F.col("is_unique") & (nulls == 0))
    iqr = F.col("p75") - F.col("p25")
    rate = F.col("empty_string_pct")
    rules = [
        _rule("unique", key),
        _rule("not_null", key),
        _rule("not_null", ~key & (nulls == 0) & (rows > 0)),
        _rule("no_null_drift", ~key & (F.col("b_null_pct") > 0) & (F.col("null_pct") > 0),
              baseline_pct=F.col("b_null_pct"),
              threshold_multiplier=F.lit(NULL_DRIFT_MULTIPLIER)),
        _rule("no_empty_strings", ~key & (rate > 0), max_pct=empty_string_limit(rate)),
        _rule("no_outliers", ~key & iqr.isNotNull() & (iqr > 0),
              lower_bound=F.bround(F.col("p25") - 1.5 * iqr, 2),
              upper_bound=F.bround(F.col("p75") + 1.5 * iqr, 2)),
        _rule("no_orphans", ~key & F.coalesce(F.col("is_foreign_key"), F.lit(False))
              & F.col("fk_target_table").isNotNull(),
              target_table=F.col("fk_target_table"), target_column=F.col("fk_target_column")),
        _rule("accepted_values", ~key & ~F.col("is_unique") & F.col("distinct_count").between(1, 20)
              & (F.col("distinct_pct") < 5) & (F.size("accepted_values") > 0),
              accepted_values=F.col("accepted_values")),
    ]
    return _explode_rules(card, rules)
