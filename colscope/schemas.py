"""Fixed output schemas: profile, rich profile, rules and findings."""

from pyspark.sql import types as T

PCT = T.DecimalType(5, 2)

PROFILE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("null_pct", PCT),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("empty_string_count", T.LongType()),
    T.StructField("profiled_at", T.TimestampType()),
])
PROFILE_COLUMNS = [f.name for f in PROFILE_SCHEMA.fields]

FINDING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "finding_id", "table_name", "column_name", "severity", "category",
        "message", "detail", "current_value", "baseline_value")]
    + [T.StructField("detected_at", T.TimestampType())])
FINDING_COLUMNS = [f.name for f in FINDING_SCHEMA.fields]
# Findings as text, the shape of a CSV seed before typing.
RAW_FINDING_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FINDING_COLUMNS])

RULE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("baseline_pct", PCT),
    T.StructField("threshold_multiplier", PCT),
    T.StructField("max_pct", PCT),
    T.StructField("lower_bound", T.DoubleType()),
    T.StructField("upper_bound", T.DoubleType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("target_column", T.StringType()),
    T.StructField("accepted_values", T.ArrayType(T.StringType())),
    T.StructField("max_hours", T.IntegerType()),
    T.StructField("min_match", PCT),
])
RULE_COLUMNS = [f.name for f in RULE_SCHEMA.fields]
