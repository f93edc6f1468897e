"""How the distribution of numeric columns moves from month to month.

Each month of a column is summarised by a KLL sketch, which knows the share of
values below any number within half a percent and takes some 40 KB however many
values it has seen. Summaries are stored and compared without the rows; several
summaries of one month, such as those of daily loads, merge into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colscope.functions.columns import is_numeric, qcol

#: Accuracy of the sketches, and steps in which two distributions are compared.
SKETCH_K, STEPS = 2000, 400
MONTH = ["table_name", "column_name", "month"]


def summarize_distributions(df: DataFrame, table_name: str, month: Column) -> DataFrame:
    """``table_name, column_name, month, n_values, sketch`` for every numeric column.

    ``month`` gives each row's month; rows without one are left out. Nulls and NaN
    are no values, infinities are. Months in which a column has no values have no row.
    """
    names = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    entries = [F.struct(F.lit(name).alias("column_name"), qcol(name).cast("double").alias("value")) for name in names]
    empty = F.array().cast("array<struct<column_name:string,value:double>>")
    values = df.select(month.alias("month"), F.inline(F.array(*entries) if entries else empty)).where(
        "month is not null and value is not null and not isnan(value)")
    return values.groupBy("column_name", "month").agg(
        F.count("value").alias("n_values"), F.kll_sketch_agg_double("value", SKETCH_K).alias("sketch")
    ).select(F.lit(table_name).alias("table_name"), "column_name", "month", "n_values", "sketch")


def distribution_drift(summaries: DataFrame) -> DataFrame:
    """The distance between each month of a column and its nearest earlier one.

    The distance is the greatest difference, over all numbers, between the shares
    of values at or below it, read off at evenly spaced quantiles. Its error is at most
    0.02: half a percent for each sketch and for the steps. A column's first month gives no row.
    """
    months = summaries.groupBy(*MONTH).agg(F.sum("n_values").alias("n_values"),
                                           F.kll_merge_agg_double("sketch", SKETCH_K).alias("sketch"))
    before = Window.partitionBy("table_name", "column_name").orderBy("month")
    pairs = months.select(*MONTH, "n_values", "sketch", *[
        F.lag(c).over(before).alias(f"previous_{c}") for c in ("month", "n_values", "sketch")]
    ).where("previous_month is not null")
    steps = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    share = lambda values, x: F.size(F.filter(values, lambda v: v <= x)) / F.lit(STEPS)
    apart = F.transform(F.array_union("now", "then"), lambda x: F.abs(share(F.col("now"), x) - share(F.col("then"), x)))
    return (pairs.withColumn("now", F.kll_sketch_get_quantile_double("sketch", steps))
            .withColumn("then", F.kll_sketch_get_quantile_double("previous_sketch", steps))
            .select(*MONTH, "previous_month", "n_values", "previous_n_values", F.array_max(apart).alias("distance")))
