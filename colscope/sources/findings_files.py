"""Findings as CSV files: export and load with the fixed ten-column schema.

Fields are quoted when needed and quotes are escaped by doubling, so commas,
quotes and new lines survive; white space is never trimmed. A NULL is
written as an empty field, and an empty field reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.times import parse_iso_timestamp, utc_text
from colscope.schemas import FINDING_COLUMNS, RAW_FINDING_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def typed_findings(raw: DataFrame) -> DataFrame:
    """Findings with ``detected_at`` read as a timestamp; strings unchanged."""
    return raw.select(*[F.col(c) for c in FINDING_COLUMNS[:-1]],
                      parse_iso_timestamp(F.col("detected_at").cast("string"))
                      .alias("detected_at"))


def export_findings(findings: DataFrame, path: str) -> None:
    """Write findings as CSV files with a header row, replacing ``path``."""
    times = isinstance(findings.schema["detected_at"].dataType, T.TimestampType)
    out = findings.select(*[F.col(c).cast("string") for c in FINDING_COLUMNS[:-1]],
                          (utc_text(F.col("detected_at")) if times else F.col("detected_at")).alias("detected_at"))
    out.write.mode("overwrite").options(**_CSV_OPTIONS).option("nullValue", "") \
        .option("quoteAll", "false").csv(path)


def load_findings(spark: SparkSession, path: str) -> DataFrame:
    """Read findings CSV files back with the fixed schema."""
    raw = spark.read.schema(RAW_FINDING_SCHEMA).options(**_CSV_OPTIONS).option(
        "mode", "PERMISSIVE").csv(path)
    return typed_findings(raw)
