"""Text forms of values and the value patterns that checks detect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colscope.functions.times import utc_text

# Whole-value patterns, tried in this order when two match equally many
# values. \A and \z anchor at the very ends, so a trailing new line breaks a
# match; (?U) makes \s cover every Unicode white space.
PATTERNS = [
    ("email", r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"),
    ("uuid", r"\A[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"),
    ("url", r"(?U)\Ahttps?://\S+\z"),
]


def _plain_double_text(col: Column) -> Column:
    """Shortest round-trip text of a double in plain notation.

    Spark prints doubles from 1e7 up and below 1e-3 with an exponent
    (``1.0E7``); this rewrites exponents from -4 to 15 in plain form
    (``10000000.0``, ``0.0001``) and keeps larger or smaller magnitudes in
    exponent form as ``1e+16`` / ``1e-05``. NaN and infinities print as
    ``nan``, ``inf`` and ``-inf``.
    """
    s = col.cast("string")
    m = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign = F.regexp_extract(s, m, 1)
    lead = F.regexp_extract(s, m, 2)
    frac = F.regexp_extract(s, m, 3)
    exp = F.regexp_extract(s, m, 4).cast("int")
    frac = F.when(frac == "0", F.lit("")).otherwise(frac)
    digits = F.concat(lead, frac)
    n = F.length(digits)
    # Non-negative exponent: the point moves right by exp places.
    int_part = F.when(n > exp + 1, F.substr(digits, F.lit(1), exp + 1)) \
        .otherwise(F.rpad(digits, exp + 1, F.lit("0")))
    frac_part = F.when(n > exp + 1, F.substr(digits, exp + 2))
    pos_form = F.concat(sign, int_part, F.lit("."), F.coalesce(frac_part, F.lit("0")))
    # Negative exponent: leading zeros after the point.
    neg_form = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci_mant = F.when(frac == "", lead).otherwise(F.concat(lead, F.lit("."), frac))
    sci_form = F.concat(sign, sci_mant, F.lit("e"),
                        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                        F.lpad(F.abs(exp).cast("string"), 2, "0"))
    special = (F.when(F.isnan(col), F.lit("nan"))
               .when(col == F.lit(float("inf")), F.lit("inf"))
               .when(col == F.lit(float("-inf")), F.lit("-inf")))
    return (F.when(special.isNotNull(), special)
            .when(~s.rlike(m), s)
            .when((exp >= 0) & (exp < 16), pos_form)
            .when((exp < 0) & (exp >= -4), neg_form)
            .otherwise(sci_form))


def value_text(col: Column, dtype: T.DataType) -> Column:
    """A value as text: integers plain, doubles shortest, times in UTC.

    Timestamps print as ``YYYY-MM-DD HH:MM:SS`` with the fraction kept only
    when it is not zero (trailing zeros dropped); strings stay unchanged;
    nested values become JSON and binary values hexadecimal.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _plain_double_text(col.cast("double"))
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return col.cast("string")
    if isinstance(dtype, T.TimestampType):
        return utc_text(col)
    if isinstance(dtype, T.BinaryType):
        return F.hex(col)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(col)
    if isinstance(dtype, T.VariantType):
        return F.to_json(col)
    return col.cast("string")
