"""Number formatting that reproduces Python's rounding of binary doubles.

Spark's ``round`` rounds half up on the decimal text and ``bround`` rounds
half even on it; Python rounds the exact binary value. ``format_number`` also
works on the exact binary value with half-even ties, so it is the base here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _plain(x: Column, dp: int) -> Column:
    return F.regexp_replace(F.format_number(x, dp), ",", "")


def py_round(x: Column, dp: int) -> Column:
    """``round(x, dp)`` as Python computes it on a double; null stays null."""
    text = _plain(x, dp)
    out = text.try_cast("double")
    # Python keeps the sign of a result that rounds to zero (round(-0.04, 1) == -0.0).
    return F.when(x.isNull() | F.isnan(x), x).otherwise(out)


def fmt_fixed(x: Column, dp: int) -> Column:
    """Python's ``f"{x:.{dp}f}"`` for a double (half even on the binary value)."""
    return _plain(x, dp)


def float_text(x: Column) -> Column:
    """Python's ``str(float)``: the shortest round-trip digits, written as Python writes them.

    Spark's double-to-string cast gives the same digits, but switches to
    scientific notation outside [1e-3, 1e7); Python does so outside
    [1e-4, 1e16) and writes the exponent as ``e-05`` / ``e+16``.
    """
    s = x.cast("string")
    sci = s.contains("E")
    mant = F.regexp_extract(s, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).cast("int")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    int_len = exp + 1
    whole = F.when(F.length(digits) <= int_len,
                   F.concat(sign, F.rpad(digits, int_len, "0"), F.lit(".0"))).otherwise(
        F.concat(sign, F.substring(digits, F.lit(1), int_len), F.lit("."), F.substring(digits, int_len + 1, 1 << 20)))
    mant_py = F.regexp_replace(F.regexp_extract(s, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exp_py = F.concat(mant_py, F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
                      F.lpad(F.abs(exp).cast("string"), 2, "0"))
    return (F.when(~sci, s)
            .when((exp >= -4) & (exp < 0), small)
            .when((exp >= 0) & (exp < 16), whole)
            .otherwise(exp_py))
