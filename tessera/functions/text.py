"""Column expressions for delimited text: stripping, splitting and number rules.

Everything here is a built-in Spark expression, so it runs inside the JVM and
inside whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters stripped from lines and fields and used to split
# words: U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F and U+3000 (the set Python's str.split() uses).
WS_CLASS = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
WS_RUN = WS_CLASS + "+"
# The same set in RE2 syntax, for SQL engines using RE2 regexes.
WS_CLASS_RE2 = (r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
                r"\x{202f}\x{205f}\x{3000}]")
_STRIP_PATTERN = "^" + WS_RUN + "|" + WS_RUN + r"\z"

# Patterns end in \z, not $: in Java regexes $ also matches before a final line feed.
# Integer text: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Number text: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent; or inf / infinity in any case with an optional
# sign; or nan in any case without a sign.
NUMBER_PATTERN = (
    r"^(?:[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:inf|infinity))|(?i:nan))\z"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace (the full ``WS_CLASS`` set)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def split_fields(col: Column, sep: str) -> Column:
    """Strip the text, then split it on a literal separator, keeping empty fields."""
    return F.split(strip_ws(col), _regex_literal(sep), -1)


def is_integer_text(col: Column) -> Column:
    """Text is an integer that fits a signed 64-bit value."""
    return col.rlike(INTEGER_PATTERN) & col.try_cast("bigint").isNotNull()


def is_number_text(col: Column) -> Column:
    """Text is a decimal or scientific number, an infinity, or an unsigned nan."""
    return col.rlike(NUMBER_PATTERN)


def double_to_text(col: Column) -> Column:
    """The text with the fewest digits that reads back to the same double.

    Zero and sizes from 1e-4 to below 1e16 are written with a decimal point and at least one
    decimal, others with an exponent of sign and two or more digits (``1e+16``, ``1.5e-05``);
    NaN and the infinities are ``nan``, ``inf`` and ``-inf``.
    """
    tries = F.array(*[F.format_string(f"%.{decimals}e", col) for decimals in range(17)])
    text = F.get(F.filter(tries, lambda one: one.cast("double") == col), 0)
    parts = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"
    sign, exponent = F.regexp_extract(text, parts, 1), F.regexp_extract(text, parts, 4).try_cast("int")
    digits = F.concat(F.regexp_extract(text, parts, 2), F.regexp_extract(text, parts, 3))
    whole = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    plain = F.when(exponent >= 0, F.concat(sign, whole.substr(F.lit(1), exponent + 1), F.lit("."),
                                           whole.substr(exponent + 2, F.length(whole)))).otherwise(
        F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits))
    return (F.when(F.isnan(col), F.lit("nan"))
            .when(col == F.lit(float("inf")), F.lit("inf"))
            .when(col == F.lit(float("-inf")), F.lit("-inf"))
            .when(exponent.between(-4, 15), plain)
            .otherwise(text))


def _regex_literal(sep: str) -> str:
    out = []
    for ch in sep:
        out.append("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch)
    return "".join(out)
