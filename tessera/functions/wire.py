"""The published wire form of top-word results and its decoder.

A result value is a JSON list of ``[word, count]`` pairs written with ``", "``
separators, e.g. ``[["error", 2], ["caf\\u00e9", 1]]``; words are JSON strings
with control characters, DEL and every non-ASCII character escaped as
``\\uXXXX`` (lowercase hex, UTF-16 surrogate pairs above U+FFFF), byte for byte
what Python's ``json.dumps`` writes. Both directions are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Printable ASCII except the quote and the backslash: such text needs no escaping.
_PLAIN_JSON_TEXT = r"^[\x20\x21\x23-\x5b\x5d-\x7e]*\z"

# Two-character JSON escapes, keyed by the UTF-16 code unit in lowercase hex.
_SHORT_ESCAPES = {
    "0022": '\\"',
    "005c": "\\\\",
    "0008": "\\b",
    "000c": "\\f",
    "000a": "\\n",
    "000d": "\\r",
    "0009": "\\t",
}


def _escape_unit(unit: Column) -> Column:
    expr = None
    for code, text in _SHORT_ESCAPES.items():
        expr = (F.when(unit == code, F.lit(text)) if expr is None
                else expr.when(unit == code, F.lit(text)))
    return (expr
            .when(unit < F.lit("0020"), F.concat(F.lit("\\u"), unit))
            .when((unit < F.lit("007f")), F.decode(F.unhex(unit), "UTF-16BE"))
            .otherwise(F.concat(F.lit("\\u"), unit)))


def json_string(text: Column) -> Column:
    """``text`` as a JSON string literal with ASCII-only output."""
    units = F.regexp_extract_all(F.lower(F.hex(F.encode(text, "UTF-16BE"))),
                                 F.lit("([0-9a-f]{4})"), 1)
    escaped = F.array_join(F.transform(units, _escape_unit), "")
    body = F.when(text.rlike(_PLAIN_JSON_TEXT), text).otherwise(escaped)
    return F.concat(F.lit('"'), body, F.lit('"'))


def top_words_to_json(top_words: Column) -> Column:
    """array<struct<word, count>> to its JSON wire text; [] for an empty list."""
    pairs = F.transform(top_words, lambda p: F.concat(
        F.lit("["), json_string(p["word"]), F.lit(", "), p["count"].cast("string"), F.lit("]")))
    return F.concat(F.lit("["), F.array_join(pairs, ", "), F.lit("]"))


def top_words_from_json(text: Column, context: Column | None = None) -> Column:
    """Decode the wire text back to array<struct<word:string,count:bigint>>.

    Anything other than a JSON list of [string, integer] pairs fails the job,
    naming ``context`` (for example the record offset) in the error.
    """
    # Read inside an object with a closing mark, so that text after the list is an error too.
    framed = F.from_json(F.concat(F.lit('{"lists": ['), text, F.lit('], "end": 1}')),
                         "struct<lists:array<array<array<variant>>>, end:int>",
                         {"mode": "FAILFAST", "allowSingleQuotes": "false"})
    parsed = F.when((F.size(framed.lists) == 1) & (framed.end == 1), F.get(framed.lists, 0))
    pair_ok = F.forall(parsed, lambda p: (F.size(p) == 2)
                       & (F.schema_of_variant(F.get(p, 0)) == F.lit("STRING"))
                       & (F.schema_of_variant(F.get(p, 1)) == F.lit("BIGINT")))
    decoded = F.transform(parsed, lambda p: F.struct(
        F.variant_get(F.get(p, 0), "$", "string").alias("word"),
        F.variant_get(F.get(p, 1), "$", "bigint").alias("count")))
    where = F.coalesce(context.cast("string"), F.lit("?")) if context is not None else F.lit("?")
    return F.when(parsed.isNotNull() & F.coalesce(pair_ok, F.lit(False)), decoded).otherwise(
        F.raise_error(F.concat(F.lit("malformed top-words value at "), where)).cast(
            "array<struct<word:string,count:bigint>>"))
