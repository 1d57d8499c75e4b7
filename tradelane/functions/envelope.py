"""Checks on feed values and on trade elements, as column expressions.

A feed value is usable when it is valid UTF-8 holding one JSON object. Inside
it, ``data`` is the array of trades. A trade element is accepted when it is an
object whose ``p`` and ``v`` are JSON numbers, ``t`` is an integer JSON
number, and ``s`` is a JSON string with at most one colon. JSON token types are
read from Spark's variant encoding, so a quoted number is text, not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds, as schema_of_variant names them, that count as JSON numbers.
NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
# The only kind that counts as an integer JSON number.
INTEGER_KIND = "BIGINT"


def value_text(value: Column) -> Column:
    """The record value as text (bytes are kept as they are)."""
    return value.cast("string")


def sealed_document(value: Column) -> Column:
    """The variant ``[value, hash of value]``; null when the value is not valid UTF-8 JSON.

    The parser ignores text after the first JSON value. In the array, such text breaks
    the syntax or keeps the hash from coming second, which ``opened_document`` checks.
    """
    text = value_text(value)
    sealed = F.concat(F.lit("["), text, F.lit(","), F.xxhash64(value).cast("string"), F.lit("]"))
    return F.when(F.is_valid_utf8(text), F.try_parse_json(sealed))


def opened_document(sealed: Column, value: Column) -> Column:
    """The value's document out of ``sealed_document``; null when other text follows it."""
    whole = F.try_variant_get(sealed, "$[1]", "bigint") == F.xxhash64(value)
    return F.when(whole, F.try_variant_get(sealed, "$[0]", "variant"))


def record_reject_reason(value: Column, doc: Column) -> Column:
    """Why a record is unusable, or null when its value is a JSON object."""
    return (
        F.when(value.isNull(), F.lit("value is null"))
        .when(F.length(value) == 0, F.lit("value is empty"))
        .when(~F.is_valid_utf8(value_text(value)), F.lit("value is not valid UTF-8"))
        .when(doc.isNull(), F.lit("value is not valid JSON"))
        .when(~F.coalesce(F.regexp_like(value_text(value), F.lit(r"^[ \t\r\n]*\{")), F.lit(False)),
              F.lit("JSON value is not an object"))
    )


def data_elements(doc: Column) -> Column:
    """The ``data`` array as variants; null when missing, null or not an array."""
    return F.try_variant_get(doc, "$.data", "array<variant>")


def envelope_type(doc: Column) -> Column:
    """The envelope's ``type`` as text; null when absent."""
    return F.try_variant_get(doc, "$.type", "string")


# The trade fields as variants; a non-object element gives null, a missing field null.
TRADE_STRUCT = "struct<p: variant, s: variant, t: variant, v: variant>"


def trade_struct(element: Column) -> Column:
    """A trade element's p, s, t, v as variants (null when the element is not an object).

    Extracting the four fields once and checking their JSON kinds on these
    small values keeps each element to one walk of its object.
    """
    return F.try_variant_get(element, "$", TRADE_STRUCT)


def _is_number(kind: Column) -> Column:
    return F.coalesce(kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL"), F.lit(False))


def _colons(s: Column) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(":"), F.lit("")))


def trade_problem(trade: Column) -> Column:
    """Why a trade (from ``trade_struct``) is rejected, or null when it is accepted."""
    kind = {name: F.schema_of_variant(trade[name]) for name in ("p", "s", "t", "v")}
    return (
        F.when(trade.isNull(), F.lit("trade is not a JSON object"))
        .when(~_is_number(kind["p"]), F.lit("price missing or not a JSON number"))
        .when(~_is_number(kind["v"]), F.lit("volume missing or not a JSON number"))
        .when(~F.coalesce(kind["t"] == INTEGER_KIND, F.lit(False)), F.lit("time missing or not an integer"))
        .when(~F.coalesce(kind["s"] == "STRING", F.lit(False)), F.lit("symbol missing or not a string"))
        .when(_colons(F.try_variant_get(trade["s"], "$", "string")) > 1, F.lit("symbol has more than one colon"))
    )


def is_accepted_trade(element: Column) -> Column:
    """True when a raw trade element passes every check."""
    return trade_problem(trade_struct(element)).isNull()


def trade_fields(trade: Column) -> dict[str, Column]:
    """Typed fields of an accepted trade (from ``trade_struct``); extra fields are dropped."""
    return {
        "p": F.try_variant_get(trade["p"], "$", "double"),
        "s": F.try_variant_get(trade["s"], "$", "string"),
        "t": F.try_variant_get(trade["t"], "$", "bigint"),
        "v": F.try_variant_get(trade["v"], "$", "double"),
    }


def is_counted_envelope(doc: Column, is_object: Column) -> Column:
    """An envelope counted by ingest: a JSON object whose ``data`` is not JSON null.

    A missing ``data`` counts (as an empty list); ``data: null`` does not.
    """
    data = F.try_variant_get(doc, "$.data", "variant")
    data_is_null = data.isNotNull() & F.is_variant_null(data)
    return is_object & ~data_is_null
