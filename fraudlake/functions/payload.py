"""Strict decoding and parsing of message payloads, as column expressions.

A payload is accepted as JSON only when its bytes are valid UTF-8 and the text
is exactly one JSON value with optional white space around it. Spark's variant
parser does the parsing; two differences from a strict reader are closed here:

* The parser stops after the first value and ignores what follows. The text is
  therefore parsed inside a two-element array whose second element is a hash
  of the text itself; a payload with trailing text cannot reproduce that seal.
* The parser refuses the literals ``NaN``, ``Infinity`` and ``-Infinity``,
  which strict readers accept as numbers. Outside strings they are rewritten
  to ``1e400`` / ``-1e400``, numbers that overflow to infinity. NaN and
  infinity fail the same range checks, so no check can tell them apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction keys of a payload, in the order the checks read them.
FIELDS = ("tx_id", "card_id", "amount", "currency", "merchant_id", "lat", "lon", "timestamp")

# Matches, from where the previous match ended, any run of text outside the
# three non-finite literals (strings are consumed whole, so literals inside
# them are never touched), followed by one such literal. "-NaN" is left alone.
_NON_FINITE = (
    r'\G(?<pre>(?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|N(?!aN)|I(?!nfinity)|-(?!Infinity|NaN))*+)'
    r"(?:(?<neg>-)Infinity|Infinity|NaN)"
)


def lossy_text(data: Column) -> Column:
    """Payload bytes as text, each maximal invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def utf8_ok(data: Column) -> Column:
    """True when the payload bytes are valid UTF-8."""
    return F.coalesce(F.is_valid_utf8(data.cast("string")), F.lit(False))


def parse_strict(text: Column) -> Column:
    """Variant of ``text`` when it is exactly one JSON value, else NULL."""
    finite = F.when(
        text.contains("NaN") | text.contains("Infinity"),
        F.regexp_replace(text, F.lit(_NON_FINITE), F.lit("${pre}${neg}1e400")),
    ).otherwise(text)
    seal = F.xxhash64(text)
    sealed = F.try_parse_json(F.concat(F.lit("["), finite, F.lit("\n,"), seal.cast("string"), F.lit("]")))
    whole = (F.try_variant_get(sealed, "$[1]", "bigint") == seal) & F.variant_get(sealed, "$[2]", "variant").isNull()
    return F.when(F.coalesce(whole, F.lit(False)), F.variant_get(sealed, "$[0]", "variant"))


def json_kind(value: Column) -> Column:
    """JSON type of a variant value: missing, null, string, number, boolean, array or object."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit("missing"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def field(value: Column, key: str) -> Column:
    """The variant value of ``key`` in a JSON object; NULL when the key is absent."""
    return F.variant_get(value, f"$.{key}", "variant")


# The transaction keys of an object as one struct of variants (names match case-sensitively).
_FIELDS_STRUCT = "struct<" + ",".join(f"`{k}`:variant" for k in FIELDS) + ">"


def object_fields(value: Column) -> Column:
    """The transaction keys of a JSON object as a struct of variants, or NULL when not an object.

    One lookup pass over the object replaces a lookup per key and a walk of
    the whole value to learn its type. A key absent from the object is a SQL
    NULL field; a JSON null is a variant null.
    """
    return F.try_variant_get(value, "$", _FIELDS_STRUCT)


def parsed_columns(data: Column) -> dict[str, Column]:
    """Decode and parse one payload column.

    Returns the expressions ``utf8_ok``, ``json_ok``, ``is_object``, ``value``
    (the parsed variant) and ``text`` (the decoded text, NULL when not UTF-8).
    """
    ok = utf8_ok(data)
    text = F.when(ok, data.cast("string"))
    value = parse_strict(text)
    return {
        "utf8_ok": ok,
        "json_ok": value.isNotNull(),
        "is_object": F.coalesce(json_kind(value) == "object", F.lit(False)),
        "value": value,
        "text": text,
    }
