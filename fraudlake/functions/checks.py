"""The nineteen ordered payload checks, as column expressions.

A message passes when every check holds; otherwise it is rejected by the
first check that fails, with the error type a strict Python reader raises at
that point. Rules, in order:

 1 bytes are not UTF-8                          UnicodeDecodeError
 2 text is not exactly one JSON value           JSONDecodeError
 3 the value is not an object                   AttributeError
 4 tx_id absent, null or not a string           AssertionError
 5 tx_id is not a UUID                          ValueError
 6 card_id present but not a string             TypeError
 7 card_id absent or off-pattern                AssertionError
 8 amount not a number (booleans count)         AssertionError
 9 amount not strictly between 0 and 1,000,000  AssertionError
10 merchant_id not a string, or blank           AssertionError
11 currency is an array or object               TypeError
12 currency not CAD, USD, EUR or GBP            AssertionError
13 lat not a number                             AssertionError
14 lon not a number                             AssertionError
15 lat outside [-90, 90]                        AssertionError
16 lon outside [-180, 180]                      AssertionError
17 timestamp absent                             KeyError
18 timestamp not a string                       AttributeError
19 timestamp not an ISO 8601 date or date-time  ValueError
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlake.functions.payload import FIELDS, json_kind, object_fields, parse_strict, utf8_ok
from fraudlake.session import prepare

# Error type raised by each rule.
ERROR_TYPES = {
    1: "UnicodeDecodeError",
    2: "JSONDecodeError",
    3: "AttributeError",
    4: "AssertionError",
    5: "ValueError",
    6: "TypeError",
    7: "AssertionError",
    8: "AssertionError",
    9: "AssertionError",
    10: "AssertionError",
    11: "TypeError",
    12: "AssertionError",
    13: "AssertionError",
    14: "AssertionError",
    15: "AssertionError",
    16: "AssertionError",
    17: "KeyError",
    18: "AttributeError",
    19: "ValueError",
}

# Accepted currencies, case-sensitive.
CURRENCIES = ("CAD", "USD", "EUR", "GBP")

# Card ids: "CARD-" and eight capitals or digits; one final newline is tolerated.
CARD_PATTERN = r"^CARD-[A-Z0-9]{8}\n?\z"

# Merchant ids must hold a character that is not white space (Unicode white
# space plus the four ASCII separators U+001C to U+001F).
MERCHANT_PATTERN = r"(?U)[^\s\x{1c}-\x{1f}]"

# ISO 8601: YYYY-MM-DD, optionally T or space and HH[:MM[:SS[.digits]]],
# optionally Z or +HH:MM / -HH:MM.
TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

MAX_AMOUNT = 1_000_000


def uuid_hex(tx_id: Column) -> Column:
    """The hex digits of a UUID string once 'urn:', 'uuid:', outer braces and hyphens are dropped."""
    bare = F.replace(F.replace(tx_id, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    bare = F.regexp_replace(bare, r"^[{}]+|[{}]+$", "")
    return F.replace(bare, F.lit("-"), F.lit(""))


def is_uuid(tx_id: Column) -> Column:
    """True when ``tx_id`` spells a UUID: 32 hex digits in any accepted spelling."""
    return F.coalesce(uuid_hex(tx_id).rlike(r"^[0-9a-fA-F]{32}\z"), F.lit(False))


def canonical_uuid(tx_id: Column) -> Column:
    """Lower-case 8-4-4-4-12 spelling of a UUID string, whatever its spelling."""
    h = F.lower(uuid_hex(tx_id))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def iso_timestamp(text: Column) -> Column:
    """UTC instant of an ISO 8601 string, or NULL when it is not one.

    Zone-less and date-only values are read as UTC, date-only as midnight, and
    digits beyond microseconds are dropped. The shape is checked with one
    regular expression; the local part is then padded to a full
    ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` and cast, and the offset applied in
    microseconds (offsets up to 23:59 are allowed).
    """
    matches = F.coalesce(text.rlike(TIMESTAMP_PATTERN), F.lit(False))
    zone = F.regexp_extract(text, r"(Z|[+-]\d{2}:\d{2})\z", 1)
    local = F.substring(text, F.lit(1), F.length(text) - F.length(zone))
    local = F.overlay(local, F.lit("T"), 11, 1)
    padded = F.concat(local, F.substring(F.lit("0000-00-00T00:00:00"), F.length(local) + 1, F.lit(19)))
    instant = F.try_to_timestamp(F.concat(F.substring(padded, 1, 26), F.lit("Z")))
    signed = zone.rlike("^[+-]")
    off_h = F.when(signed, F.substring(zone, 2, 2).cast("int")).otherwise(F.lit(0))
    off_m = F.when(signed, F.substring(zone, 5, 2).cast("int")).otherwise(F.lit(0))
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_us = (sign * (off_h * 3600 + off_m * 60)).cast("bigint") * F.lit(1_000_000)
    valid = matches & ~text.startswith("0000") & (off_h <= 23) & (off_m <= 59)
    return F.when(valid & instant.isNotNull(), F.timestamp_micros(F.unix_micros(instant) - offset_us))


def _py_type(kind: Column, value: Column) -> Column:
    """Python type name of a parsed JSON value, for error messages."""
    return (
        F.when(kind == "string", F.lit("str"))
        .when(kind == "boolean", F.lit("bool"))
        .when(kind == "array", F.lit("list"))
        .when(kind == "object", F.lit("dict"))
        .when(kind == "null", F.lit("NoneType"))
        .when(F.schema_of_variant(value) == "BIGINT", F.lit("int"))
        .otherwise(F.lit("float"))
    )


def _number(kind: Column, value: Column) -> Column:
    """A JSON number or boolean as a double (true is 1, false is 0)."""
    return (
        F.when(kind == "number", F.try_variant_get(value, "$", "double"))
        .when(kind == "boolean", F.try_variant_get(value, "$", "boolean").cast("double"))
    )


def _text(kind: Column, value: Column) -> Column:
    return F.when(kind == "string", F.variant_get(value, "$", "string"))


def validate(messages: DataFrame, data_col: str = "data", text_col: str | None = None) -> DataFrame:
    """Apply the checks to every row of ``messages``.

    The payload is the binary column ``data_col``; when ``text_col`` is given
    the payload is that already-decoded text instead, and rule 1 cannot fail.
    Adds ``rule`` (first failed check, NULL if none), ``error_type``,
    ``error_message``, the parse flags and the typed transaction fields
    ``tx_id, card_id, amount, currency, merchant_id, lat, lon, event_timestamp``.
    """
    prepare(messages.sparkSession)
    base = messages.columns
    if text_col is None:
        staged = messages.select(
            *base,
            utf8_ok(F.col(data_col)).alias("_utf8_ok"),
        ).select(*base, "_utf8_ok", F.when(F.col("_utf8_ok"), F.col(data_col).cast("string")).alias("_text"))
    else:
        staged = messages.select(*base, F.col(text_col).isNotNull().alias("_utf8_ok"), F.col(text_col).alias("_text"))

    staged = staged.select(*base, "_utf8_ok", parse_strict(F.col("_text")).alias("_v"))
    staged = staged.select(*base, "_utf8_ok", "_v", object_fields(F.col("_v")).alias("_obj"))
    staged = staged.select(
        *base, "_utf8_ok", "_v",
        F.when(F.col("_obj").isNotNull(), F.lit("object")).otherwise(json_kind(F.col("_v"))).alias("_top"),
        *[F.col("_obj")[k].alias(f"_f_{k}") for k in FIELDS],
    )
    staged = staged.select(
        *base, "_utf8_ok", "_v", "_top",
        *[F.col(f"_f_{k}") for k in FIELDS],
        *[json_kind(F.col(f"_f_{k}")).alias(f"_k_{k}") for k in FIELDS],
    )

    def k(name: str) -> Column:
        return F.col(f"_k_{name}")

    def v(name: str) -> Column:
        return F.col(f"_f_{name}")

    staged = staged.select(
        *base, "_utf8_ok", "_v", "_top",
        *[k(n) for n in FIELDS], *[v(n) for n in FIELDS],
        _text(k("tx_id"), v("tx_id")).alias("_tx"),
        _text(k("card_id"), v("card_id")).alias("_card"),
        _number(k("amount"), v("amount")).alias("_amount"),
        _text(k("merchant_id"), v("merchant_id")).alias("_merchant"),
        _text(k("currency"), v("currency")).alias("_currency"),
        _number(k("lat"), v("lat")).alias("_lat"),
        _number(k("lon"), v("lon")).alias("_lon"),
        _text(k("timestamp"), v("timestamp")).alias("_ts_text"),
    ).withColumn("_event_ts", iso_timestamp(F.col("_ts_text")))

    numberish = ("number", "boolean")
    amount = F.col("_amount")
    lat, lon = F.col("_lat"), F.col("_lon")
    rule = (
        F.when(~F.col("_utf8_ok"), 1)
        .when(F.col("_v").isNull(), 2)
        .when(F.col("_top") != "object", 3)
        .when(k("tx_id") != "string", 4)
        .when(~is_uuid(F.col("_tx")), 5)
        .when(~k("card_id").isin("missing", "string"), 6)
        .when(~F.coalesce(F.col("_card").rlike(CARD_PATTERN), F.lit(False)), 7)
        .when(~k("amount").isin(*numberish), 8)
        .when(~F.coalesce((amount > 0) & (amount < MAX_AMOUNT), F.lit(False)), 9)
        .when(~F.coalesce(F.col("_merchant").rlike(MERCHANT_PATTERN), F.lit(False)), 10)
        .when(k("currency").isin("array", "object"), 11)
        .when(~F.coalesce(F.col("_currency").isin(*CURRENCIES), F.lit(False)), 12)
        .when(~k("lat").isin(*numberish), 13)
        .when(~k("lon").isin(*numberish), 14)
        .when(~F.coalesce(lat.between(-90, 90), F.lit(False)), 15)
        .when(~F.coalesce(lon.between(-180, 180), F.lit(False)), 16)
        .when(k("timestamp") == "missing", 17)
        .when(k("timestamp") != "string", 18)
        .when(F.col("_event_ts").isNull(), 19)
        .cast("int")
    )
    staged = staged.withColumn("rule", rule)
    r = F.col("rule")

    error_type = F.element_at(F.create_map(*[x for kv in ERROR_TYPES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]), r)

    currency_text = (
        F.when(k("currency").isin("missing", "null"), F.lit("None"))
        .when(k("currency") == "string", F.col("_currency"))
        .when(k("currency") == "boolean",
              F.when(F.try_variant_get(v("currency"), "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .otherwise(F.to_json(v("currency")))
    )
    message = (
        F.when(r == 1, F.lit("'utf-8' codec can't decode the payload bytes"))
        .when(r == 2, F.lit("payload is not a single JSON value"))
        .when(r == 3, F.concat(F.lit("'"), _py_type(F.col("_top"), F.col("_v")), F.lit("' object has no attribute 'get'")))
        .when(r == 4, F.lit("tx_id is missing or not a string"))
        .when(r == 5, F.lit("badly formed hexadecimal UUID string"))
        .when(r == 6, F.concat(F.lit("expected string or bytes-like object, got '"),
                               _py_type(k("card_id"), v("card_id")), F.lit("'")))
        .when(r == 7, F.concat(F.lit("card_id failed reject: "), F.coalesce(F.col("_card"), F.lit("None"))))
        .when(r == 8, F.lit("amount is missing or not a number"))
        .when(r == 9, F.lit("amount is not in range"))
        .when(r == 10, F.lit("merchant_id is missing or empty"))
        .when(r == 11, F.concat(F.lit("unhashable type: '"), _py_type(k("currency"), v("currency")), F.lit("'")))
        .when(r == 12, F.concat(F.lit("currency "), currency_text, F.lit(" is not allowed")))
        .when(r == 13, F.lit("latitude is missing or not a number"))
        .when(r == 14, F.lit("longitude is missing or not a number"))
        .when(r == 15, F.lit("latitude is out of range"))
        .when(r == 16, F.lit("longitude is out of range"))
        .when(r == 17, F.lit("'timestamp'"))
        .when(r == 18, F.concat(F.lit("'"), _py_type(k("timestamp"), v("timestamp")),
                                F.lit("' object has no attribute 'replace'")))
        .when(r == 19, F.concat(F.lit("Invalid isoformat string: '"), F.col("_ts_text"), F.lit("'")))
    )
    amount_dec = (
        F.when(k("amount") == "boolean", F.col("_amount").cast("decimal(38,9)"))
        .otherwise(F.try_variant_get(v("amount"), "$", "decimal(38,9)"))
    )
    outputs = F.struct(
        F.col("_utf8_ok").alias("utf8_ok"),
        F.col("_v").isNotNull().alias("json_ok"),
        F.coalesce(F.col("_top") == "object", F.lit(False)).alias("is_object"),
        *[F.when(F.col("_top") == "object", k(n)).alias(f"{n}_type") for n in FIELDS],
        r.alias("rule"),
        error_type.alias("error_type"),
        message.alias("error_message"),
        F.col("_tx").alias("tx_id"),
        F.col("_card").alias("card_id"),
        amount_dec.alias("amount"),
        F.col("_currency").alias("currency"),
        F.col("_merchant").alias("merchant_id"),
        lat.alias("lat"),
        lon.alias("lon"),
        F.col("_event_ts").alias("event_timestamp"),
    )
    # The outputs are produced by a one-element generator. A filter on them
    # (say, rule IS NULL) then stays above it instead of being pushed down
    # through the staged projections, where substituting each stage into the
    # predicate would copy the parse and the checks many times over.
    return staged.select(*base, F.inline(F.array(outputs)))
