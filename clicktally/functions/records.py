"""The page-view record contract, as JVM-side column expressions.

A message is valid when its bytes are UTF-8 text holding exactly one strict
JSON object (double quotes, no key twice, surrounding white space allowed)
whose keys are exactly ``userId``, ``postcode``, ``webpage`` and
``timestamp``, all non-null, where

* ``userId`` is an integer in the signed 32-bit range and ``timestamp`` one
  in the signed 64-bit range, each a JSON integer or a string of decimal
  digits with an optional minus sign;
* ``postcode`` is a string, or a number kept as its JSON text;
* ``webpage`` is a string.

Invalid messages get the first reason that applies: ``malformed`` (no value,
invalid UTF-8, empty, unparseable, a duplicate key or not an object),
``unknown_field``, ``missing_field`` (absent or null), ``bad_type``
(fractional or exponent numbers, objects, arrays, booleans, out of range).
Timestamp units are never guessed.

Parsing uses Spark's strict variant parser (``try_parse_json``).  It reads
the first JSON value and ignores what follows, so the text is also checked to
hold one value only: wrapped as ``[text]`` it must be an array of one element
and wrapped as ``[text,0]`` an array of two.

That parser costs several times what reading a message does.  So messages in
the form that ``encode_event`` writes, with no escapes, are recognised by one
pattern that proves them valid, and are cut at their quotes; all others go
through the parser.  Both ways give the same fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktally.settings import EVENT_FIELDS
from clicktally.functions.time import millis_to_ts, utc_day

REASONS = ("malformed", "unknown_field", "missing_field", "bad_type")

_DIGITS = r"^-?[0-9]+\z"
# Valid messages in the form of ``encode_event``, spaces allowed between tokens.  Longer numbers and texts are left to the parser,
# which knows the limits.
_PLAIN_TEXT = r'"[^"\\\x00-\x1F]{0,9999}+"'
_PLAIN = (r'\A\{ *"userId" *: *(?:0|-?[1-9][0-9]{0,8}) *, *"postcode" *: *' + _PLAIN_TEXT + r' *, *"webpage" *: *' + _PLAIN_TEXT
          + r' *, *"timestamp" *: *(?:0|-?[1-9][0-9]{0,17}) *\}\z')
_KNOWN = ", ".join(f"'{k}'" for k in EVENT_FIELDS)




def _type(name: str) -> Column:
    return F.expr(f"schema_of_variant(_obj['{name}'])")


def _as(name: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get(_obj['{name}'], '$', '{sql_type}')")


def _integer(name: str, tname: str, sql_type: str) -> Column:
    """An integer field: a JSON integer, or a string of decimal digits."""
    text = _as(name, "string")
    return (F.when(F.col(tname) == "BIGINT", _as(name, sql_type))
             .when((F.col(tname) == "STRING") & text.rlike(_DIGITS),
                   F.expr(f"try_cast(try_variant_get(_obj['{name}'], '$', 'string') AS {sql_type})")))


def _raw_number(name: str) -> Column:
    """The JSON text of a numeric field, read from the message text."""
    return F.regexp_extract(F.col("_text"), r'[{,]\s*"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)', 1)


def _fence(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pass ``cols`` through a one-row generator.

    Filters on the decoded fields would otherwise be pushed below the
    projections that compute them, inlining the JSON parse once per
    reference; predicates on generator output stay above it, so every
    message is parsed once.
    """
    others = [c for c in df.columns if c not in cols]
    packed = F.explode(F.array(F.struct(*cols))).alias("_fenced")
    return df.select(*others, packed).select(*others, *[F.col("_fenced")[c].alias(c) for c in cols])


def parse_messages(df: DataFrame, value: str = "value", is_text: bool = False) -> DataFrame:
    """Add the decoded fields and the verdict of the record contract.

    Adds ``userId`` (int), ``postcode``, ``webpage`` (string), ``ts_ms``
    (bigint) -- each null unless the message is one strict JSON object holding
    that key with a usable value -- and ``reason`` (null when valid),
    ``valid`` and ``countable`` (valid, or failing only by an absent or null
    ``userId``).  ``value`` is binary message bytes, or text if ``is_text``.
    """
    return apply_contract(parse_object(df, value, is_text, plain=True), df.columns)


def parse_object(df: DataFrame, value: str = "value", is_text: bool = False, plain: bool = False) -> DataFrame:
    """Add ``_text`` (the message as text) and ``_obj`` (its top-level object as a map).

    ``_obj`` is null unless the text holds exactly one strict JSON object.  With ``plain``, messages in the usual form get
    ``_plain``, their text cut at its quotes, in place of ``_obj``.
    """
    if is_text:
        text = F.col(value).cast("string")
    else:
        text = F.when(F.expr(f"is_valid_utf8({value})"), F.col(value).cast("string"))
    out = df.withColumn("_text", text)
    single = ((F.json_array_length(F.concat(F.lit("["), F.col("_text"), F.lit("]"))) == 1)
              & (F.json_array_length(F.concat(F.lit("["), F.col("_text"), F.lit(",0]"))) == 2))
    parsed = F.expr("try_variant_get(try_parse_json(_text), '$', 'map<string,variant>')")
    if not plain:
        return _fence(out.withColumn("_obj", F.when(single, parsed)), ["_text", "_obj"])
    out = _fence(out.withColumn("_plain", F.when(F.col("_text").rlike(_PLAIN), F.split("_text", '"'))), ["_text", "_plain"])
    return _fence(out.withColumn("_obj", F.when(F.col("_plain").isNull() & single, parsed)), ["_obj"])


def apply_contract(out: DataFrame, keep_columns) -> DataFrame:
    """Decode the fields of ``_obj``, or of ``_plain``, and judge them; keeps ``keep_columns``."""
    if "_plain" not in out.columns:
        out = out.withColumn("_plain", F.lit(None).cast("array<string>"))
    out = out.select(
        "*",
        _type("userId").alias("_tu"), _type("postcode").alias("_tp"),
        _type("webpage").alias("_tw"), _type("timestamp").alias("_tt"),
        F.expr(f"exists(map_keys(_obj), k -> NOT array_contains(array({_KNOWN}), k))").alias("_unknown"),
    )
    out = out.select(
        "*",
        _integer("userId", "_tu", "int").alias("_userId"),
        (F.when(F.col("_tp") == "STRING", _as("postcode", "string"))
          .when(F.col("_tp") == "BIGINT", _as("postcode", "string"))
          .when(F.col("_tp").startswith("DECIMAL") | (F.col("_tp") == "DOUBLE"), _raw_number("postcode"))
         ).alias("_postcode"),
        F.when(F.col("_tw") == "STRING", _as("webpage", "string")).alias("_webpage"),
        _integer("timestamp", "_tt", "bigint").alias("_ts_ms"),
    )
    out = _fence(out, ["_obj", "_tu", "_tp", "_tw", "_tt", "_unknown", "_userId", "_postcode", "_webpage", "_ts_ms"])
    present = {k: F.col(t).isNotNull() & (F.col(t) != "VOID")
               for k, t in (("u", "_tu"), ("p", "_tp"), ("w", "_tw"), ("t", "_tt"))}
    typed = {k: F.col(c).isNotNull()
             for k, c in (("u", "_userId"), ("p", "_postcode"), ("w", "_webpage"), ("t", "_ts_ms"))}
    reason = (F.when(F.col("_obj").isNull(), "malformed")
               .when(F.col("_unknown"), "unknown_field")
               .when(~(present["u"] & present["p"] & present["w"] & present["t"]), "missing_field")
               .when(~(typed["u"] & typed["p"] & typed["w"] & typed["t"]), "bad_type"))
    # Countable by the counting job: everything but userId is in order.
    rest_ok = (F.col("_obj").isNotNull() & ~F.col("_unknown")
               & present["p"] & present["w"] & present["t"] & typed["p"] & typed["w"] & typed["t"])
    keep = [c for c in keep_columns if c not in _OUTPUTS and not c.startswith("_")]
    plain = F.col("_plain").isNotNull()

    def either(part: int, other: str, number: str | None = None) -> Column:
        text = F.get("_plain", F.lit(part))
        return F.when(plain, F.btrim(text, F.lit(" :,}")).cast(number) if number else text).otherwise(F.col(other))

    out = out.select(
        *keep,
        either(2, "_userId", "int").alias("userId"), either(5, "_postcode").alias("postcode"),
        either(9, "_webpage").alias("webpage"), either(12, "_ts_ms", "bigint").alias("ts_ms"),
        F.when(~plain, reason).alias("reason"),
        (plain | (rest_ok & (typed["u"] | ~present["u"]))).alias("countable"),
    )
    return out.withColumn("valid", F.col("reason").isNull())


_OUTPUTS = ("userId", "postcode", "webpage", "ts_ms", "reason", "valid", "countable")






def page_view_columns(ts_ms: str = "ts_ms") -> list[Column]:
    """The typed page_view projection of decoded fields."""
    ts = millis_to_ts(ts_ms)
    return [F.col("userId"), F.col("postcode").alias("postCode"), F.col("webpage"),
            ts.alias("timestamp"), utc_day(ts).alias("timestamp_day")]


def encode_event(user_id="userId", postcode="postcode", webpage="webpage", ts_ms="ts_ms") -> Column:
    """Compact JSON message with exactly userId, postcode, webpage, timestamp in that order.

    Null fields are written as ``null``, never omitted.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return F.to_json(
        F.struct(c(user_id).cast("int").alias("userId"), c(postcode).cast("string").alias("postcode"),
                 c(webpage).cast("string").alias("webpage"), c(ts_ms).cast("bigint").alias("timestamp")),
        {"ignoreNullFields": "false"})
