"""Decode enveloped feed records into typed tweets and classify the rejects.

A record decodes when its value is a JSON object whose ``payload`` is an object
matching the tweet model's field types. Decoding is a single ``from_json`` with
the full nested schema and a corrupt-record column; the reason for a reject is
worked out only for the rows that failed, inside ``CASE`` branches that the
good rows never evaluate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.schemas import CORRUPT_COLUMN, POSITION, TWEET

# Names of the list that a value is wrapped in and of the mark behind it; no record carries them.
_LIST, _END = "_wrapped_record", "_end_of_record"
_ITEM = T.StructType([T.StructField("payload", TWEET), T.StructField(_END, T.BooleanType())])
_WRAPPED = T.StructType([T.StructField(_LIST, T.ArrayType(_ITEM)), T.StructField(CORRUPT_COLUMN, T.StringType())])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}
_JSON_SPACE = " \t\r\n"

REASONS = ("null_value", "bad_json", "no_payload", "bad_type")


def _parse_wrapped(value: Column) -> Column:
    """The record value as the first item of a list, before a closing mark.

    JSON readers stop after the first value and don't look at what follows. In a
    list, a value with anything behind it fails to parse or keeps the mark from
    being the second item.
    """
    wrapped = F.concat(F.lit(f'{{"{_LIST}":['), value, F.lit(f',{{"{_END}":true}}]}}'))
    return F.from_json(wrapped, _WRAPPED, _JSON_OPTIONS)


def _text_fields(kind: T.DataType) -> set[str]:
    """Names of all text fields at any depth of the tweet model."""
    if isinstance(kind, T.ArrayType):
        return _text_fields(kind.elementType)
    if not isinstance(kind, T.StructType):
        return set()
    own = {f.name for f in kind.fields if isinstance(f.dataType, T.StringType)}
    return own.union(*(_text_fields(f.dataType) for f in kind.fields))


def _untyped_text(kind: T.DataType) -> T.DataType:
    """The type with every text field as a variant, which remembers the JSON type it had."""
    if isinstance(kind, T.StringType):
        return T.VariantType()
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_untyped_text(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _untyped_text(f.dataType)) for f in kind.fields])
    return kind


def _holds_no_text(value: Column, kind: T.DataType) -> Column | None:
    """True if a text field of ``kind`` holds a number, boolean, object or array; None if it has no text field."""
    if isinstance(kind, T.StringType):
        return value.isNotNull() & ~F.schema_of_variant(value).isin("STRING", "VOID")
    if isinstance(kind, T.ArrayType):
        if _text_fields(kind) or isinstance(kind.elementType, T.StringType):
            return F.coalesce(F.exists(value, lambda x: _holds_no_text(x, kind.elementType)), F.lit(False))
        return None
    found = None
    for f in kind.fields if isinstance(kind, T.StructType) else ():
        inner = _holds_no_text(value[f.name], f.dataType)
        if inner is not None:
            found = inner if found is None else found | inner
    return found if found is None else F.coalesce(found, F.lit(False))


# A text field's name before something other than a string or null. It may also stand in
# an untyped field, so it only picks the records whose text fields are looked at.
_TEXT_SUSPECT = r'"(?=[a-z_]++"\s*+:\s*+[^"n\s])(?:' + "|".join(sorted(_text_fields(TWEET))) + ')"'
_SUSPECT = "suspect"


def _text_has_other_type(value: Column) -> Column:
    untyped = T.StructType([T.StructField("payload", _untyped_text(TWEET))])
    parsed = F.array(F.from_json(value, untyped, {"allowSingleQuotes": "false"}))  # the lambda binds it, so it is parsed once
    return F.exists(parsed, lambda record: _holds_no_text(record["payload"], TWEET))


def _reject_reason(value: Column, parsed: Column) -> Column:
    """Null for a record that decoded, or ``suspect`` if its text fields must be looked at; otherwise the first reason that applies.

    The decoded test comes first, so good records never reach the costlier
    checks that re-read the JSON.
    """
    items = parsed[_LIST]
    opens = F.ltrim(value, F.lit(_JSON_SPACE)).startswith("{")
    alone = opens & parsed[CORRUPT_COLUMN].isNull() & (F.size(items) == 2) & F.get(items, 1)[_END]
    decoded = alone & F.get(items, 0)["payload"].isNotNull()
    listed = F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":true}}]')))
    is_object = opens & F.coalesce(F.try_variant_get(listed, f"$[1].{_END}", "boolean"), F.lit(False))
    payload = F.try_variant_get(listed, "$[0].payload", "variant")
    payload_is_object = (
        payload.isNotNull()
        & ~F.is_variant_null(payload)
        & F.schema_of_variant(payload).startswith("OBJECT")
    )
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(decoded, F.when(value.rlike(_TEXT_SUSPECT), F.lit(_SUSPECT)))
        .when(~is_object, F.lit("bad_json"))
        .when(~payload_is_object, F.lit("no_payload"))
        .otherwise(F.lit("bad_type"))
    )


def decode_records(records: DataFrame, bare: bool = False) -> DataFrame:
    """Add ``tweet`` (the typed payload, null for a reject) and ``reject_reason``.

    Every input row is kept, so a caller can split good rows and rejects
    without decoding twice. With ``bare`` each value is a tweet without an
    envelope, as a file of single tweets holds them.
    """
    if bare:
        records = records.withColumn(
            "value", F.when(F.col("value").isNotNull(), F.concat(F.lit('{"payload":'), F.col("value"), F.lit("}")))
        )
    # Generators run once per row. Filters on a plain column would be pushed below it and parse again.
    parsed = records.select("*", F.inline(F.array(_parse_wrapped(F.col("value")))))
    reason = _reject_reason(F.col("value"), F.struct(_LIST, CORRUPT_COLUMN))
    judged = parsed.select("*", F.explode(F.array(reason)).alias("reject_reason"))
    judged = judged.withColumn(
        "reject_reason",
        F.when(F.col("reject_reason") != _SUSPECT, F.col("reject_reason"))
        .when(F.col("reject_reason") == _SUSPECT, F.when(_text_has_other_type(F.col("value")), F.lit("bad_type"))),
    )
    tweet = F.when(F.col("reject_reason").isNull(), F.get(_LIST, 0)["payload"])
    return judged.withColumn("tweet", tweet).drop(_LIST, CORRUPT_COLUMN)


def good_tweets(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_records` that decoded."""
    return decoded.filter(F.col("reject_reason").isNull())


def rejects(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_records` that did not decode, with their position, value and reason."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        *POSITION, "value", F.col("reject_reason").alias("reason")
    )


def tweet_fields(decoded: DataFrame, *fields: str) -> DataFrame:
    """Position plus chosen tweet fields (dotted paths allowed, aliased by last segment)."""
    cols = [F.col(f"tweet.{f}").alias(f.replace(".", "_")) for f in fields]
    return good_tweets(decoded).select(*POSITION, *cols)
