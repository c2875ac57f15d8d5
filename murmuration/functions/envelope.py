"""The JSON wire format: serialized tweets and ``{payload, schema}`` envelopes.

An envelope carries one flat row as ``payload`` and a field schema
``{"type":"struct","optional":false,"version":1,"fields":[...]}`` whose field
types are ``string``, ``int64``, ``int32``, ``double`` or ``boolean``.
Everything here is a column expression; the schema literal is constant-folded.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.schemas import TWEET

WIRE_TYPES: dict[type, str] = {
    T.StringType: "string",
    T.LongType: "int64",
    T.IntegerType: "int32",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
}
SPARK_TYPES = {
    "string": T.StringType(),
    "int64": T.LongType(),
    "int32": T.IntegerType(),
    "double": T.DoubleType(),
    "float64": T.DoubleType(),
    "boolean": T.BooleanType(),
}

# A JSON object member whose value is null, in compact JSON text.
_STRING = r'"(?:[^"\\]|\\.)*"'


def _strip_null_members(json_text: Column) -> Column:
    once = F.regexp_replace(json_text, "," + _STRING + ":null(?=[,}])", "")
    once = F.regexp_replace(once, r"\{" + _STRING + ":null,", "{")
    return F.regexp_replace(once, r"\{" + _STRING + r":null\}", "{}")


def _without_nulls(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.VariantType):
        cleaned = F.parse_json(_strip_null_members(F.to_json(c)))
        return F.when(c.isNull() | F.is_variant_null(c), F.lit(None).cast("variant")).otherwise(cleaned)
    if isinstance(dtype, T.StructType):
        rebuilt = F.struct(*[_without_nulls(c[f.name], f.dataType).alias(f.name) for f in dtype.fields])
        return F.when(c.isNotNull(), rebuilt)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.StructType, T.VariantType)):
        return F.transform(c, lambda x: _without_nulls(x, dtype.elementType))
    return c


def serialize_tweet(tweet: Column, schema: T.StructType | None = None) -> Column:
    """A tweet struct as JSON under its wire names, with no null member at any depth.

    Null struct fields are left out by the JSON writer; JSON nulls held inside
    untyped (variant) fields are removed first. Ids stay exact integers.
    """
    schema = schema or TWEET
    return F.to_json(_without_nulls(tweet, schema), {"ignoreNullFields": "true"})


def schema_literal(schema: T.StructType, columns: Sequence[str]) -> Column:
    """The envelope's ``schema`` member for the given columns, in order."""
    fields = []
    for name in columns:
        dtype = schema[name].dataType
        wire = WIRE_TYPES.get(type(dtype))
        if wire is None:
            raise TypeError(f"column {name} has type {dtype.simpleString()}, which the wire format cannot carry")
        fields.append(F.struct(F.lit(name).alias("field"), F.lit(wire).alias("type"), F.lit(True).alias("optional")))
    return F.struct(
        F.lit("struct").alias("type"),
        F.lit(False).alias("optional"),
        F.lit(1).alias("version"),
        F.array(*fields).alias("fields"),
    )


def envelope(df: DataFrame, columns: Sequence[str]) -> Column:
    """One-line JSON ``{"payload":{...},"schema":{...}}`` with nulls written as JSON null."""
    payload = F.struct(*[F.col(c) for c in columns])
    return F.to_json(
        F.struct(payload.alias("payload"), schema_literal(df.schema, columns).alias("schema")),
        {"ignoreNullFields": "false"},
    )


def encode_envelope(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key columns plus ``value``: every non-key column, in table order, as an envelope."""
    columns = [c for c in df.columns if c not in key]
    return df.select(*key, envelope(df, columns).alias("value"))


def json_key(columns: Sequence[str]) -> Column:
    """Compact JSON object of the key columns, for a message key."""
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


_CARRIED_SCHEMA = T.StructType([
    T.StructField("payload", T.VariantType()),
    T.StructField("schema", T.StructType([
        T.StructField("fields", T.ArrayType(T.StructType([
            T.StructField("field", T.StringType()),
            T.StructField("type", T.StringType()),
        ]))),
    ])),
])


# What parsing adds to a message.
PARSED = ("_payload", "_fields", "reject_reason")


def parse_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``_payload`` (variant), ``_fields`` (the carried field list as JSON text) and ``reject_reason``.

    Messages that have these columns are returned as they are, so a caller who
    decodes them in parts can parse them all first and keep the result.
    """
    if set(PARSED) <= set(messages.columns):
        return messages
    parsed = F.from_json(F.col(value_col), _CARRIED_SCHEMA)
    out = messages.withColumn("_m", parsed)
    payload = F.col("_m.payload")
    good_payload = payload.isNotNull() & ~F.is_variant_null(payload) & F.schema_of_variant(payload).startswith("OBJECT")
    reason = (
        F.when(F.col(value_col).isNull(), F.lit("null_value"))
        .when(F.try_parse_json(F.col(value_col)).isNull(), F.lit("bad_json"))
        .when(~good_payload, F.lit("no_payload"))
        .when(F.col("_m.schema.fields").isNull(), F.lit("no_schema"))
    )
    return out.select(
        *messages.columns,
        payload.alias("_payload"),
        F.to_json(F.col("_m.schema.fields")).alias("_fields"),
        reason.alias("reject_reason"),
    )


def carried_schemas(parsed: DataFrame, limit: int = 1000) -> list[list[tuple[str, str]]]:
    """The distinct field lists messages carry; one per output table version, so few."""
    rows = (
        parsed.filter(F.col("reject_reason").isNull())
        .select(F.col("_fields").alias("f"))
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise ValueError(f"messages carry more than {limit} distinct schemas")
    return [[(f["field"], f["type"]) for f in json.loads(r.f)] for r in rows]


def decode_payloads(parsed: DataFrame, fields: list[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Typed rows of the messages carrying exactly this field list."""
    wanted = F.to_json(F.array(*[
        F.struct(F.lit(n).alias("field"), F.lit(t).alias("type")) for n, t in fields
    ]))
    chosen = parsed.filter(F.col("reject_reason").isNull() & (F.col("_fields") == wanted))
    cols = []
    for name, wire in fields:
        dtype = SPARK_TYPES.get(wire)
        if dtype is None:
            raise TypeError(f"field {name} has wire type {wire}, which has no table type")
        path = "$['" + name.replace("'", "\\'") + "']"
        cols.append(F.try_variant_get(F.col("_payload"), path, dtype.simpleString()).alias(name))
    return chosen.select(*keep, *cols)


def decode_envelope(messages: DataFrame, value_col: str = "value", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``(rows, rejects)``: payloads typed by the schema each message carries.

    Messages are grouped by their distinct carried schema (a handful), each
    group is typed with its own schema, and the groups are unioned by name.
    """
    parsed = parse_messages(messages, value_col)
    own = [c for c in messages.columns if c not in PARSED]
    rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(*own, "reject_reason")
    typed = [decode_payloads(parsed, fields, keep) for fields in carried_schemas(parsed)]
    if not typed:
        empty = parsed.limit(0).select(*keep)
        return empty, rejects
    rows = typed[0]
    for more in typed[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    return rows, rejects
