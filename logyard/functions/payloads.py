"""Typed decoding of record payloads with a declared schema.

A keyed topic usually carries one payload shape. Declaring it once turns the value bytes into
typed columns with built-in expressions, so decoding runs inside the scan's generated code and
never leaves the JVM. Three formats:

- ``json``: text JSON objects (``from_json`` in permissive mode);
- ``delimited``: one text line of fields split by a separator, each cast to its declared type;
- ``avro``: binary Avro datums (``from_avro``), which needs Spark's ``spark-avro`` package on the
  session's class path; Spark raises a clear error where it is not loaded.

Each decoder returns a struct with the declared fields plus ``_malformed`` (true when the
payload could not be decoded whole: not parseable, wrong field count, a value that does not
fit its type). A null payload gives a null struct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logyard.functions.codec import decode_utf8

FORMATS = ("json", "delimited", "avro")
_BAD = "_bad_payload"


def as_struct(schema: str | T.StructType) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    parsed = T._parse_datatype_string(schema)
    if not isinstance(parsed, T.StructType):
        raise ValueError(f"a payload schema must be a struct, got {schema!r}")
    return parsed


def decode_json(value: Column, schema: T.StructType) -> Column:
    """JSON text to a struct. Fields that do not fit their type become null (the others are
    kept) and mark the row malformed, as does text that is not a JSON object."""
    with_bad = T.StructType(list(schema.fields) + [T.StructField(_BAD, T.StringType())])
    text = decode_utf8(value)
    parsed = F.from_json(text, with_bad, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _BAD})
    malformed = parsed.isNull() | parsed[_BAD].isNotNull()
    return F.when(
        value.isNotNull(),
        F.struct(*[parsed[f.name].alias(f.name) for f in schema.fields], malformed.alias("_malformed")),
    )


def decode_delimited(value: Column, schema: T.StructType, sep: str) -> Column:
    """One line of ``sep``-separated fields, in schema order, each cast to its type. A wrong
    number of fields or a field that does not cast marks the row malformed; empty text is a
    null field."""
    parts = F.split(decode_utf8(value), _literal_pattern(sep), -1)
    fields, bad = [], F.size(parts) != F.lit(len(schema.fields))
    for i, f in enumerate(schema.fields):
        raw = F.try_element_at(parts, F.lit(i + 1))
        raw = F.when(raw != F.lit(""), raw)
        typed = raw.try_cast(f.dataType)
        fields.append(typed.alias(f.name))
        bad = bad | (raw.isNotNull() & typed.isNull())
    return F.when(value.isNotNull(), F.struct(*fields, bad.alias("_malformed")))


def decode_avro(value: Column, avro_schema: str) -> Column:
    """Binary Avro datums (in the writer's schema, given as JSON) to a struct; a datum that
    does not decode is a null struct and marks the row malformed."""
    from pyspark.sql.avro.functions import from_avro

    parsed = from_avro(value, avro_schema, {"mode": "PERMISSIVE"})
    return F.when(value.isNotNull(), F.struct(parsed.alias("_v"), parsed.isNull().alias("_malformed")))


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)


def decode_payload(value: Column, schema: str | T.StructType, fmt: str = "json", sep: str = ",") -> Column:
    """The payload as a struct of the declared fields plus ``_malformed``. For ``avro`` the
    schema is the Avro writer's schema in JSON and the fields sit under ``_v``."""
    if fmt == "json":
        return decode_json(value, as_struct(schema))
    if fmt == "delimited":
        return decode_delimited(value, as_struct(schema), sep)
    if fmt == "avro":
        if not isinstance(schema, str):
            raise ValueError("an Avro payload needs the writer's schema as JSON text")
        return decode_avro(value, schema)
    raise ValueError(f"unknown payload format {fmt!r}; expected one of {FORMATS}")
