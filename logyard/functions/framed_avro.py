"""Records in Avro binary form, framed with the number of the schema that wrote them.

A framed value is one zero byte, the schema's number as four bytes (big-endian), then the record.
Spark's own Avro functions take one schema for a whole column and an extra package; here each
value is read with the schema it names.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from typing import Any

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


class Reader:
    """Reads values of Avro types from bytes, one after another."""

    def __init__(self, data: bytes, at: int = 0):
        self.data, self.at = data, at

    def take(self, n: int) -> bytes:
        if n < 0 or self.at + n > len(self.data):
            raise ValueError("the value is cut short")
        self.at += n
        return self.data[self.at - n : self.at]

    def long(self) -> int:
        raw = shift = 0
        while True:
            byte = self.take(1)[0]
            raw |= (byte & 0x7F) << shift
            shift += 7
            if raw >> 64:
                raise ValueError("the number has more than 64 bits")
            if byte < 0x80:
                return raw >> 1 ^ -(raw & 1)

    def items(self, kind: Any) -> list:
        out: list = []
        while count := self.long():
            if count < 0:  # a negative count is followed by the block's size in bytes
                count = -count
                self.long()
            out += [self.value(kind) for _ in range(count)]
        return out

    def value(self, kind: Any) -> Any:
        if isinstance(kind, list):
            branch = self.long()
            if not 0 <= branch < len(kind):
                raise ValueError("no such branch of the union")
            return self.value(kind[branch])
        name, logical = (kind["type"], kind.get("logicalType")) if isinstance(kind, dict) else (kind, None)
        match name:
            case "null":
                return None
            case "boolean":
                return self.take(1) != b"\0"
            case "int" | "long":
                n = self.long()
                if name == "int" and not -(1 << 31) <= n < 1 << 31:
                    raise ValueError("the number has more than 32 bits")
                return EPOCH + dt.timedelta(microseconds=n) if logical == "timestamp-micros" else n
            case "string":
                return self.take(self.long()).decode()
            case "bytes":
                raw = self.take(self.long())
                if logical != "decimal":
                    return raw
                unscaled = int.from_bytes(raw, signed=True)
                if abs(unscaled) >= 10 ** kind["precision"]:
                    raise ValueError("the number has more digits than its type")
                return Decimal((unscaled < 0, tuple(map(int, str(abs(unscaled)))), -kind.get("scale", 0)))
            case "enum":
                return kind["symbols"][self.long()]
            case "array":
                return self.items(kind["items"])
            case "record":
                return {f["name"]: self.value(f["type"]) for f in kind["fields"]}
        raise ValueError(f"Avro type {name!r} isn't supported")


def parse_schemas(schemas: dict[int, str]) -> dict[int, Any]:
    return {number: json.loads(text) for number, text in schemas.items()}


def read_framed(value: bytes, schemas: dict[int, Any]) -> dict | None:
    """The record as a dictionary, or None if the value can't be read: another first byte, a number
    without a schema, too few or too many bytes, or contents that don't fit."""
    schema = schemas.get(int.from_bytes(value[1:5])) if len(value) >= 5 and value[0] == 0 else None
    if schema is None:
        return None
    reader = Reader(value, 5)
    try:
        record = reader.value(schema)
    except (ValueError, IndexError, OverflowError):
        return None
    return record if reader.at == len(value) else None
