"""Reading Avro binary records with native Spark expressions.

Fields have no fixed places: each starts where the one before it ends.  So a record is read in two
steps.  ``find_fields`` walks over it once and notes where each field's text lies, or its number;
``field_value`` then takes the fields that a query needs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, functions as F

# Names and types in record order.  A type that may also be null has a question mark: "?string" if
# null is the first branch of its union, "string?" if it is the second.
Fields = Sequence[tuple[str, str]]

SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint", "boolean": "boolean", "array<string>": "array<string>"}

# Hexadecimal digits of a varint: bytes of 0x80 and above, then one below; 64 bits at most.
_VARINT = r"^(?:(?:[89A-F].){0,8}[0-7].|(?:[89A-F].){9}0[01])"
_PARTS = "array<struct<start:int,size:int>>"
_FIELDS = f"array<struct<number:bigint,parts:{_PARTS}>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _read_long(data: Column, at: Column, longest: int = 10) -> Column:
    """The zig-zag varint at ``at`` and the place after it, or null."""
    def number(digits: Column) -> Column:
        group = lambda i: F.conv(F.substring(digits, i, F.lit(2)), 16, 10).cast("bigint").bitwiseAND(_long(127))
        several = F.aggregate(F.sequence(F.length(digits) - 1, F.lit(1), F.lit(-2)), _long(0),
                              lambda bits, i: F.shiftleft(bits, 7).bitwiseOR(group(i)))
        bits = F.when(F.length(digits) == 2, group(F.lit(1))).otherwise(several)
        return F.when(digits != "", F.struct(bits.alias("bits"), (at + F.shiftright(F.length(digits), 1)).alias("at")))

    found = _let(F.regexp_extract(F.hex(F.substring(data, at + 1, F.lit(longest))), _VARINT, 0), number)
    return _let(found, lambda n: F.when(n.isNotNull(), F.struct(
        F.shiftrightunsigned(n["bits"], 1).bitwiseXOR(-n["bits"].bitwiseAND(_long(1))).alias("value"), n["at"].alias("at"))))


def _field(at: Column, number: Column | None = None, parts: Column | None = None) -> Column:
    none = F.lit(None)
    return F.struct(at.alias("at"), (none if number is None else number).cast("bigint").alias("number"),
                    (none if parts is None else parts).cast(_PARTS).alias("parts"))


def _text_after(data: Column, n: Column) -> Column:
    """The field of a text of ``n.value`` bytes from ``n.at``, or null if it is cut off or not UTF-8."""
    size = n["value"].cast("int")
    text = F.substring(data, n["at"] + 1, size).cast("string")
    return F.when(n["value"].between(_long(0), F.octet_length(data) - n["at"]), F.when(
        F.is_valid_utf8(text), _field(n["at"] + size, parts=F.array(F.struct(n["at"].alias("start"), size.alias("size"))))))


def _read_texts(data: Column, at: Column) -> Column:
    """Blocks of strings up to an empty block.  Each step reads a number, and the string that it announces."""
    state = lambda at, left, parts: F.struct(at.alias("at"), left.cast("bigint").alias("left"), parts.alias("parts"))
    rest, done = F.octet_length(data) - at, _long(-1)

    def step(s: Column, _: Column) -> Column:
        def follow(n: Column) -> Column:
            text = _let(_text_after(data, n), lambda t: F.when(
                t.isNotNull(), state(t["at"], s["left"] - 1, F.concat(s["parts"], t["parts"]))))
            sized = _let(_read_long(data, n["at"]), lambda size: F.when(
                size["value"] >= 0, state(size["at"], -n["value"], s["parts"])))
            return (F.when(s["left"] > 0, text)
                    .when(n["value"] == 0, state(n["at"], done, s["parts"]))
                    .when(n["value"].between(_long(1), rest), state(n["at"], n["value"], s["parts"]))
                    .when(n["value"].between(-rest, _long(-1)), sized))
        return F.when(s["left"] == done, s).otherwise(_let(_read_long(data, s["at"]), follow))

    blocks = F.aggregate(F.sequence(F.lit(1), rest), state(at, _long(0), F.array().cast(_PARTS)), step)
    return F.when(rest > 0, _let(blocks, lambda s: F.when(s["left"] == done, _field(s["at"], parts=s["parts"]))))


def _read_field(data: Column, at: Column, kind: Column, kinds: set[str]) -> Column:
    byte = F.hex(F.substring(data, at + 1, F.lit(1)))
    readers = {
        "string": lambda: _let(_read_long(data, at), lambda n: _text_after(data, n)),
        "int": lambda: _let(_read_long(data, at, 5), lambda n: F.when(
            n["value"].between(_long(-(2**31)), _long(2**31 - 1)), _field(n["at"], n["value"]))),
        "long": lambda: _let(_read_long(data, at), lambda n: F.when(n.isNotNull(), _field(n["at"], n["value"]))),
        "boolean": lambda: F.when(byte.isin("00", "01"), _field(at + 1, byte.cast("int"))),
        "array<string>": lambda: _read_texts(data, at),
    }
    return F.coalesce(*[F.when(kind == k, readers[k]()) for k in SPARK_TYPES if k in kinds])


def find_fields(data: Column, start: int, schema_id: Column, schemas: Mapping[int, Fields]) -> Column:
    """Where the fields of the record lie that fills ``data`` from byte ``start`` to its end.

    ``schema_id`` says which of ``schemas`` it was written with.  Null if that is none of them, or
    if the bytes aren't exactly one such record.
    """
    kinds = {kind for fields in schemas.values() for _, kind in fields}
    optional = any("?" in kind for kind in kinds)
    plain = {kind.strip("?") for kind in kinds}
    state = lambda at, fields: F.struct(at.alias("at"), fields.cast(_FIELDS).alias("fields"))

    def read(at: Column, kind: Column) -> Column:
        if not optional:
            return _read_field(data, at, kind, plain)
        null = F.when(F.startswith(kind, F.lit("?")), 0).otherwise(1)
        union = _let(_read_long(data, at), lambda n: (
            F.when(n["value"] == null, F.struct(n["at"].alias("at"), F.lit(True).alias("null")))
            .when(n["value"] == 1 - null, F.struct(n["at"].alias("at"), F.lit(False).alias("null")))))
        first = F.when(F.contains(kind, F.lit("?")), union).otherwise(F.struct(at.alias("at"), F.lit(False).alias("null")))
        return _let(first, lambda p: F.when(p["null"], _field(p["at"])).otherwise(
            _read_field(data, p["at"], F.replace(kind, F.lit("?"), F.lit("")), plain)))

    def step(s: Column, kind: Column) -> Column:
        return F.when(s.isNotNull(), _let(read(s["at"], kind), lambda f: F.when(f.isNotNull(), state(
            f["at"], F.concat(s["fields"], F.array(F.struct(f["number"].alias("number"), f["parts"].alias("parts"))))))))

    order = F.coalesce(*[F.when(schema_id == i, F.array(*[F.lit(kind) for _, kind in fields])) for i, fields in schemas.items()])
    record = F.aggregate(order, state(F.lit(start), F.array()), step)
    return _let(record, lambda s: F.when(s["at"] == F.octet_length(data), s["fields"]))


def field_value(data: Column, found: Column, schema_id: Column, schemas: Mapping[int, Fields], name: str, kind: str) -> Column:
    """The value of field ``name`` of type ``kind`` in a record whose fields were ``found``; null if its schema lacks it."""
    text = lambda part: F.substring(data, part["start"] + 1, part["size"]).cast("string")
    values = []
    for i, fields in schemas.items():
        for place, (other, written) in enumerate(fields):
            if other != name:
                continue
            if written.strip("?") != kind:
                raise ValueError(f"field {name} of schema {i} is of type {written}, not {kind}")
            field = found[place]
            value = {"string": lambda: text(field["parts"][0]), "array<string>": lambda: F.transform(field["parts"], text)}.get(
                kind, lambda: field["number"].cast(SPARK_TYPES[kind]))()
            values.append((place, i, value))
    out = F.lit(None).cast(SPARK_TYPES[kind])
    for place in {p for p, _, _ in values}:
        ids = [i for p, i, _ in values if p == place]
        out = F.when(found.isNotNull() & schema_id.isin(ids), next(v for p, _, v in values if p == place)).otherwise(out)
    return out


def parse_schema(text: str) -> list[tuple[str, str]]:
    """The fields of an Avro record schema in JSON: strings, ints, longs, booleans and arrays of strings, or null."""
    def kind(t: str | dict | list) -> str:
        if isinstance(t, list) and len(t) == 2 and "null" in t:
            return "?" + kind(t[1]) if t[0] == "null" else kind(t[0]) + "?"
        if isinstance(t, dict):
            t = f"array<{kind(t['items'])}>" if t["type"] == "array" else kind(t["type"])
        if t not in SPARK_TYPES:
            raise ValueError(f"no reader for Avro type {t}")
        return t

    return [(f["name"], kind(f["type"])) for f in json.loads(text)["fields"]]
