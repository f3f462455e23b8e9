"""Binary column helpers: frame headers and the Avro binary encoding.

Everything here is a native Spark expression, so encoding stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def empty_binary() -> Column:
    return F.expr("X''")


def byte_at(value: Column, position: int) -> Column:
    """Unsigned value (0-255) of the byte at 1-based ``position``, null past the end."""
    return F.when(
        F.octet_length(value) >= position,
        F.conv(F.hex(F.substring(value, position, 1)), 16, 10).cast("int"),
    )


def uint32_be(value: Column, position: int) -> Column:
    """Unsigned big-endian 32-bit integer starting at 1-based ``position``."""
    return F.when(
        F.octet_length(value) >= position + 3,
        F.conv(F.hex(F.substring(value, position, 4)), 16, 10).cast("bigint"),
    )


def frame_header(schema_id: int) -> bytes:
    """Marker byte 0x00 followed by the schema id as 4 big-endian bytes."""
    return b"\x00" + int(schema_id).to_bytes(4, "big")


def frame(schema_id: int, body: Column) -> Column:
    """Prefix an encoded body with its frame header."""
    return F.concat(F.lit(bytearray(frame_header(schema_id))), body)


def _single_byte(byte_value: Column) -> Column:
    return F.unhex(F.lpad(F.hex(byte_value), 2, "0"))


def varint(unsigned: Column, max_bytes: int = 5) -> Column:
    """Little-endian base-128 varint of a non-negative long below 2**(7*max_bytes)."""
    parts = []
    for i in range(max_bytes):
        rest = F.shiftright(unsigned, 7 * i)
        group = rest.bitwiseAND(0x7F)
        more = F.shiftright(unsigned, 7 * (i + 1)) > 0
        byte = _single_byte(F.when(more, group.bitwiseOR(0x80)).otherwise(group))
        parts.append(byte if i == 0 else F.when(rest > 0, byte).otherwise(empty_binary()))
    return F.concat(*parts)


def zigzag(value: Column) -> Column:
    """Zig-zag map of a 32-bit int to a non-negative long: 0,-1,1,-2 -> 0,1,2,3."""
    n = value.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def avro_int(value: Column) -> Column:
    return varint(zigzag(value))


def avro_boolean(value: Column) -> Column:
    return F.when(value, F.expr("X'01'")).otherwise(F.expr("X'00'"))


def utf8_bytes(value: Column) -> Column:
    """The UTF-8 bytes of a string; Spark strings are stored as UTF-8, so this is a plain cast."""
    return value.cast("binary")


def avro_string(value: Column) -> Column:
    """UTF-8 byte length as a zig-zag varint, then the bytes."""
    utf8 = utf8_bytes(value)
    return F.concat(varint(F.octet_length(utf8).cast("long") * 2), utf8)


def avro_string_array(values: Column) -> Column:
    """A non-empty list as one block (count, items, end marker); an empty list as 0x00."""
    items = F.aggregate(values, empty_binary(), lambda acc, x: F.concat(acc, avro_string(x)))
    return F.when(F.size(values) == 0, F.expr("X'00'")).otherwise(
        F.concat(varint(F.size(values).cast("long") * 2), items, F.expr("X'00'"))
    )


_ENCODERS = {
    "string": avro_string,
    "int": avro_int,
    "boolean": avro_boolean,
    "array<string>": avro_string_array,
}


def avro_record(fields: list[tuple[str, str]]) -> Column:
    """Encode the named columns, in order, as one Avro binary record body."""
    return F.concat(*[_ENCODERS[kind](F.col(name)) for name, kind in fields])


def lower_hex(value: Column) -> Column:
    return F.lower(F.hex(value))
