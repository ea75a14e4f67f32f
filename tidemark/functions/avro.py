"""The Avro binary encoding of flat records of ``string`` and ``int`` fields.

An int is a zigzag varint: 7 bits per byte, low group first, the high bit set
on every byte but the last. A string is its UTF-8 byte length as such a varint,
then the bytes. A framed value is byte 0x00, a 4-byte big-endian schema id,
then the body.

Encoding and the frame header are built-in column expressions, so they stay
inside whole-stage code generation. A body is a chain of variable-length
fields, each starting where the previous one ends; ``decode_bodies`` reads each
field for a whole Arrow batch of records at once, inside ``mapInArrow`` tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_VARINT_BYTES = 5
HEADER_BYTES = 5


# ---------------------------------------------------------------- encoding


def _varint_bytes(z: Column) -> Column:
    """Binary varint of a non-negative long below 2^35."""
    parts = []
    for i in range(MAX_VARINT_BYTES):
        group = F.shiftright(z, 7 * i).bitwiseAND(127)
        more = F.shiftright(z, 7 * (i + 1)) > 0
        byte = F.when(more, group.bitwiseOR(128)).otherwise(group)
        text = F.lpad(F.hex(byte), 2, "0")
        parts.append(text if i == 0 else F.when(F.shiftright(z, 7 * i) > 0, text).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def int_bytes(n: Column) -> Column:
    """Avro ``int``: zigzag varint of a 32-bit value."""
    v = n.cast("long")
    z = F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 31))
    return _varint_bytes(z)


def string_bytes(s: Column) -> Column:
    """Avro ``string``: varint byte length, then the UTF-8 bytes, exactly as stored."""
    raw = F.encode(s, "UTF-8")
    return F.concat(_varint_bytes(F.octet_length(raw).cast("long") * 2), raw)


def frame(schema_id: int, body: Column) -> Column:
    """Byte 0x00, the schema id as 4 big-endian bytes, then the body."""
    header = F.unhex(F.lit("00" + format(schema_id, "08X")))
    return F.concat(header, body)


def record_bytes(fields: list[tuple[str, Column]]) -> Column:
    """Body of a record from (avro type, column) pairs in writer field order."""
    parts = [string_bytes(c) if t == "string" else int_bytes(c) for t, c in fields]
    return F.concat(*parts)


# ---------------------------------------------------------------- decoding


def header_schema_id(value: Column) -> Column:
    """Bytes 1 to 4 as a big-endian signed int when the value is framed, else null."""
    framed = (F.octet_length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    return F.when(framed, F.when(unsigned < 1 << 31, unsigned).otherwise(unsigned - (1 << 32)).cast("int"))


def read_varints(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The varints of ``data`` that begin at the places ``at``: their raw values, the places after
    them, and whether each ends before ``end`` and within five bytes."""
    raw, after = np.zeros(len(at), np.int64), at.copy()
    unfinished, complete = np.ones(len(at), bool), np.zeros(len(at), bool)
    for i in range(MAX_VARINT_BYTES):
        unfinished &= after < end
        byte = np.zeros(len(at), np.int64)
        byte[unfinished] = data[after[unfinished]]
        raw |= (byte & 0x7F) << (7 * i)
        after += unfinished
        complete |= unfinished & (byte < 0x80)
        unfinished &= byte >= 0x80
    return raw, after, complete


def slices(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    """The texts of ``length`` bytes from ``start`` on; bytes that are not UTF-8 become U+FFFD."""
    bounds = np.concatenate([[0], np.cumsum(length)])
    joined = data[np.repeat(start - bounds[:-1], length) + np.arange(bounds[-1])]
    found = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(joined)])
    try:
        return found.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([v.decode("utf-8", errors="replace") for v in found.to_pylist()], pa.string())


def decode_bodies(values: pa.Array, types: list[str]) -> tuple[np.ndarray, list[pa.Array]]:
    """The fields of framed Avro records that share a writer schema, read field by field for all at once.

    Returns which records decode in full, and per field an array of the values of those. Ints wrap into 32 bits.
    """
    if not len(values):
        return np.zeros(0, bool), [pa.array([], pa.int32() if kind == "int" else pa.string()) for kind in types]
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    at, end = bounds[:-1] + HEADER_BYTES, bounds[1:]
    whole, fields = np.ones(len(values), bool), []
    for kind in types:
        if kind not in ("string", "int"):
            whole[:] = False
        raw, at, complete = read_varints(data, at, end)
        number = (raw >> 1) ^ -(raw & 1)
        whole &= complete
        if kind == "string":
            whole &= (number >= 0) & (at + number <= end)
            number = np.where(whole, number, 0)
        fields.append((kind, at, number))
        if kind == "string":
            at = at + number
    return whole, [pa.array(number[whole].astype(np.int32)) if kind == "int" else slices(data, at[whole], number[whole])
                   for kind, at, number in fields]
