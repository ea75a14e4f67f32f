"""Framed Avro records on the wire: writer-schema resolution, decoding into
typed columns, corruption reasons and encoding.

Writer schemas come from the registry table. It is a small catalogue (one row
per schema version), so it is read once on the driver to build one decoding
expression chain per writer schema; the records themselves never leave the
executors. Fields are matched to the reader record by name, so reordered and
extra writer fields are handled; an extra field is decoded and dropped.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import avro
from tidemark.session import ship_package
from tidemark.sources.logs import BOOKS_TOPIC, COUNTS_TOPIC, ORDERS_TOPIC

# Reader records per topic: (field name, avro type) in reader order.
BOOK_READER = [("book_id", "string"), ("book_title", "string")]
ORDER_READER = [("order_id", "string"), ("book_id", "string"), ("quantity", "int"), ("card_number", "string")]
COUNT_READER = [("book_id", "string"), ("book_title", "string"), ("total", "int")]
READERS = {BOOKS_TOPIC: BOOK_READER, ORDERS_TOPIC: ORDER_READER, COUNTS_TOPIC: COUNT_READER}
RECORD_NAMES = {BOOKS_TOPIC: "Book", ORDERS_TOPIC: "Order", COUNTS_TOPIC: "Count"}

# Writer schema ids this library publishes with.
BOOK_V1_ID = 1
ORDER_V1_ID = 2
COUNT_V1_ID = 3

CORRUPT_REASONS = ["empty", "short", "magic", "unknown_schema", "mismatch", "body"]


@dataclass(frozen=True)
class WriterSchema:
    schema_id: int
    subject: str
    version: int
    fields: tuple[tuple[str, str], ...]

    def compatible_with(self, reader: list[tuple[str, str]]) -> bool:
        have = dict(self.fields)
        return all(have.get(name) == typ for name, typ in reader)


def _field_type(t) -> str:
    if isinstance(t, str):
        return t
    if isinstance(t, dict):
        return str(t.get("type"))
    return json.dumps(t)


def parse_schema(schema_id: int, subject: str, version: int, text: str) -> WriterSchema:
    doc = json.loads(text)
    fields = tuple((f["name"], _field_type(f["type"])) for f in doc.get("fields", []))
    return WriterSchema(schema_id, subject, version, fields)


def load_registry(registry: DataFrame) -> dict[int, WriterSchema]:
    """Read the registry catalogue, which has one row per published schema version."""
    rows = registry.select("schema_id", "subject", "version", "schema").collect()
    return {r.schema_id: parse_schema(r.schema_id, r.subject, r.version, r.schema) for r in rows}


def _col_name(sid: int, name: str) -> str:
    return f"_w{sid}_{name}"


def _decoded_fields(schemas: list[WriterSchema]) -> list[tuple[str, str]]:
    cols = []
    for s in schemas:
        cols += [(_col_name(s.schema_id, name), typ) for name, typ in s.fields]
        cols.append((f"_w{s.schema_id}__ok", "ok"))
    return cols


def decode_bodies(df: DataFrame, registry: dict[int, WriterSchema], value: str = "value") -> DataFrame:
    """Decode each framed value with its writer schema.

    Adds ``_sid`` (the header's schema id, from built-in expressions),
    ``_w{sid}_{field}`` for every field of every writer schema (null unless the
    row uses that schema) and ``_w{sid}__ok`` (the body decoded in full).

    The body is a sequence of variable-length fields, each starting where the
    previous one ends, which SQL expressions can only express as a chain that
    Catalyst re-inlines. It is decoded instead in ``mapInArrow``, field by field
    for a whole Arrow batch at once: no shuffle, columnar transfer, one pass.
    """
    ship_package(df.sparkSession)
    df = df.withColumn("_sid", avro.header_schema_id(F.col(value)))
    schemas = sorted(registry.values(), key=lambda s: s.schema_id)
    extra = _decoded_fields(schemas)
    types = {"int": T.IntegerType(), "ok": T.BooleanType()}
    out_schema = T.StructType([*df.schema.fields, *(T.StructField(n, types.get(t, T.StringType())) for n, t in extra)])

    def decode(batches):
        for batch in batches:
            ids = batch["_sid"]
            columns = []
            for s in schemas:
                own = pc.fill_null(pc.equal(ids, s.schema_id), False)
                whole, fields = avro.decode_bodies(batch[value].filter(own), [t for _, t in s.fields])
                decoded = own.to_numpy(zero_copy_only=False).copy()
                decoded[decoded] = whole
                # Back from the rows that decoded to all rows of the batch.
                place = pa.array(np.cumsum(decoded) - 1, pa.int64(), mask=~decoded)
                columns += [*(field.take(place) for field in fields), pa.array(decoded)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], out_schema.names)

    return df.mapInArrow(decode, out_schema)


def reader_field(registry: dict[int, WriterSchema], reader: list[tuple[str, str]], name: str) -> Column:
    """The reader field ``name`` taken by name from whichever writer schema the row uses."""
    typ = dict(reader)[name]
    expr = None
    for s in sorted(registry.values(), key=lambda s: s.schema_id):
        if not s.compatible_with(reader):
            continue
        branch = F.col(_col_name(s.schema_id, name))
        expr = F.when(F.col("_sid") == s.schema_id, branch) if expr is None else \
            expr.when(F.col("_sid") == s.schema_id, branch)
    spark_type = "string" if typ == "string" else "int"
    return (expr if expr is not None else F.lit(None)).cast(spark_type)


def corrupt_reason(registry: dict[int, WriterSchema], reader: list[tuple[str, str]],
                   value: str = "value") -> Column:
    """The first failing check for a non-null value, or null when it decodes."""
    v = F.col(value)
    known = [s.schema_id for s in registry.values()]
    compatible = [s.schema_id for s in registry.values() if s.compatible_with(reader)]
    body_ok = F.lit(False)
    for sid in compatible:
        body_ok = F.when(F.col("_sid") == sid, F.col(f"_w{sid}__ok")).otherwise(body_ok)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.octet_length(v) == 0, "empty")
        .when(F.octet_length(v) < 5, "short")
        .when(F.substring(v, 1, 1) != F.unhex(F.lit("00")), "magic")
        .when(~F.col("_sid").isin(known) if known else F.lit(True), "unknown_schema")
        .when(~F.col("_sid").isin(compatible) if compatible else F.lit(True), "mismatch")
        .when(~body_ok, "body")
    )


def corrupt_reason_by_topic(registry: dict[int, WriterSchema], value: str = "value") -> Column:
    """``corrupt_reason`` with the reader picked by the row's topic."""
    expr = None
    for topic, reader in READERS.items():
        r = corrupt_reason(registry, reader, value)
        expr = F.when(F.col("topic") == topic, r) if expr is None else expr.when(F.col("topic") == topic, r)
    return expr


def fail_on(condition: Column, message: Column) -> Column:
    """A filter predicate that raises ``message`` for rows meeting ``condition``.

    Used as a filter, not a projected column: Catalyst prunes an unused column,
    but it never drops a filter.
    """
    return F.when(condition, F.raise_error(message)).otherwise(F.lit(True))


def record_name() -> Column:
    """topic/partition/offset of the current row, for error messages."""
    return F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def decode_topic(envelopes: DataFrame, registry: dict[int, WriterSchema], topic: str,
                 allow_tombstones: bool = True) -> DataFrame:
    """Typed rows of one topic; any corrupt value (or a tombstone where none is
    allowed) makes the job fail, naming the record.

    Output: partition, offset, timestamp, key (UTF-8 text), deleted, schema_id
    and the reader fields.
    """
    reader = READERS[topic]
    df = envelopes.where(F.col("topic") == topic)
    readable = {sid: s for sid, s in registry.items() if s.compatible_with(reader)}
    df = decode_bodies(df, readable)
    reason = corrupt_reason(registry, reader)
    bad = reason.isNotNull()
    if not allow_tombstones:
        bad = bad | F.col("value").isNull()
        reason = F.coalesce(reason, F.lit("tombstone"))
    msg = F.concat(F.lit("corrupt record "), record_name(), F.lit(": "), reason)
    # Guard the key and fields as well as filtering: a predicate Spark infers
    # later (say isnotnull on a join key) may be evaluated before this filter.
    df = df.withColumn("_bad", bad).where(fail_on(F.col("_bad"), msg))
    deleted = F.col("value").isNull()

    def guard(c):
        return F.when(F.col("_bad"), F.raise_error(msg)).otherwise(c)

    cols = [
        F.col("topic"), F.col("partition"), F.col("offset"), F.col("timestamp"),
        guard(F.col("key").cast("string")).alias("key"),
        deleted.alias("deleted"),
        F.when(~deleted, F.col("_sid")).alias("schema_id"),
    ]
    cols += [guard(F.when(~deleted, reader_field(registry, reader, name))).alias(name) for name, _ in reader]
    return df.select(*cols)


def registry_frame(spark: SparkSession, registry: dict[int, WriterSchema]) -> DataFrame:
    """The catalogue as a small DataFrame with per-reader compatibility flags."""
    rows = [
        (s.schema_id, s.subject, s.version,
         s.compatible_with(BOOK_READER), s.compatible_with(ORDER_READER), s.compatible_with(COUNT_READER))
        for s in registry.values()
    ]
    schema = ("schema_id INT, subject STRING, version INT, "
              "book_ok BOOLEAN, order_ok BOOLEAN, count_ok BOOLEAN")
    return spark.createDataFrame(rows, schema)


def encode_book(book_id: Column, book_title: Column) -> Column:
    return avro.frame(BOOK_V1_ID, avro.record_bytes([("string", book_id), ("string", book_title)]))


def encode_order(order_id: Column, book_id: Column, quantity: Column, card: Column) -> Column:
    return avro.frame(ORDER_V1_ID, avro.record_bytes(
        [("string", order_id), ("string", book_id), ("int", quantity), ("string", card)]))


def encode_count(book_id: Column, book_title: Column, total_int: Column) -> Column:
    return avro.frame(COUNT_V1_ID, avro.record_bytes(
        [("string", book_id), ("string", book_title), ("int", total_int)]))


def utf8_key(key: Column) -> Column:
    """Record key as UTF-8 bytes; null stays null."""
    return F.encode(key, "UTF-8")
