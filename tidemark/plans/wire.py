"""Jobs over raw envelopes: decode, encode, schema usage, corruption reports,
the totals computed straight from the wire, and consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.avro import header_schema_id
from tidemark.functions.scalars import wrap_int32
from tidemark.operators import wire
from tidemark.operators.changelog import live_books
from tidemark.operators.records import distinct_records, require_values
from tidemark.plans.totals import BOOK_TOTALS_SQL, book_totals, join_totals, units_per_book
from tidemark.session import new_run_dir
from tidemark.sources import logs

# ---------------------------------------------------------------- decoding


def _registry(spark: SparkSession, tables_dir: str) -> dict[int, wire.WriterSchema]:
    return wire.load_registry(logs.registry_schemas(spark, tables_dir))


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(logs.topic_records(spark, tables_dir))


def decode_book_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw books topic; a corrupt value fails the job."""
    df = wire.decode_topic(_envelopes(spark, tables_dir), _registry(spark, tables_dir), logs.BOOKS_TOPIC)
    return df.drop("topic")


def decode_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw orders topic; a corrupt or null value fails the job."""
    df = wire.decode_topic(_envelopes(spark, tables_dir), _registry(spark, tables_dir), logs.ORDERS_TOPIC,
                           allow_tombstones=False)
    return df.drop("topic", "deleted")


def decode_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the raw counts topic, tombstones kept as deletes; a corrupt value fails the job."""
    df = wire.decode_topic(_envelopes(spark, tables_dir), _registry(spark, tables_dir), logs.COUNTS_TOPIC)
    return df.drop("topic")


def corrupt_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw envelope whose value does not decode as its topic's record, with the reason."""
    reg = _registry(spark, tables_dir)
    df = wire.decode_bodies(_envelopes(spark, tables_dir).where(F.col("value").isNotNull()), reg)
    return df.select("topic", "partition", "offset", "timestamp",
                     wire.corrupt_reason_by_topic(reg).alias("reason")).where(F.col("reason").isNotNull())


def write_corrupt_quarantine(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """The corrupt envelopes themselves, with their reason, partitioned by topic."""
    reg = _registry(spark, tables_dir)
    env = _envelopes(spark, tables_dir).where(F.col("value").isNotNull())
    df = wire.decode_bodies(env, reg).withColumn("reason", wire.corrupt_reason_by_topic(reg))
    df.where(F.col("reason").isNotNull()).select(*env.columns, "reason") \
        .write.mode("overwrite").partitionBy("topic").parquet(out_path)


def resolve_writer_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per framed envelope: its writer schema id, subject, version and whether
    the topic's reader record can read it."""
    reg = _registry(spark, tables_dir)
    env = _envelopes(spark, tables_dir).where(F.col("value").isNotNull())
    framed = env.select("topic", "partition", "offset", header_schema_id(F.col("value")).alias("schema_id"))
    catalog = F.broadcast(wire.registry_frame(spark, reg))
    j = framed.join(catalog, "schema_id", "left")
    compatible = (F.when(F.col("topic") == logs.BOOKS_TOPIC, F.col("book_ok"))
                  .when(F.col("topic") == logs.ORDERS_TOPIC, F.col("order_ok"))
                  .when(F.col("topic") == logs.COUNTS_TOPIC, F.col("count_ok")))
    return j.select("topic", "partition", "offset", "schema_id", "subject", "version",
                    F.when(F.col("subject").isNotNull(), compatible).alias("compatible"))


def schema_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records per topic and writer schema id, with tombstones and unframed values."""
    reg = _registry(spark, tables_dir)
    env = _envelopes(spark, tables_dir)
    g = env.select("topic", F.col("value").isNull().alias("is_tombstone"),
                   header_schema_id(F.col("value")).alias("schema_id")) \
        .groupBy("topic", "is_tombstone", "schema_id").count()
    known = F.col("schema_id").isin(list(reg)) if reg else F.lit(False)
    return g.select("topic", "is_tombstone", "schema_id",
                    F.coalesce(known, F.lit(False)).alias("known"), F.col("count").alias("records"))


# ---------------------------------------------------------------- encoding


def encode_book_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed books log as keyed, framed Avro envelopes; deletes are tombstones."""
    log = logs.book_log(spark, tables_dir).distinct()
    value = F.when(F.col("value").isNotNull(),
                   wire.encode_book(F.col("value.book_id"), F.col("value.book_title")))
    return log.select(wire.utf8_key(F.col("key")).alias("key"), value.alias("value"),
                      "topic", "partition", "offset", "timestamp")


def encode_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed orders log as keyed, framed Avro envelopes; a null value fails the job."""
    log = require_values(logs.order_log(spark, tables_dir), "order").distinct()
    value = wire.encode_order(F.col("value.order_id"), F.col("value.book_id"), F.col("value.quantity"),
                              F.col("value.card_number"))
    return log.select(wire.utf8_key(F.col("key")).alias("key"), value.alias("value"),
                      "topic", "partition", "offset", "timestamp")


def encode_count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals rows as keyed Count records (total wrapped to 32 bits)."""
    t = book_totals(spark, tables_dir).withColumn("total_wrapped", wrap_int32(F.col("total")))
    return t.select(wire.utf8_key(F.col("key")).alias("key"),
                    wire.encode_count(F.col("book_id"), F.col("book_title"), F.col("total_wrapped")).alias("value"),
                    "total_wrapped")


def write_envelopes(df: DataFrame, out_path: str, mode: str = "append") -> None:
    """Write envelopes to a topic output; append leaves existing rows untouched."""
    df.write.mode(mode).parquet(out_path)


# ---------------------------------------------------------------- totals from the wire


def wire_totals_frame(envelopes: DataFrame, registry: dict[int, wire.WriterSchema]) -> DataFrame:
    """Totals from raw envelopes: decode both topics (failing on corruption and
    on order tombstones), then the same aggregate and join as the typed job."""
    env = distinct_records(envelopes)
    books = wire.decode_topic(env, registry, logs.BOOKS_TOPIC)
    orders = wire.decode_topic(env, registry, logs.ORDERS_TOPIC, allow_tombstones=False)
    book_log = books.select("key", F.when(~F.col("deleted"), F.struct("book_id", "book_title")).alias("value"),
                            "topic", "partition", "offset", "timestamp")
    units = units_per_book(orders.select("book_id", "quantity"))
    t = join_totals(units, live_books(book_log))
    return t.select("key", "book_id", "book_title", "total",
                    wire.encode_count(F.col("book_id"), F.col("book_title"),
                                      wrap_int32(F.col("total"))).alias("count_value"))


def book_totals_from_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals computed from raw envelopes, each row also encoded as a Count record."""
    return wire_totals_frame(logs.topic_records(spark, tables_dir), _registry(spark, tables_dir))


def write_count_records(df: DataFrame, out_path: str) -> None:
    """Count records keyed by the UTF-8 book key, written to a counts output."""
    df.select(wire.utf8_key(F.col("key")).alias("key"), F.col("count_value").alias("value"),
              F.lit(logs.COUNTS_TOPIC).alias("topic")).write.mode("append").parquet(out_path)


# ---------------------------------------------------------------- consumer positions


def committed_positions(offsets: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the latest commit by time (larger offset on ties),
    the number of distinct commits and the number of resets."""
    commits = offsets.distinct()
    latest = F.max(F.struct("committed_at", "committed_offset"))
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "committed_offset")
    # commits per group partition are few (one per commit interval), so a plain window is bounded
    flagged = commits.withColumn("_reset", F.col("committed_offset") < F.lag("committed_offset").over(w))
    return flagged.groupBy("group_id", "topic", "partition").agg(
        latest.alias("l"), F.count(F.lit(1)).alias("commits"),
        F.count(F.when(F.col("_reset"), 1)).alias("resets"),
    ).select("group_id", "topic", "partition", F.col("l.committed_offset").alias("position"),
             F.col("l.committed_at").alias("committed_at"), "commits", "resets")


def latest_committed_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current committed position of each consumer group in each topic partition."""
    return committed_positions(logs.consumer_offsets(spark, tables_dir))


# Records are counted in blocks of two to this power offsets.
LAG_BLOCK_BITS = 16


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group trails the end of each topic partition it committed on.

    Records are counted per block of offsets. A group's pending records are those
    of all later blocks and, in the block of its position, those from there on, so
    that a record meets only the groups that stand in its own block.
    """
    pos = committed_positions(logs.consumer_offsets(spark, tables_dir)).select(
        "group_id", "topic", "partition", "position")
    recs = logs.topic_records(spark, tables_dir).select(*logs.IDENTITY).distinct() \
        .withColumn("block", F.shiftright("offset", LAG_BLOCK_BITS))
    blocks = recs.groupBy("topic", "partition", "block").agg(
        F.count(F.lit(1)).alias("n"), (F.max("offset") + 1).alias("end_offset"))
    ends = blocks.groupBy("topic", "partition").agg(F.max("end_offset").alias("end_offset"))
    placed = pos.withColumn("block", F.shiftright("position", LAG_BLOCK_BITS))
    later = placed.withColumnRenamed("block", "own").join(blocks, ["topic", "partition"]) \
        .where(F.col("block") > F.col("own")).select("group_id", "topic", "partition", "n")
    same = placed.join(recs, ["topic", "partition", "block"]).where(F.col("offset") >= F.col("position")) \
        .select("group_id", "topic", "partition", F.lit(1).cast("long").alias("n"))
    pending = later.unionByName(same).groupBy("group_id", "topic", "partition").agg(F.sum("n").alias("pending"))
    out = pos.join(ends, ["topic", "partition"], "left").join(pending, ["group_id", "topic", "partition"], "left")
    end = F.coalesce(F.col("end_offset"), F.lit(0)).cast("long")
    return out.select("group_id", "topic", "partition", "position", end.alias("end_offset"),
                      (end - F.col("position")).alias("lag"),
                      F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending"))


def records_after_position(envelopes: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Records at or after ``group_id``'s committed position, identities once.

    Partitions the group never committed on give nothing (a new reader starts
    at the end). A reset (latest commit below earlier ones) re-reads from it.
    The least position of each topic becomes a filter of the scan, which skips
    files and row groups that hold only older records.
    """
    pos = committed_positions(offsets.where(F.col("group_id") == group_id)).select(
        "topic", "partition", "position")
    unread = F.lit(False)
    for row in pos.groupBy("topic").agg(F.min("position").alias("least")).collect():
        unread = unread | ((F.col("topic") == row["topic"]) & (F.col("offset") >= row["least"]))
    # One row per topic partition: always small enough to send everywhere.
    hits = envelopes.where(unread).join(F.broadcast(pos), ["topic", "partition"]).where(F.col("offset") >= F.col("position"))
    return distinct_records(hits.select(*envelopes.columns))


DEFAULT_GROUP = "audit-replay"
LOGGER_GROUP = "record-logger"


def records_from_offsets(spark: SparkSession, tables_dir: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """Resume reading raw envelopes from ``group_id``'s committed positions."""
    return records_after_position(logs.topic_records(spark, tables_dir), logs.consumer_offsets(spark, tables_dir),
                                  group_id)


def consumer_record_log(spark: SparkSession, tables_dir: str, group_id: str = LOGGER_GROUP) -> DataFrame:
    """The logging consumer: decode every record after the group's position and
    render it as 'Received the <Record> '<json>''; a tombstone gives a null line."""
    reg = _registry(spark, tables_dir)
    recs = records_from_offsets(spark, tables_dir, group_id)
    df = wire.decode_bodies(recs, reg)
    reason = wire.corrupt_reason_by_topic(reg)
    df = df.where(wire.fail_on(reason.isNotNull(),
                               F.concat(F.lit("corrupt record "), wire.record_name(), F.lit(": "), reason)))
    line = None
    for topic, reader in wire.READERS.items():
        body = F.to_json(F.struct(*[wire.reader_field(reg, reader, n).alias(n) for n, _ in reader]))
        text = F.concat(F.lit(f"Received the {wire.RECORD_NAMES[topic]} '"), body, F.lit("'"))
        line = F.when(F.col("topic") == topic, text) if line is None else line.when(F.col("topic") == topic, text)
    return df.select("topic", "partition", "offset", F.when(F.col("value").isNotNull(), line).alias("line"))


def write_record_log(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Log what the logging group has not read, as ``lines`` and ``commits`` under ``out_path``."""
    run_consumer_record_log(spark, tables_dir, f"{out_path}/lines", f"{out_path}/commits")


def run_consumer_record_log(spark: SparkSession, tables_dir: str, text_out: str, commits_out: str,
                            group_id: str = LOGGER_GROUP) -> None:
    """Write the lines to a text log, then commit the new positions (one past the
    last offset read per partition) to a commits table.

    The records are read once, so that one that lands meanwhile is not committed unlogged."""
    lines, path = consumer_record_log(spark, tables_dir, group_id), new_run_dir(spark, "record-log")
    lines.write.parquet(path)
    lines = spark.read.schema(lines.schema).parquet(path)
    lines.where(F.col("line").isNotNull()).select("line").write.mode("append").text(text_out)
    commits = lines.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
    commits.select(F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
                   F.current_timestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata")) \
        .write.mode("append").parquet(commits_out)


SCHEMA_USAGE_SQL = """
WITH e AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records),
h AS (
  SELECT topic, value IS NULL AS is_tombstone,
    CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
         THEN CAST(('0x' || substr(hex(value), 3, 8))::BIGINT AS INTEGER) END AS schema_id
  FROM e
)
SELECT topic, is_tombstone, schema_id,
  COALESCE(schema_id IN (SELECT schema_id FROM registry_schemas), false) AS known, COUNT(*) AS records
FROM h GROUP BY topic, is_tombstone, schema_id
"""

LATEST_COMMITTED_OFFSETS_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_offsets),
r AS (
  SELECT *, committed_offset < lag(committed_offset) OVER (
      PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset) AS reset,
    row_number() OVER (PARTITION BY group_id, topic, "partition"
                       ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM c
)
SELECT group_id, topic, "partition",
  MAX(CASE WHEN rn = 1 THEN committed_offset END) AS position,
  MAX(CASE WHEN rn = 1 THEN committed_at END) AS committed_at,
  COUNT(*) AS commits, COUNT(CASE WHEN reset THEN 1 END) AS resets
FROM r GROUP BY group_id, topic, "partition"
"""

CONSUMER_LAG_SQL = """
WITH p AS (""" + LATEST_COMMITTED_OFFSETS_SQL + """),
rec AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
ends AS (SELECT topic, "partition", MAX("offset") + 1 AS end_offset FROM rec GROUP BY topic, "partition")
SELECT p.group_id, p.topic, p."partition", p.position, COALESCE(ends.end_offset, 0) AS end_offset,
  COALESCE(ends.end_offset, 0) - p.position AS lag,
  (SELECT COUNT(*) FROM rec WHERE rec.topic = p.topic AND rec."partition" = p."partition"
     AND rec."offset" >= p.position) AS pending
FROM p LEFT JOIN ends ON ends.topic = p.topic AND ends."partition" = p."partition"
"""

RECORDS_FROM_OFFSETS_SQL = """
WITH p AS (""" + LATEST_COMMITTED_OFFSETS_SQL + """)
SELECT DISTINCT ON (r.topic, r."partition", r."offset") r.*
FROM topic_records r JOIN p ON p.topic = r.topic AND p."partition" = r."partition"
WHERE p.group_id = '""" + DEFAULT_GROUP + """' AND r."offset" >= p.position
"""


def _reader_check_sql(fields: list[tuple[str, str]]) -> str:
    return " AND ".join(
        f"len(list_filter(s.fields, lambda x: x.name = '{n}' AND x.type = '{t}')) > 0" for n, t in fields)


RESOLVE_WRITER_SCHEMAS_SQL = """
WITH e AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE value IS NOT NULL),
h AS (
  SELECT topic, "partition", "offset",
    CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
         THEN CAST(('0x' || substr(hex(value), 3, 8))::BIGINT AS INTEGER) END AS schema_id
  FROM e
), r AS (
  SELECT schema_id, subject, version,
         json_transform(schema, '{"fields": [{"name": "VARCHAR", "type": "VARCHAR"}]}') AS s
  FROM registry_schemas
)
SELECT h.topic, h."partition", h."offset", h.schema_id, r.subject, r.version,
  CASE WHEN r.subject IS NULL THEN NULL
       WHEN h.topic = 'shop.books' THEN """ + _reader_check_sql(wire.BOOK_READER) + """
       WHEN h.topic = 'shop.orders' THEN """ + _reader_check_sql(wire.ORDER_READER) + """
       WHEN h.topic = 'shop.counts' THEN """ + _reader_check_sql(wire.COUNT_READER) + """
  END AS compatible
FROM h LEFT JOIN r ON r.schema_id = h.schema_id
"""


def _varint_hex_sql(z: str) -> str:
    """DuckDB SQL: hex of the varint of a non-negative BIGINT below 2^35."""
    parts = []
    for i in range(5):
        more = f"CASE WHEN ({z}) >= {1 << (7 * (i + 1))} THEN 128 ELSE 0 END"
        byte = f"printf('%02x', ((({z}) >> {7 * i}) & 127) | {more})"
        parts.append(byte if i == 0 else f"CASE WHEN ({z}) >= {1 << (7 * i)} THEN {byte} ELSE '' END")
    return " || ".join(parts)


def _string_hex_sql(s: str) -> str:
    return f"{_varint_hex_sql(f'strlen({s}) * 2')} || hex(encode({s}))"


def _int_hex_sql(n: str) -> str:
    z = f"CASE WHEN ({n}) >= 0 THEN CAST({n} AS BIGINT) * 2 ELSE -2 * CAST({n} AS BIGINT) - 1 END"
    return _varint_hex_sql(z)


def _frame_sql(schema_id: int, parts: list[str]) -> str:
    return "unhex('00" + format(schema_id, "08x") + "' || " + " || ".join(parts) + ")"


ENCODE_BOOK_RECORDS_SQL = """
SELECT encode(key) AS key,
  CASE WHEN value IS NULL THEN NULL ELSE """ + _frame_sql(
    wire.BOOK_V1_ID, [_string_hex_sql("value.book_id"), _string_hex_sql("value.book_title")]) + """ END AS value,
  topic, "partition", "offset", "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM book_log)
"""

ENCODE_ORDER_RECORDS_SQL = """
SELECT encode(key) AS key, """ + _frame_sql(
    wire.ORDER_V1_ID, [_string_hex_sql("value.order_id"), _string_hex_sql("value.book_id"),
                       _int_hex_sql("value.quantity"), _string_hex_sql("value.card_number")]) + """ AS value,
  topic, "partition", "offset", "timestamp"
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_log)
"""

ENCODE_COUNT_RECORDS_SQL = """
WITH bt AS (""" + BOOK_TOTALS_SQL + """),
w AS (SELECT *, CAST(((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER)
                  AS total_wrapped FROM bt)
SELECT encode(key) AS key, """ + _frame_sql(
    wire.COUNT_V1_ID, [_string_hex_sql("book_id"), _string_hex_sql("book_title"),
                       _int_hex_sql("total_wrapped")]) + """ AS value, total_wrapped
FROM w
"""


def decode_topic_sql(topic: str, writers: dict[int, list[tuple[str, str]]], reader: list[tuple[str, str]],
                     tombstones: bool) -> str:
    """DuckDB SQL decoding one topic's framed values field by field (one CTE per
    field position), for writer schemas given as {id: [(name, type), ...]}."""
    depth = max(len(f) for f in writers.values())

    def typ(j: int) -> str:
        cases = " ".join(f"WHEN {sid} THEN '{f[j][1]}'" for sid, f in writers.items() if j < len(f))
        return f"CASE sid {cases} END"

    ctes = ["""d0 AS (
  SELECT *, hex(value) AS h,
    CASE WHEN octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
         THEN CAST(('0x' || substr(hex(value), 3, 8))::BIGINT AS INTEGER) END AS sid,
    CAST(6 AS BIGINT) AS p0
  FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_records WHERE topic = '""" + topic + """')
)"""]
    for j in range(depth):
        p = f"p{j}"
        by = f"[TRY_CAST(('0x' || substr(h, 2 * ({p} + i) - 1, 2)) AS INTEGER) FOR i IN range(0, 5)]"
        ctes.append(f"""b{j} AS (
  SELECT *, {by} AS bytes{j} FROM d{j}
)""")
        ln = f"list_position(list_transform(bytes{j}, lambda b: b < 128), true)"
        ctes.append(f"""v{j} AS (
  SELECT *, CASE WHEN {ln} > 0 AND list_count(list_slice(bytes{j}, 1, {ln})) = {ln} THEN {ln} END AS len{j}
  FROM b{j}
)""")
        raw = f"list_sum([(bytes{j}[i + 1] & 127) << (7 * i) FOR i IN range(0, len{j})])"
        ctes.append(f"""r{j} AS (
  SELECT *, CAST({raw} AS BIGINT) AS raw{j} FROM v{j}
)""")
        n = f"xor(raw{j} >> 1, -(raw{j} & 1))"
        start = f"({p} + len{j})"
        text = f"decode(unhex(substr(h, 2 * {start} - 1, 2 * {n})))"
        ctes.append(f"""d{j + 1} AS (
  SELECT *,
    CASE WHEN {typ(j)} = 'string' AND {n} >= 0 THEN {text}
         WHEN {typ(j)} = 'int' THEN CAST(CAST((({n} + 2147483648) % 4294967296 + 4294967296) % 4294967296
                                          - 2147483648 AS INTEGER) AS VARCHAR) END AS f{j},
    CASE WHEN {typ(j)} = 'string' THEN {start} + {n} ELSE {start} END AS p{j + 1}
  FROM r{j}
)""")
    cols = []
    for name, t in reader:
        cases = " ".join(f"WHEN {sid} THEN f{[n for n, _ in f].index(name)}" for sid, f in writers.items())
        expr = f"CASE sid {cases} END"
        cols.append(f"CAST({expr} AS {'INTEGER' if t == 'int' else 'VARCHAR'}) AS {name}")
    deleted = "value IS NULL AS deleted, " if tombstones else ""
    return ("WITH " + ",\n".join(ctes) + f"""
SELECT "partition", "offset", "timestamp", decode(key) AS key, {deleted}
  CASE WHEN value IS NOT NULL THEN sid END AS schema_id, """ + ", ".join(cols) + f"""
FROM d{depth}""")


# Writer schemas in the registry for the books and orders topics, by id, in
# writer field order (the Count record is also readable as a Book).
BOOK_WRITERS_SQL = {1: [("book_id", "string"), ("book_title", "string")],
                    3: [("book_id", "string"), ("book_title", "string"), ("total", "int")],
                    5: [("book_id", "string"), ("book_title", "string"), ("edition", "int")]}
ORDER_WRITERS_SQL = {2: [("order_id", "string"), ("book_id", "string"), ("quantity", "int"), ("card_number", "string")],
                     4: [("order_id", "string"), ("quantity", "int"), ("book_id", "string"), ("card_number", "string"),
                         ("channel", "string")]}

DECODE_BOOK_RECORDS_SQL = decode_topic_sql(logs.BOOKS_TOPIC, BOOK_WRITERS_SQL, wire.BOOK_READER, True)
DECODE_ORDER_RECORDS_SQL = decode_topic_sql(logs.ORDERS_TOPIC, ORDER_WRITERS_SQL, wire.ORDER_READER, False)

BOOK_TOTALS_FROM_WIRE_SQL = """
WITH b AS (""" + DECODE_BOOK_RECORDS_SQL + """),
o AS (""" + DECODE_ORDER_RECORDS_SQL + """),
t AS (SELECT book_id, CAST(SUM(CAST(quantity AS BIGINT)) AS BIGINT) AS total FROM o GROUP BY book_id),
cur AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM b WHERE key IS NOT NULL),
j AS (
  SELECT cur.key, cur.book_id, cur.book_title, t.total,
    CAST(((t.total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648 AS INTEGER) AS w
  FROM cur JOIN t ON t.book_id = cur.key WHERE cur.rn = 1 AND NOT cur.deleted
)
SELECT key, book_id, book_title, total, """ + _frame_sql(
    wire.COUNT_V1_ID, [_string_hex_sql("book_id"), _string_hex_sql("book_title"), _int_hex_sql("w")]) + """ AS count_value
FROM j
"""
