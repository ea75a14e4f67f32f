"""Record-level steps shared by every job over the landed logs.

A landed record is named by (topic, partition, offset); a row repeating that
identity is a copy delivered twice and counts once. Copies are equal in every
column, so any copy may stand for the record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.wire import fail_on, record_name
from tidemark.sources.logs import IDENTITY


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per identity.

    Plans as a hash aggregate on the identity: the shuffle key is close to
    unique, so it spreads evenly whatever the skew of the payload keys.
    """
    return log.dropDuplicates(IDENTITY)


def require_values(log: DataFrame, what: str = "order") -> DataFrame:
    """Fail the job on a record with a null value, naming the record.

    A filter rather than a column, so the check is never pruned away.
    """
    msg = F.concat(F.lit(f"null {what} value in record "), record_name())
    return log.where(fail_on(F.col("value").isNull(), msg))


def order_rows(order_log: DataFrame, columns: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """Flattened order records: identities once, a null value fails the job.

    Columns: topic, partition, offset, then ``columns`` (default: timestamp,
    key, order_id, book_id, quantity, card_number). Copies are equal in every
    column, so the dedupe is a ``distinct`` over the projected columns: a hash
    aggregate without buffers, shuffled on a near-unique key.
    """
    wanted = columns or ["timestamp", "key", "order_id", "book_id", "quantity", "card_number"]
    payload = {"order_id", "book_id", "quantity", "card_number"}
    df = require_values(order_log, "order")
    flat = df.select(*IDENTITY, *[checked_field(c, "order").alias(c) if c in payload else F.col(c) for c in wanted])
    return flat.distinct() if dedupe else flat


def checked_field(name: str, what: str) -> Column:
    """``value.<name>``, raising for a record whose value is null.

    The filter in ``require_values`` alone is not enough: when a join infers
    ``isnotnull`` on a payload field, Spark evaluates that predicate first and
    drops the null record before the check sees it. Guarding the field itself
    makes every use of it, pushed-down predicates included, fail instead.
    """
    msg = F.concat(F.lit(f"null {what} value in record "), record_name())
    return F.when(F.col("value").isNull(), F.raise_error(msg)).otherwise(F.col(f"value.{name}"))


def order_rows_lenient(order_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Order records with identities once and null values skipped, for reports
    that describe the log rather than compute totals from it."""
    return order_rows(order_log.where(F.col("value").isNotNull()), columns)


def book_rows(book_log: DataFrame) -> DataFrame:
    """Flattened book records of non-null keys: key, deleted, book_id, book_title
    and the position columns. Copies are not removed: every use picks the
    highest offset, on which copies agree."""
    return book_log.where(F.col("key").isNotNull()).select(
        "key",
        F.col("value").isNull().alias("deleted"),
        F.col("value.book_id").alias("book_id"),
        F.col("value.book_title").alias("book_title"),
        "topic", "partition", "offset", "timestamp",
    )


# Parts that the records of a frequent key are dealt into when they meet a per-key table.
KEY_PARTS = 32
# A key is frequent when more than one record in this many has it, so there are fewer such keys than this.
KEY_SHARE = 1_000


def deal_per_key(records: DataFrame, table: DataFrame, key: str, parts: int = KEY_PARTS) -> tuple[DataFrame, DataFrame]:
    """Add ``_part`` to ``records`` (with an ``offset``) and to a ``table`` with few rows per ``key``, to join them on both.

    The records of a frequent key are dealt over the parts, so that they never gather in one task. Only the
    table's rows for these keys are repeated once per part: the table may have very many keys, and tasks may
    have to hold it. The frequent keys are found first, in a pass over the keys alone.
    """
    counts = records.groupBy(key).count()
    total = counts.agg(F.sum("count")).scalar()
    frequent = [r[key] for r in counts.where(F.col(key).isNotNull() & (F.col("count") * KEY_SHARE > total)).collect()]
    often = F.col(key).isNull() | F.col(key).isin(frequent)
    part = F.pmod(F.xxhash64("offset"), F.lit(parts))
    all_parts, one_part = F.array(*(F.lit(n).cast("long") for n in range(parts))), F.array(F.lit(0).cast("long"))
    return (records.withColumn("_part", F.when(often, part).otherwise(0)),
            table.withColumn("_part", F.explode(F.when(often, all_parts).otherwise(one_part))))


def join_per_key(records: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``records`` to a ``table`` that has few rows per ``key``, with frequent keys spread over many tasks."""
    dealt, repeated = deal_per_key(records, table, key)
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
