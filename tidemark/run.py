"""Command-line runner: ``python -m tidemark.run JOB TABLES_DIR OUT_PATH``.

Runs one batch job over the landed tables in TABLES_DIR and writes its result
as Parquet to OUT_PATH. Jobs with their own outputs (quarantines, compacted
logs, repartitioned topics, text logs) write those instead. ``--list`` shows
the jobs. Streaming jobs: ``python -m tidemark.run --stream JOB SOURCE_DIR
OUT_PATH CHECKPOINT`` runs until stopped, with a processing-time trigger.
"""

from __future__ import annotations

import argparse

from tidemark.plans import books, charts, diagnostics, generate, history, loading, partitions, publishing, totals, upkeep, wire
from tidemark.session import build_session
from tidemark.sources import logs
from tidemark.streaming import jobs

BATCH = {
    "book_totals": totals.book_totals, "units_by_book": totals.units_by_book,
    "book_counts_as_published": totals.book_counts_as_published,
    "total_overflow_books": totals.total_overflow_books, "hidden_totals": totals.hidden_totals,
    "books_without_orders": totals.books_without_orders, "latest_books": books.latest_books,
    "deleted_books": books.deleted_books, "book_title_history": books.book_title_history,
    "book_id_check": books.book_id_check, "title_pool_ids": books.title_pool_ids,
    "book_quality_report": books.book_quality_report,
    "key_payload_mismatch": diagnostics.key_payload_mismatch,
    "duplicate_deliveries": diagnostics.duplicate_deliveries,
    "repeated_order_ids": diagnostics.repeated_order_ids, "late_records": diagnostics.late_records,
    "partition_offset_stats": diagnostics.partition_offset_stats,
    "orders_before_book": diagnostics.orders_before_book, "hot_book_keys": diagnostics.hot_book_keys,
    "approx_distinct_orders_per_book": diagnostics.approx_distinct_orders_per_book,
    "approx_hot_books": diagnostics.approx_hot_books, "card_number_check": diagnostics.card_number_check,
    "order_quality_report": diagnostics.order_quality_report,
    "running_units_by_book": history.running_units_by_book, "book_count_changes": history.book_count_changes,
    "coalesced_count_updates": history.coalesced_count_updates,
    "book_totals_at_time": history.book_totals_at_time, "merge_book_totals": history.merge_book_totals,
    "units_by_title_at_sale": history.units_by_title_at_sale, "weekly_bestsellers": charts.weekly_bestsellers,
    "decode_book_records": wire.decode_book_records, "decode_order_records": wire.decode_order_records,
    "decode_count_records": wire.decode_count_records, "corrupt_record_report": wire.corrupt_record_report,
    "resolve_writer_schemas": wire.resolve_writer_schemas, "schema_usage": wire.schema_usage,
    "encode_book_records": wire.encode_book_records, "encode_order_records": wire.encode_order_records,
    "encode_count_records": wire.encode_count_records, "book_totals_from_wire": wire.book_totals_from_wire,
    "latest_committed_offsets": wire.latest_committed_offsets, "consumer_lag": wire.consumer_lag,
    "records_from_offsets": wire.records_from_offsets,
    "generate_books": generate.generate_books, "generate_orders": generate.generate_orders,
    "generate_paced_feeds": generate.generate_paced_feeds,
    "publish_book_feed": generate.publish_book_feed, "publish_order_feed": generate.publish_order_feed,
    "append_orders_on_demand": generate.append_orders_on_demand,
}

#: Jobs that add records to a topic; what the output already holds stays.
PUBLISHERS = {"publish_book_feed", "publish_order_feed", "append_orders_on_demand"}

WRITERS = {
    "book_totals": totals.write_book_totals,
    "compact_book_log": books.write_compacted_book_log,
    "dropped_book_records": books.write_dropped_book_records,
    "book_quarantine": books.write_book_quarantine,
    "order_quarantine": diagnostics.write_order_quarantine,
    "rekey_orders": diagnostics.write_rekeyed_orders,
    "corrupt_quarantine": wire.write_corrupt_quarantine,
    "consumer_record_log": wire.write_record_log,
    "load_topics": loading.load_topics,
    "compact_count_changes": upkeep.compact_count_changes,
    "repartition_topics": partitions.repartition_topics,
    "move_consumer_groups": partitions.move_consumer_groups,
    "repair_published_counts": publishing.repair_published_counts,
}


def _stream(spark, job: str, source_dir: str, out: str, checkpoint: str):
    trig = {"available_now": False, "processing_time": "10 seconds"}
    def read(name):
        return logs.read_table_stream(spark, source_dir, name, glob=f"{name}*.parquet")
    if job == "book_totals":
        return jobs.start_book_totals(read("book_log"), read("order_log"), checkpoint, out, **trig)
    if job == "units_by_book":
        return jobs.start_units_by_book(read("order_log"), checkpoint, out, **trig)
    if job == "latest_books":
        return jobs.start_latest_books(read("book_log"), checkpoint, out, **trig)
    if job == "dedup_landed_records":
        return jobs.start_dedup_records(read("topic_records"), checkpoint, out, **trig)
    if job == "scan_order":
        return jobs.start_order_scan(read("order_log"), checkpoint, out, **trig)
    if job == "book_totals_from_wire":
        from tidemark.operators import wire as wire_ops
        reg = wire_ops.load_registry(logs.registry_schemas(spark, source_dir))
        return jobs.start_wire_totals(read("topic_records"), reg, checkpoint, out, **trig)
    raise SystemExit(f"unknown streaming job {job}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="python -m tidemark.run")
    p.add_argument("--list", action="store_true")
    p.add_argument("--stream", action="store_true")
    p.add_argument("--master", default="local[*]")
    p.add_argument("--shuffle-partitions", type=int, default=8)
    p.add_argument("args", nargs="*")
    a = p.parse_args(argv)
    if a.list:
        print("\n".join(sorted({*BATCH, *WRITERS})))
        return
    spark = build_session(a.master, shuffle_partitions=a.shuffle_partitions)
    if a.stream:
        job, source_dir, out, checkpoint = a.args
        _stream(spark, job, source_dir, out, checkpoint).awaitTermination()
        return
    job, tables_dir, out = a.args
    if job in WRITERS:
        WRITERS[job](spark, tables_dir, out)
    else:
        mode = "append" if job in PUBLISHERS else "overwrite"
        BATCH[job](spark, tables_dir).write.mode(mode).parquet(out)


if __name__ == "__main__":
    main()
