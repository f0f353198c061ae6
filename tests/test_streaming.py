"""Streaming jobs: a stop part-way and a restart give the batch answer,
and copies of a line arriving in later batches count once."""

import os

from pyspark.sql import functions as F

from tests.oracle import canonical
from shopfloor.plans import order_reports
from shopfloor.sources.tables import read_listings, read_order_lines
from shopfloor.streaming import listings as listing_jobs
from shopfloor.streaming import order_lines as jobs
from shopfloor.streaming import sinks


def _split_into_files(df, folder, prefix, parts, order_column):
    """Write ``df`` as ``parts`` Parquet files in ``order_column`` order."""
    staging = os.path.join(folder, "_staging_" + prefix)
    (df.repartitionByRange(parts, order_column).sortWithinPartitions(order_column)
       .write.parquet(staging))
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    return staging, files


def _arrive(staging, files, target, prefix):
    os.makedirs(target, exist_ok=True)
    for i, name in enumerate(files):
        os.link(os.path.join(staging, name), os.path.join(target, f"{prefix}_{i:03d}.parquet"))


def _order_lines_in_two_deliveries(spark, data_root, scratch):
    lines = read_order_lines(spark, os.path.join(data_root, "odd"))
    # Deliver every line once, then a second copy of some lines later, so
    # copies of a row_id arrive in later batches.
    again = lines.where(F.col("row_id") % 7 == 0)
    first, first_files = _split_into_files(lines, scratch, "a", 4, "row_id")
    second, second_files = _split_into_files(again, scratch, "b", 2, "row_id")
    return lines, (first, first_files), (second, second_files)


def test_restart_gives_batch_answer(spark, data_root, scratch):
    lines, (first, first_files), (second, second_files) = _order_lines_in_two_deliveries(
        spark, data_root, scratch)
    source = os.path.join(scratch, "incoming")
    checkpoint = os.path.join(scratch, "checkpoint")
    sink = os.path.join(scratch, "sink")
    alerts_checkpoint = os.path.join(scratch, "alerts_checkpoint")
    alerts_sink = os.path.join(scratch, "alerts")
    ingest_checkpoint = os.path.join(scratch, "ingest_checkpoint")
    ingest_sink = os.path.join(scratch, "ingest")

    def run():
        stream = jobs.order_line_stream(spark, source, "order_lines_*.parquet", max_files_per_trigger=1)
        sinks.run_to_end(sinks.start_keyed(jobs.running_monthly_sales(stream), sink, checkpoint))
        sinks.run_to_end(sinks.start_append(jobs.missing_customer_alerts(stream), alerts_sink,
                                            alerts_checkpoint))
        sinks.run_to_end(sinks.start_append(jobs.ingest_lines(stream), ingest_sink, ingest_checkpoint))

    _arrive(first, first_files[:2], source, "order_lines_0")
    run()
    _arrive(first, first_files[2:], source, "order_lines_1")
    _arrive(second, second_files, source, "order_lines_2")
    run()
    run()

    distinct = lines.dropDuplicates(["row_id"])
    want = canonical(order_reports.grouping.monthly_sales(distinct).collect())
    got = canonical(jobs.read_monthly_totals(spark, sink).collect())
    assert got == want

    want_alerts = canonical(distinct.where(F.col("customer_name").isNull())
                            .select(*jobs.ALERT_COLUMNS).collect())
    got_alerts = canonical(spark.read.parquet(alerts_sink).collect())
    assert got_alerts == want_alerts

    ingested = spark.read.parquet(ingest_sink)
    assert ingested.count() == distinct.count()
    assert ingested.select("row_id").distinct().count() == distinct.count()


def test_repeated_order_ids_count_distinct_lines(spark, data_root, scratch):
    lines, (first, first_files), (second, second_files) = _order_lines_in_two_deliveries(
        spark, data_root, scratch)
    source = os.path.join(scratch, "incoming")
    _arrive(first, first_files, source, "order_lines_0")
    _arrive(second, second_files, source, "order_lines_1")
    checkpoint = os.path.join(scratch, "checkpoint")
    sink = os.path.join(scratch, "sink")
    stream = jobs.order_line_stream(spark, source, "order_lines_*.parquet", max_files_per_trigger=2)
    sinks.run_to_end(sinks.start_keyed(jobs.running_order_line_counts(stream), sink, checkpoint))
    want = (lines.dropDuplicates(["row_id"]).groupBy("order_id").count()
            .where("count >= 2").collect())
    got = jobs.read_repeated_order_ids(spark, sink).collect()
    assert canonical(got) == canonical(want)


def test_listing_missing_counts_over_batches(spark, data_root, scratch):
    listings = read_listings(spark, os.path.join(data_root, "sf0.001"))
    staging, files = _split_into_files(listings, scratch, "l", 3, "line_no")
    source = os.path.join(scratch, "incoming")
    _arrive(staging, files, source, "listings")
    checkpoint = os.path.join(scratch, "checkpoint")
    sink = os.path.join(scratch, "sink")
    stream = listing_jobs.listing_stream(spark, source, "listings_*.parquet", max_files_per_trigger=1)
    sinks.run_to_end(sinks.start_keyed(listing_jobs.running_missing_counts(stream), sink, checkpoint))
    from shopfloor.operators.profiling import null_counts
    want = {r["column_name"]: r["null_count"]
            for r in null_counts(listings, missing_tokens=True, with_percent=False).collect()}
    got = {r["column_name"]: r["null_count"] for r in listing_jobs.read_missing_counts(spark, sink).collect()}
    assert got == want


def test_registered_stream_reads_a_table_stored_as_a_directory(spark, data_root, scratch):
    from shopfloor.plans import order_streams
    folder = os.path.join(scratch, "tables")
    lines = read_order_lines(spark, os.path.join(data_root, "sf0.001"))
    lines.repartition(3).write.parquet(os.path.join(folder, "order_lines.parquet"))
    got = order_streams.streaming_null_customer_alerts(spark, folder)
    want = lines.where(F.col("customer_name").isNull()).dropDuplicates(["row_id"]).select(*jobs.ALERT_COLUMNS)
    assert canonical(got.collect()) == canonical(want.collect())
