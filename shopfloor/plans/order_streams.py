"""Streaming upkeep over the order-line and listing tables of a folder.

Each function runs its streaming job with an ``availableNow`` trigger over
the table file in ``folder`` and returns the sink read back.  Checkpoints
and sinks live under the shared checkpoint folder, keyed by job and input,
so running a job again resumes from its checkpoint: with no new input it
changes nothing, with new files it processes only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.plans.listing_prep import MISSING_TOKENS_SQL
from shopfloor.plans.order_reports import ORDER_DAY_SQL
from shopfloor.schemas import LISTING_COLUMNS
from shopfloor.session import input_tag, work_path
from shopfloor.sources.tables import table_stream_source, table_version
from shopfloor.streaming import listings as listing_jobs
from shopfloor.streaming import order_lines as line_jobs
from shopfloor.streaming import sinks

# Bumped when a job's stateful plan changes, so old checkpoints are not reused.
STATE_VERSION = "2"


def stream_locations(spark: SparkSession, job: str, folder: str, table: str = "order_lines") -> tuple[str, str]:
    """``(checkpoint, sink)`` folders of a job over one table.

    A table file that was replaced starts a new stream; a folder that only
    receives more files continues its stream.
    """
    base = work_path(spark, "streams", job, input_tag(folder, STATE_VERSION, table_version(spark, folder, table)))
    return f"{base}/checkpoint", f"{base}/sink"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    source, pattern = table_stream_source(spark, folder, "order_lines")
    return line_jobs.order_line_stream(spark, source, pattern)


def streaming_order_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines with their parsed order day, appended exactly once."""
    sinks.use_rocksdb_state(spark)
    checkpoint, sink = stream_locations(spark, "order_lines_ingest", folder)
    sinks.run_to_end(sinks.start_append(line_jobs.ingest_lines(_lines(spark, folder)),
                                        sink, checkpoint, None))
    return spark.read.parquet(sink)


def streaming_sales_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Running total sales per region over distinct lines."""
    sinks.use_rocksdb_state(spark)
    checkpoint, sink = stream_locations(spark, "sales_by_region", folder)
    sinks.run_to_end(sinks.start_keyed(line_jobs.running_sales_by_region(_lines(spark, folder)),
                                       sink, checkpoint, None))
    return line_jobs.read_region_totals(spark, sink)


def streaming_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales kept current as lines arrive, late lines included."""
    sinks.use_rocksdb_state(spark)
    checkpoint, sink = stream_locations(spark, "monthly_sales", folder)
    sinks.run_to_end(sinks.start_keyed(line_jobs.running_monthly_sales(_lines(spark, folder)),
                                       sink, checkpoint, None))
    return line_jobs.read_monthly_totals(spark, sink)


def streaming_repeated_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order IDs held by two or more distinct lines."""
    sinks.use_rocksdb_state(spark)
    checkpoint, sink = stream_locations(spark, "repeated_order_ids", folder)
    sinks.run_to_end(sinks.start_keyed(line_jobs.running_order_line_counts(_lines(spark, folder)),
                                       sink, checkpoint, None))
    return line_jobs.read_repeated_order_ids(spark, sink)


def streaming_null_customer_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per distinct line without a customer name."""
    sinks.use_rocksdb_state(spark)
    checkpoint, sink = stream_locations(spark, "null_customer_alerts", folder)
    sinks.run_to_end(sinks.start_append(line_jobs.missing_customer_alerts(_lines(spark, folder)),
                                        sink, checkpoint, None))
    return spark.read.parquet(sink)


def streaming_listings_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running missing-value counts per listing column."""
    sinks.use_rocksdb_state(spark)
    checkpoint, sink = stream_locations(spark, "listings_null_counts", folder, "listings")
    source, pattern = table_stream_source(spark, folder, "listings")
    stream = listing_jobs.listing_stream(spark, source, pattern)
    sinks.run_to_end(sinks.start_keyed(listing_jobs.running_missing_counts(stream),
                                       sink, checkpoint, None))
    return listing_jobs.read_missing_counts(spark, sink)


# --- final results once the stream is drained, as SQL statements (DuckDB) ---

_DISTINCT_LINES_SQL = "SELECT * FROM order_lines QUALIFY row_number() OVER (PARTITION BY row_id) = 1"

STREAMING_ORDER_LINES_INGEST_SQL = f"SELECT *, {ORDER_DAY_SQL} AS order_day FROM ({_DISTINCT_LINES_SQL})"

STREAMING_SALES_BY_REGION_SQL = (f"SELECT region, CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales "
                                 f"FROM ({_DISTINCT_LINES_SQL}) GROUP BY region")

STREAMING_MONTHLY_SALES_SQL = (
    f"SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, "
    f"CAST(sum(sales) AS DECIMAL(28,4)) AS total_sales "
    f"FROM (SELECT {ORDER_DAY_SQL} AS d, sales FROM ({_DISTINCT_LINES_SQL})) GROUP BY 1, 2")

STREAMING_REPEATED_ORDER_IDS_SQL = (f"SELECT order_id, count(*) AS duplicate_count FROM ({_DISTINCT_LINES_SQL}) "
                                    "GROUP BY order_id HAVING count(*) >= 2")

STREAMING_NULL_CUSTOMER_ALERTS_SQL = (f"SELECT row_id, order_id, customer_id, loaded_at FROM ({_DISTINCT_LINES_SQL}) "
                                      "WHERE customer_name IS NULL")

STREAMING_LISTINGS_NULL_COUNTS_SQL = " UNION ALL ".join(
    (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM listings"
     if c == "line_no" else
     f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({MISSING_TOKENS_SQL})) "
     f"AS null_count FROM listings")
    for c in LISTING_COLUMNS)
