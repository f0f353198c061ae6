"""Product-listing preparation: typing, profiling, gap filling,
de-duplication, price parsing, the cleaned feature table and its views.

The SQL statements below assume the column types inferred from the
listing tables: ``rating`` is the one numeric data column, every other
data column stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor import __version__
from shopfloor.functions.missing import MISSING_TOKENS, null_if_missing
from shopfloor.functions.numbers import plain_decimal_number, price_number
from shopfloor.operators import cleaning, products, profiling
from shopfloor.schemas import LISTING_DATA_COLUMNS
from shopfloor.session import files_version, input_tag, stored_table
from shopfloor.sources.tables import read_listings, table_path
from shopfloor.sources.text_types import typed_listings

# --- the same results as SQL statements (DuckDB) ----------------------------

MISSING_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_NUMERIC_SQL = ("rating",)
_TEXT_SQL = [c for c in LISTING_DATA_COLUMNS if c not in _NUMERIC_SQL]


def _present(c: str) -> str:
    return f"CASE WHEN {c} IN ({MISSING_TOKENS_SQL}) THEN NULL ELSE {c} END"


TYPED_LISTINGS_SQL = "SELECT line_no, " + ", ".join(
    (f"TRY_CAST({_present(c)} AS DOUBLE) AS {c}" if c in _NUMERIC_SQL else f"{_present(c)} AS {c}")
    for c in LISTING_DATA_COLUMNS) + " FROM listings"

# Price text by the stripping rule, as a DuckDB expression.
def _price_sql(c: str) -> str:
    s = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    return f"CASE WHEN regexp_full_match({s}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN TRY_CAST({s} AS DOUBLE) END"


def _plain_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"


def _mode_sql(c: str, source: str) -> str:
    return (f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM {source} WHERE {c} IS NOT NULL "
            f"GROUP BY 1) ORDER BY n DESC, v ASC LIMIT 1)")


FILLED_LISTINGS_SQL = (
    f"SELECT line_no, "
    + ", ".join(
        (f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM typed)) AS {c}" if c in _NUMERIC_SQL
         else f"coalesce({c}, {_mode_sql(c, 'typed')}) AS {c}")
        for c in LISTING_DATA_COLUMNS)
    + " FROM typed")

DEDUPED_LISTINGS_SQL = (
    "SELECT min(line_no) AS line_no, " + ", ".join(LISTING_DATA_COLUMNS)
    + " FROM filled GROUP BY " + ", ".join(LISTING_DATA_COLUMNS))

_PARSED_SQL = ("SELECT line_no, product_id, title, product_description, rating, ratings_count, "
               f"{_price_sql('initial_price')} AS initial_price, {_price_sql('final_price')} AS final_price, "
               "discount, category, seller_information, product_details FROM deduped")

_CLEAN_BODY_SQL = (
    "SELECT line_no, product_id, title, product_description, "
    "coalesce(rating, 0.0) AS rating, "
    f"coalesce({_plain_sql('ratings_count')}, 0.0) AS ratings_count, "
    "coalesce(initial_price, (SELECT quantile_cont(initial_price, 0.5) FROM parsed)) AS initial_price, "
    "coalesce(final_price, (SELECT quantile_cont(final_price, 0.5) FROM parsed)) AS final_price, "
    "discount, category, seller_information, product_details FROM parsed")

CLEAN_PRODUCTS_CTES_SQL = (
    f"WITH typed AS ({TYPED_LISTINGS_SQL}), filled AS ({FILLED_LISTINGS_SQL}), "
    f"deduped AS ({DEDUPED_LISTINGS_SQL}), parsed AS ({_PARSED_SQL}), "
    f"base AS ({_CLEAN_BODY_SQL}), "
    "clean AS (SELECT *, initial_price - final_price AS price_difference, "
    "rating * ratings_count AS popularity_score, CAST(1 AS BIGINT) AS quantity, "
    "final_price * 1 AS total_amount FROM base) ")

CLEAN_PRODUCTS_SQL = CLEAN_PRODUCTS_CTES_SQL + "SELECT * FROM clean"

LISTINGS_HEAD_SQL = f"SELECT * FROM ({TYPED_LISTINGS_SQL}) ORDER BY line_no LIMIT 5"

LISTINGS_TAIL_SQL = (f"SELECT * FROM (SELECT * FROM ({TYPED_LISTINGS_SQL}) ORDER BY line_no DESC LIMIT 5) "
                     "ORDER BY line_no")

LISTINGS_SHAPE_SQL = f"SELECT count(*) AS n_rows, {len(LISTING_DATA_COLUMNS)} AS n_columns FROM listings"

LISTINGS_COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, "
    f"'{'double' if c in _NUMERIC_SQL else 'string'}' AS data_type, count({c}) AS non_null_count "
    f"FROM ({TYPED_LISTINGS_SQL})" for i, c in enumerate(LISTING_DATA_COLUMNS, start=1))

LISTINGS_NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM ({TYPED_LISTINGS_SQL})" for c in _NUMERIC_SQL)

LISTINGS_TEXT_SUMMARY_SQL = " UNION ALL ".join(
    f"(SELECT '{c}' AS column_name, CAST(sum(n) OVER () AS BIGINT) AS count, count(*) OVER () AS n_distinct, v AS top_value, n AS top_count "
    f"FROM (SELECT {c} AS v, count(*) AS n FROM ({TYPED_LISTINGS_SQL}) WHERE {c} IS NOT NULL GROUP BY 1) ORDER BY n DESC, v LIMIT 1)"
    for c in _TEXT_SQL)

LISTINGS_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({MISSING_TOKENS_SQL})) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL OR {c} IN ({MISSING_TOKENS_SQL})) / nullif(count(*), 0) AS null_percent "
    "FROM listings" for c in LISTING_DATA_COLUMNS)

LISTINGS_DUPLICATE_ROWS_SQL = (
    f"SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows FROM "
    f"(SELECT count(*) AS n FROM ({TYPED_LISTINGS_SQL}) GROUP BY {', '.join(LISTING_DATA_COLUMNS)})")

LISTINGS_IMPUTE_MEDIAN_SQL = (
    f"WITH typed AS ({TYPED_LISTINGS_SQL}) SELECT line_no, " + ", ".join(
        (f"coalesce({c}, (SELECT quantile_cont({c}, 0.5) FROM typed)) AS {c}" if c in _NUMERIC_SQL else c)
        for c in LISTING_DATA_COLUMNS) + " FROM typed")

LISTINGS_IMPUTE_MODE_SQL = (
    f"WITH typed AS ({TYPED_LISTINGS_SQL}) SELECT line_no, " + ", ".join(
        (c if c in _NUMERIC_SQL else f"coalesce({c}, {_mode_sql(c, 'typed')}) AS {c}")
        for c in LISTING_DATA_COLUMNS) + " FROM typed")

LISTINGS_DROP_DUPLICATES_SQL = (
    f"WITH typed AS ({TYPED_LISTINGS_SQL}), filled AS ({FILLED_LISTINGS_SQL}) "
    f"SELECT line_no, {', '.join(LISTING_DATA_COLUMNS)} FROM ({DEDUPED_LISTINGS_SQL})")

TITLE_PRICE_PREVIEW_SQL = (
    f"WITH typed AS ({TYPED_LISTINGS_SQL}), filled AS ({FILLED_LISTINGS_SQL}) "
    f"SELECT line_no, title, final_price FROM ({DEDUPED_LISTINGS_SQL}) ORDER BY line_no LIMIT 5")

LISTING_PRICE_PARSE_SQL = (f"SELECT line_no, {_price_sql('initial_price')} AS initial_price, "
                           f"{_price_sql('final_price')} AS final_price FROM ({TYPED_LISTINGS_SQL})")

LISTING_RATING_COERCE_SQL = (f"SELECT line_no, {_plain_sql('rating')} AS rating, "
                             f"{_plain_sql('ratings_count')} AS ratings_count FROM listings")

CLEANED_FEATURE_PREVIEW_SQL = (
    CLEAN_PRODUCTS_CTES_SQL + "SELECT line_no, title, initial_price, final_price, price_difference, "
    "rating, ratings_count, popularity_score, total_amount FROM clean ORDER BY line_no LIMIT 5")

_CLEAN_COLUMNS = ["line_no", *LISTING_DATA_COLUMNS, "price_difference", "popularity_score",
                  "quantity", "total_amount"]

CLEANED_NULL_COUNTS_SQL = CLEAN_PRODUCTS_CTES_SQL + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM clean"
    for c in _CLEAN_COLUMNS)

CATEGORY_AVG_PRICE_SQL = (
    CLEAN_PRODUCTS_CTES_SQL + "SELECT category, avg(final_price) AS average_price FROM clean "
    "WHERE category IS NOT NULL GROUP BY category ORDER BY average_price DESC, category ASC")

TOP_CATEGORIES_BY_PRICE_SQL = (
    CLEAN_PRODUCTS_CTES_SQL + "SELECT CAST(row_number() OVER (ORDER BY average_price DESC, category) "
    "AS INTEGER) AS rank, category, average_price FROM (SELECT category, avg(final_price) AS average_price "
    "FROM clean WHERE category IS NOT NULL GROUP BY category) ORDER BY rank LIMIT 10")

# --- queries -----------------------------------------------------------------


def typed(spark: SparkSession, folder: str) -> DataFrame:
    """Listing lines with every data column typed from its text."""
    return typed_listings(read_listings(spark, folder))


def _stored(spark: SparkSession, folder: str, name: str, build) -> DataFrame:
    version = input_tag(__version__, files_version(spark, table_path(folder, "listings")))
    return stored_table(spark, name, version, build)


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-filled listings without repeated lines; built once for each state of the listing files."""
    return _stored(spark, folder, "deduplicated_listings", lambda: products.deduplicated_listings(typed(spark, folder)))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned product feature table; built once for each state of the listing files."""
    return _stored(spark, folder, "cleaned_listings", lambda: products.clean_deduplicated(deduplicated(spark, folder)))


def listings_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first five listing lines in file order."""
    return products.first_rows(typed(spark, folder), 5)


def listings_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The last five listing lines in file order."""
    return products.last_rows(typed(spark, folder), 5)


def listings_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and data columns of the listing table."""
    return profiling.table_shape(read_listings(spark, folder), exclude=["line_no"])


def listings_column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, inferred type and present values of each data column."""
    return profiling.column_info(typed(spark, folder), exclude=["line_no"])


def listings_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of every numeric listing column."""
    return profiling.numeric_summary(typed(spark, folder), exclude=["line_no"])


def listings_text_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Present values, different values and the most frequent value of every text listing column."""
    return profiling.text_summary(typed(spark, folder), exclude=["line_no"])


def listings_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (nulls and missing-value tokens) per listing column."""
    return profiling.null_counts(read_listings(spark, folder), exclude=["line_no"],
                                 missing_tokens=True)


def listings_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines repeating an earlier line in every data column."""
    return profiling.duplicate_row_count(typed(spark, folder), exclude=["line_no"])


def listings_impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric listing columns with gaps filled by their median."""
    return cleaning.fill_medians(typed(spark, folder), exclude=["line_no"])


def listings_impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Text listing columns with gaps filled by their mode."""
    return cleaning.fill_modes(typed(spark, folder), exclude=["line_no"])


def listings_drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-filled listings without repeated lines, first occurrences kept."""
    return deduplicated(spark, folder)


def title_price_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Title and price text of the first five de-duplicated lines."""
    return products.first_rows(deduplicated(spark, folder).select("line_no", "title", "final_price"), 5)


def listing_price_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Both listing prices read by the stripping rule, missing-value tokens as null, no filling."""
    raw = read_listings(spark, folder)
    return raw.select("line_no", *[price_number(null_if_missing(c)).alias(c) for c in products.PRICE_COLUMNS])


def listing_rating_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and rating count read as plain decimal numbers, no filling."""
    raw = read_listings(spark, folder)
    return raw.select("line_no", plain_decimal_number("rating").alias("rating"),
                      plain_decimal_number("ratings_count").alias("ratings_count"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned product feature table."""
    return cleaned(spark, folder)


def cleaned_feature_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-column feature view of the first five cleaned rows."""
    view = cleaned(spark, folder).select(
        "line_no", "title", "initial_price", "final_price", "price_difference", "rating",
        "ratings_count", "popularity_score", "total_amount")
    return products.first_rows(view, 5)


def cleaned_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls left in every cleaned column (zero wherever a value existed)."""
    return profiling.null_counts(cleaned(spark, folder), with_percent=False)


def category_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cleaned final price per category, highest first."""
    return products.category_avg_price(cleaned(spark, folder))


def top_categories_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """The ten categories with the highest mean cleaned final price."""
    return products.top_categories_by_price(cleaned(spark, folder), 10)


def folded_category_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cleaned final price per category, with case, accent and spacing
    variants of a category label merged; highest first.

    Prices are summed per raw label first, so the label fold runs once per
    distinct label; rows without a category are left out.
    """
    from pyspark.sql import functions as F
    from shopfloor.functions.text import fold_text
    per_label = (cleaned(spark, folder).where(F.col("category").isNotNull())
                 .groupBy("category").agg(F.sum("final_price").alias("price_sum"),
                                          F.count("final_price").alias("prices")))
    merged = (per_label.withColumn("category_key", fold_text(F.col("category")))
              .groupBy("category_key")
              .agg(F.sum("price_sum").alias("price_sum"), F.sum("prices").alias("prices"),
                   F.count(F.lit(1)).alias("spellings")))
    return (merged.select("category_key", "spellings",
                          F.try_divide(F.col("price_sum"), F.col("prices")).alias("average_price"))
            .orderBy(F.desc("average_price"), F.asc("category_key")))
