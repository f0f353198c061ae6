"""The product-listing cleaning job and its category views.

Stage order is part of the result and is kept:

1. numeric columns fill gaps with their exact median, and
2. text columns fill gaps with their mode -- both over all rows, copies
   included;
3. rows equal in every data column collapse to the first occurrence;
4. prices are parsed by the stripping rule and the ones that do not parse
   take the median of the parsed prices of the remaining rows;
5. ``price_difference = initial_price - final_price``;
6. ratings and rating counts are read as plain decimal numbers, anything
   else becomes 0;
7. ``popularity_score = rating * ratings_count``, ``quantity = 1`` and
   ``total_amount = final_price * quantity``.

The de-duplicated table is staged as Parquet in the shared checkpoint
folder: the price medians and the final table both read it, so the
whole-row shuffle of step 3 runs once and later stages never replay it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.numbers import plain_decimal_number, price_number
from shopfloor.operators.cleaning import column_modes, columns_with_gaps, drop_duplicate_rows, fill_values
from shopfloor.operators.quantiles import exact_medians
from shopfloor.operators.ranking import top_k
from shopfloor.session import stage_table

PRICE_COLUMNS = ("initial_price", "final_price")
RATING_COLUMNS = ("rating", "ratings_count")
DERIVED_COLUMNS = ("price_difference", "popularity_score", "quantity", "total_amount")


def _fields(df: DataFrame, order_column: str):
    return [f for f in df.schema.fields if f.name != order_column]


def fill_gaps(typed: DataFrame, order_column: str = "line_no") -> DataFrame:
    """Stages 1 and 2: median fill of numeric columns, mode fill of text columns.

    Both statistics are taken over the same input rows; they touch
    different columns, so their order does not matter.
    """
    fields = _fields(typed, order_column)
    numeric = [f.name for f in fields if isinstance(f.dataType, T.NumericType)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    gaps = set(columns_with_gaps(typed, numeric + text))
    # Independent statistics: run their Spark jobs side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        medians_job = pool.submit(exact_medians, typed, [c for c in numeric if c in gaps])
        modes_job = pool.submit(column_modes, typed, [c for c in text if c in gaps])
        medians, modes = medians_job.result(), modes_job.result()
    return fill_values(fill_values(typed, dict.fromkeys(numeric) | medians, cast="double"), modes)


def deduplicated_listings(typed: DataFrame, order_column: str = "line_no") -> DataFrame:
    """Stages 1-3: gaps filled, repeated lines dropped keeping the first."""
    return drop_duplicate_rows(fill_gaps(typed, order_column), order_column)


def clean_products(typed: DataFrame, order_column: str = "line_no") -> DataFrame:
    """The cleaned feature table: every input column, then the derived ones."""
    return clean_filled(fill_gaps(typed, order_column), order_column)


def clean_filled(filled: DataFrame, order_column: str = "line_no") -> DataFrame:
    """Stages 3-7 on listings whose gaps are already filled."""
    return clean_deduplicated(stage_table(drop_duplicate_rows(filled, order_column), "deduplicated_listings"))


def clean_deduplicated(deduped: DataFrame) -> DataFrame:
    """Stages 4-7 on a stored table of filled listings without repeated lines."""
    types = {f.name: f.dataType for f in deduped.schema.fields}

    parsed = deduped
    for c in PRICE_COLUMNS:
        parsed = parsed.withColumn(c, price_number(c, types[c]))
    price_medians = exact_medians(parsed, list(PRICE_COLUMNS))
    parsed = fill_values(parsed, price_medians, cast="double")

    features = with_price_difference(parsed)
    for c in RATING_COLUMNS:
        features = features.withColumn(
            c, F.coalesce(plain_decimal_number(c, types[c]), F.lit(0.0)))
    features = with_total_amount(with_popularity_score(features), quantity=1)
    return features.select(*deduped.columns, *DERIVED_COLUMNS)


def with_price_difference(df: DataFrame) -> DataFrame:
    """Adds ``price_difference = initial_price - final_price`` (negative when marked up)."""
    return df.withColumn("price_difference", F.col("initial_price") - F.col("final_price"))


def with_popularity_score(df: DataFrame) -> DataFrame:
    """Adds ``popularity_score = rating * ratings_count``."""
    return df.withColumn("popularity_score", F.col("rating") * F.col("ratings_count"))


def with_total_amount(df: DataFrame, quantity: int = 1) -> DataFrame:
    """Adds a constant ``quantity`` and ``total_amount = final_price * quantity``."""
    return (df.withColumn("quantity", F.lit(quantity).cast("bigint"))
              .withColumn("total_amount", F.col("final_price") * F.col("quantity")))


def category_avg_price(cleaned: DataFrame) -> DataFrame:
    """Mean final price per non-null category, highest first."""
    return (cleaned.where(F.col("category").isNotNull())
            .groupBy("category").agg(F.avg("final_price").alias("average_price"))
            .orderBy(F.desc("average_price"), F.asc("category")))


def top_categories_by_price(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with the highest mean final price, ranked."""
    means = (cleaned.where(F.col("category").isNotNull())
             .groupBy("category").agg(F.avg("final_price").alias("average_price")))
    return top_k(means, k, [F.desc_nulls_last("average_price"), F.asc("category")])


def first_rows(df: DataFrame, n: int = 5, order_column: str = "line_no") -> DataFrame:
    """The ``n`` rows with the smallest order value (a distributed top-n)."""
    return df.orderBy(order_column).limit(n)


def last_rows(df: DataFrame, n: int = 5, order_column: str = "line_no") -> DataFrame:
    """The ``n`` rows with the largest order value, presented in ascending order."""
    return df.orderBy(F.desc(order_column)).limit(n).orderBy(order_column)
