"""Reports that compare sellers and features of the product listings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators import distributions, listing_insights
from shopfloor.plans.listing_prep import CLEAN_PRODUCTS_CTES_SQL, TYPED_LISTINGS_SQL, _price_sql, cleaned, typed
from shopfloor.schemas import LISTING_DATA_COLUMNS

FEATURES = ("rating", "ratings_count", "initial_price", "final_price", "price_difference", "popularity_score")
SCATTERS = {"price_rating": ("final_price", "rating"), "difference_popularity": ("price_difference", "popularity_score")}
# Grid cells along x and y.
SCATTER_BINS = (30, 20)

# --- the same results as SQL statements (DuckDB) ----------------------------

SELLER_SUMMARY_SQL = f"""
WITH lines AS (SELECT DISTINCT {', '.join(LISTING_DATA_COLUMNS)} FROM ({TYPED_LISTINGS_SQL})),
s AS (SELECT *, CASE WHEN json_valid(seller_information) THEN seller_information::JSON END AS j FROM lines)
SELECT CASE WHEN json_type(j, '$.seller_name') = 'VARCHAR' THEN j ->> '$.seller_name' END AS seller_name,
       count(*) AS n_listings, count(DISTINCT product_id) AS n_products,
       avg(CASE WHEN json_type(j, '$.seller_rating') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           THEN CAST(j ->> '$.seller_rating' AS DOUBLE) END) AS seller_rating,
       quantile_cont({_price_sql('final_price')}, 0.5) AS median_price, avg(rating) AS average_rating
FROM s GROUP BY 1
"""

LISTING_FEATURE_CORRELATIONS_SQL = CLEAN_PRODUCTS_CTES_SQL + ", ranked AS (SELECT *, " + ", ".join(
    f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}_rank" for c in FEATURES
) + " FROM clean) " + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) FILTER ({a} IS NOT NULL AND {b} IS NOT NULL) AS n_rows, "
    f"corr({a}, {b}) AS pearson, corr({a}_rank, {b}_rank) AS spearman FROM ranked" for a, b in combinations(FEATURES, 2))

# --- queries -----------------------------------------------------------------


def seller_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Listings, products, ratings and median price per seller."""
    return listing_insights.seller_summary(typed(spark, folder))


def listing_feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations between the numeric features of the cleaned listings."""
    return listing_insights.feature_correlations(cleaned(spark, folder), FEATURES)


def binned_scatter_plots(spark: SparkSession, folder: str) -> DataFrame:
    """Both listing scatter plots as counts per grid cell."""
    clean = cleaned(spark, folder)
    charts = [distributions.scatter_points(clean, x, y, SCATTER_BINS).select(F.lit(chart).alias("chart"), "*")
              for chart, (x, y) in SCATTERS.items()]
    return charts[0].union(charts[1])
