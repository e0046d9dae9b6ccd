"""Standardize city names against a lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tarnflow.functions.text import normalize_text


def standardize_cities(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Rename `city` to `raw_city` and add the canonical `city` and `province` from the lookup.

    Matching ignores case and extra spaces but is accent-sensitive. Both new columns are null for
    unmatched rows. If several cities match, the first in sort order is used to avoid join fan-out.
    """
    city_lookup = (
        cities.groupBy(normalize_text(col("city")).alias("_spelling"))
        .agg(F.min(struct("city", "province")).alias("first"))
        .select("_spelling", "first.*")
    )
    renamed = customers.withColumnRenamed("city", "raw_city")
    normalized = renamed.withColumn("_spelling", normalize_text(col("raw_city")))
    return normalized.join(city_lookup, "_spelling", "left").drop("_spelling")


def count_unmatched_cities(customers: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each `raw_city` missing from the lookup, with its `row_count`."""
    with_city = customers.filter(col("city").isNotNull())
    city_counts = with_city.groupBy("city").agg(count("*").alias("row_count"))
    unmatched = standardize_cities(city_counts, cities).filter(col("city").isNull())
    return unmatched.select("raw_city", "row_count")
