"""Sample data for trying out a data lake: literal rows and any number of synthetic customers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit

# Sample customer defaults: row count, cities, and parameters for generating ages and salaries.
SAMPLE_SIZE = 1000
SAMPLE_CITIES = ("Bangkok", "Chiang Mai", "Phuket")
_NAME_PREFIX = "Customer_"
_YOUNGEST_AGE = 20
_AGE_SPAN = 50
_BASE_SALARY = 30000
_SALARY_STEP = 100


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame from tuples and column names, inferring types from the values."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def generate_sample_customers(
    spark: SparkSession, count: int = SAMPLE_SIZE, cities: Sequence[str] = SAMPLE_CITIES
) -> DataFrame:
    """Generate customers with IDs 1 to `count` deterministically on the executors."""
    if count < 0:
        raise ValueError(f"cannot make {count} customers")
    customer_id = col("id")
    return spark.range(1, count + 1).select(
        customer_id,
        concat(lit(_NAME_PREFIX), customer_id.cast("string")).alias("name"),
        (_YOUNGEST_AGE + customer_id % _AGE_SPAN).cast("int").alias("age"),
        get(lit(list(cities)), ((customer_id - 1) % len(cities)).cast("int")).alias(
            "city"
        ),
        (_BASE_SALARY + _SALARY_STEP * customer_id).alias("salary"),
    )
