"""Count rows per category in a Parquet dataset and write the result as Parquet."""

from pyspark.sql import SparkSession

from tarnflow.functions.columns import require_columns
from tarnflow.operators.statistics import count_groups
from tarnflow.storage import files
from tarnflow.storage.table import Table


def run_count_job(
    spark: SparkSession, input_path: str, output_path: str, group_key: str = "category"
) -> Table:
    """Overwrite the output table with the row `count` for each value of `group_key`."""
    files.require_disjoint_paths(spark, input_path, output_path)
    df = spark.read.parquet(input_path)
    require_columns(df, [group_key])
    output_table = Table(spark, output_path)
    output_table.overwrite(count_groups(df, [group_key]))
    return output_table
