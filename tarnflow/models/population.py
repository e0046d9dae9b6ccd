"""Customer filters, train/test splitting and age bucketing shared by the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when

from tarnflow.operators.quality import VALID_AGE_RANGE, VALID_SALARY_RANGE

TRAIN = "train"
TEST = "test"

_TEST_SPLIT_MODULUS = 5
_YEARS_PER_STEP = 5


def has_plausible_salary() -> Column:
    """Return whether `salary` is non-null, positive and within the valid range."""
    return col("salary").between(*VALID_SALARY_RANGE)


def filter_plausible_customers(customers: DataFrame) -> DataFrame:
    """Return the customers whose age and salary are both within their valid ranges."""
    return customers.filter(
        col("age").between(*VALID_AGE_RANGE) & has_plausible_salary()
    )


def data_split() -> Column:
    """Assign ids divisible by five to `test` and the rest to `train`, so no customer is in both."""
    return when(col("id") % _TEST_SPLIT_MODULUS == 0, TEST).otherwise(TRAIN)


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into training and test sets using its `data_split` column."""
    split = col("data_split")
    return df.filter(split == TRAIN), df.filter(split == TEST)


def age_step() -> Column:
    """Return the index of the five-year bucket containing `age`."""
    return floor(col("age") / _YEARS_PER_STEP)
