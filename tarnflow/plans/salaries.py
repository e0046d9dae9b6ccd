"""Salary reports that supplement the published city statistics."""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.operators.distribution import (
    compare_with_peers,
    exact_percentiles,
    get_top_ranked,
    with_quantile_band,
)
from tarnflow.operators.enrich import with_age_band, with_export_month
from tarnflow.operators.outliers import sigma_clip_salaries, get_outlier_rows
from tarnflow.operators.rule_bands import summarise_rule_bands
from tarnflow.operators.sampling import stratified_sample
from tarnflow.operators.sketches import estimate_quantiles
from tarnflow.operators.statistics import (
    CITY_AND_AGE,
    crosstab_bands,
    roll_up_provinces,
)
from tarnflow.plans import _sql
from tarnflow.sources.feeds import BAND_RULES, CITIES, EXTRACT, SNAPSHOTS
from tarnflow.storage.scratch import create_scratch_dir
from tarnflow.storage.table import Table


def rule_table_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer count and mean salary per city and band for each rule table scheme."""
    return summarise_rule_bands(
        EXTRACT.read(spark, data_dir), BAND_RULES.read(spark, data_dir)
    )


RULE_TABLE_BANDS_SQL = """
WITH sets AS (
    SELECT scheme, applies_to,
        list(struct_pack(upper_bound, band) ORDER BY upper_bound NULLS LAST, rule_id) AS rules
    FROM band_rules GROUP BY ALL),
measured AS (
    SELECT city, salary, unnest(['age', 'salary']) AS applies_to, unnest([age, salary]) AS amount
    FROM customer_extract)
SELECT scheme, applies_to,
    [r.band FOR r IN rules IF r.upper_bound IS NULL OR r.upper_bound > amount][1] AS band,
    city, count(*) AS customer_count, avg(salary) AS avg_salary
FROM measured JOIN sets USING (applies_to) GROUP BY 1, 2, 3, 4
"""


def band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate age and salary bands per city, with a separate category for nulls."""
    return crosstab_bands(EXTRACT.read(spark, data_dir))


BAND_CROSSTAB_SQL = f"""
SELECT city, if(age IS NULL, 'Unknown', {_sql.AGE_BAND}) AS age_category,
    count(*) FILTER (salary < 40000) AS low_count,
    count(*) FILTER (salary >= 40000 AND salary < 70000) AS medium_count,
    count(*) FILTER (salary >= 70000) AS high_count,
    count(*) FILTER (salary IS NULL) AS unknown_count, count(*) AS customer_count
FROM customer_extract GROUP BY ALL
"""


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the city statistics with city and province subtotals and a grand total."""
    return roll_up_provinces(
        EXTRACT.read(spark, data_dir), CITIES.read(spark, data_dir)
    )


PROVINCE_ROLLUP_SQL = f"""
SELECT CASE grouping(province, city, age_category)
        WHEN 0 THEN 'age_band' WHEN 1 THEN 'city' WHEN 3 THEN 'province' ELSE 'total' END AS grain,
    province, city, age_category, {_sql.STATISTICS}
FROM (SELECT province, {_sql.CITY_AND_AGE}, salary
    FROM customer_extract LEFT JOIN cities USING (city))
GROUP BY ROLLUP (province, city, age_category) HAVING count(*) > 0
"""


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles and the 99th percentile per city and age band."""
    return exact_percentiles(with_age_band(EXTRACT.read(spark, data_dir)), CITY_AND_AGE)


SALARY_PERCENTILES_SQL = f"""
SELECT city, age_category, n AS salary_count,
    {", ".join(f"sorted[({p} * n + 99) // 100] AS p{p}" for p in (25, 50, 75, 99))}
FROM (SELECT {_sql.CITY_AND_AGE}, count(*) AS n, list(salary ORDER BY salary) AS sorted
    FROM customer_extract WHERE salary IS NOT NULL GROUP BY ALL)
"""


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper salary quantiles per city and month across all daily exports."""
    snapshots_df = with_export_month(SNAPSHOTS.read(spark, data_dir))
    return estimate_quantiles(snapshots_df, ["city", "year_month"])


def top_earners(spark: SparkSession, data_dir: str, ranks: int = 3) -> DataFrame:
    """Return the highest-paid customers per city and age band, including ties."""
    return get_top_ranked(
        with_age_band(EXTRACT.read(spark, data_dir)), CITY_AND_AGE, ranks
    )


TOP_EARNERS_SQL = f"""
SELECT *, {_sql.AGE_BAND} AS age_category,
    rank() OVER (PARTITION BY city, age_category ORDER BY salary DESC)::INT AS salary_rank
FROM (SELECT DISTINCT * FROM customer_extract WHERE salary IS NOT NULL) QUALIFY salary_rank <= 3
"""


def salary_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's salary with peers in the same city and age band."""
    customers_df = with_age_band(EXTRACT.read(spark, data_dir))
    return compare_with_peers(
        customers_df.select("id", *CITY_AND_AGE, "salary"), CITY_AND_AGE
    )


SALARY_PEER_COMPARISON_SQL = f"""
SELECT *, avg(salary) OVER peers AS peer_avg_salary,
    salary / nullif(peer_avg_salary, 0) AS salary_ratio,
    CASE WHEN salary IS NOT NULL
        THEN (rank() OVER (peers ORDER BY salary) - 1) / count(salary) OVER peers END AS share_below
FROM (SELECT id, {_sql.CITY_AND_AGE}, salary FROM customer_extract)
WINDOW peers AS (PARTITION BY city, age_category)
"""


def salary_decile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a salary decile, with bounds computed from the data."""
    return with_quantile_band(
        EXTRACT.read(spark, data_dir).select("id", "city", "salary")
    )


SALARY_DECILE_BANDS_SQL = """
SELECT *, min(salary) OVER band AS decile_min, max(salary) OVER band AS decile_max
FROM (
    SELECT id, city, salary, CASE WHEN salary IS NOT NULL
        THEN 1 + 10 * (rank() OVER (ORDER BY salary) - 1) // count(salary) OVER () END::INT
        AS decile
    FROM customer_extract)
WINDOW band AS (PARTITION BY decile)
"""


def clipped_city_statistics(
    spark: SparkSession, data_dir: str, num_stddevs: float = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute city statistics excluding salary outliers, and save the outliers for inspection."""
    customers_df = with_age_band(EXTRACT.read(spark, data_dir))
    clipped_stats_df = sigma_clip_salaries(
        customers_df, CITY_AND_AGE, num_stddevs, max_iterations
    )
    outliers_table = Table(spark, create_scratch_dir(spark, "salary_outliers"))
    outliers_table.overwrite(
        get_outlier_rows(customers_df, clipped_stats_df, CITY_AND_AGE)
    )
    return clipped_stats_df


def stratified_customer_sample(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Write a weighted 10% sample, stratified by city and age band, for use in notebooks."""
    customers_df = with_age_band(EXTRACT.read(spark, data_dir))
    sample_table = Table(spark, create_scratch_dir(spark, "customer_sample"))
    sample_table.overwrite(stratified_sample(customers_df, CITY_AND_AGE, seed=seed))
    return sample_table.read()
