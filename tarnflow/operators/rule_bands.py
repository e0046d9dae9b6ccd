"""Assign customers to bands using user-defined schemes from a rules table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    ifnull,
    inline,
    lit,
    min_by,
    sequence,
    struct,
)

from tarnflow.functions.numbers import magnitude_slice
from tarnflow.operators.running import with_running_aggregates
from tarnflow.operators.statistics import (
    merge_partials,
    finalize_partials,
    compute_partial_statistics,
)

_MEASURES = ("age", "salary")
_RULE_SET_KEYS = ("scheme", "applies_to")
_BINS_PER_DOUBLING = 4
# Sentinel bin beyond the 64-bit integer range. It holds nulls, which only catch-all rules match.
_MAX_BIN = 64 * _BINS_PER_DOUBLING


def summarise_rule_bands(customers: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute `customer_count` and `avg_salary` per scheme, measure, band and city.

    In each rule set, a customer matches the rule with the smallest `upper_bound` above their age
    or salary, with ties broken by lowest `rule_id`. A null bound is unbounded and is the only
    bound that matches null values. The band is null if no rule matches.

    Customers are pre-aggregated to one row per city and value. A binned range join compares each
    row only with the rules that overlap its bin, so no limit on the number of rules is assumed.
    """
    unpivoted = customers.select(
        "city", "salary", inline(array(*map(_measure_struct, _MEASURES)))
    )
    value = col("value")
    partials = compute_partial_statistics(unpivoted, ["applies_to", "value", "city"])
    above_lower = (
        col("lower_bound").isNull() | value.isNull() | (value >= col("lower_bound"))
    )
    below_upper = col("upper_bound").isNull() | (value < col("upper_bound"))
    banded = (
        partials.withColumn("slice", _slice(value, _MAX_BIN))
        .join(_build_rule_intervals(rules), ["applies_to", "slice"])
        .filter(above_lower & below_upper)
    )
    keys = (*_RULE_SET_KEYS, "band", "city")
    return finalize_partials(merge_partials(banded, keys), keys).drop(
        "min_salary", "max_salary"
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    """Convert each rule set to disjoint, exhaustive intervals, with one row per overlapping bin."""
    upper = col("upper_bound")
    valid_rules = rules.filter(col("applies_to").isin(*_MEASURES))
    # Add an unlabelled catch-all to every rule set. A user-defined catch-all takes precedence.
    fallbacks = valid_rules.select(*_RULE_SET_KEYS, lit(True).alias("is_fallback"))
    effective_rules = (
        valid_rules.withColumn("is_fallback", lit(False))
        .unionByName(fallbacks, allowMissingColumns=True)
        .groupBy(*_RULE_SET_KEYS, upper)
        .agg(min_by("band", struct("is_fallback", "rule_id")).alias("band"))
    )
    last_bin = _slice(upper, _MAX_BIN)
    intervals = with_running_aggregates(
        effective_rules,
        {"bound": upper},
        F.max,
        _RULE_SET_KEYS,
        last_bin,
        [upper.asc_nulls_last()],
    ).select(*effective_rules.columns, col("bound_before").alias("lower_bound"))
    first_bin = _slice(col("lower_bound"), -_MAX_BIN)
    return intervals.withColumn("slice", explode(sequence(first_bin, last_bin)))


def _measure_struct(name: str) -> Column:
    return struct(
        lit(name).alias("applies_to"), col(name).cast("bigint").alias("value")
    )


def _slice(value: Column, null_bin: int) -> Column:
    return ifnull(magnitude_slice(value, _BINS_PER_DOUBLING), lit(null_bin))
