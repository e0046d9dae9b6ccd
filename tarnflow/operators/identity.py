"""Identity resolution: cluster the customer ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ifnull, lit

from tarnflow.functions.text import normalize_person_name
from tarnflow.operators.components import connected_components
from tarnflow.operators.joins import join_lookup

_IDENTITY_COLUMNS = ("name", "age", "city")


def build_identity_edges(customers: DataFrame) -> DataFrame:
    """Link each id (`node`) to the minimum id (`neighbour`) with the same name, age and city.

    A group of n ids is connected by n - 1 edges rather than all pairs. Rows with a null or empty
    match key produce no edges.
    """
    normalized = customers.select(
        "id", normalize_person_name(col("name")).alias("name"), "age", "city"
    )
    candidates = normalized.dropna().filter((col("name") != "") & (col("city") != ""))
    duplicate_groups = (
        candidates.groupBy(*_IDENTITY_COLUMNS)
        .agg(F.min("id").alias("neighbour"), F.max("id").alias("greatest"))
        .filter(col("neighbour") < col("greatest"))
        .drop("greatest")
    )
    matched = join_lookup(candidates, duplicate_groups, _IDENTITY_COLUMNS, "inner")
    return matched.select(col("id").alias("node"), "neighbour")


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Return each id with its `cluster_id` (minimum transitively linked id) and `cluster_size`."""
    components = connected_components(build_identity_edges(customers))
    ids = customers.select("id").dropna().distinct()
    return ids.join(components, ids.id == components.node, "left").select(
        "id",
        ifnull("component", "id").alias("cluster_id"),
        ifnull("size", lit(1)).alias("cluster_size"),
    )
