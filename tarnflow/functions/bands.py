"""Bin numeric values into labelled bands."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import col, when

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Bands:
    """Ascending, exclusive upper bounds and their labels. The last band has no upper bound."""

    limits: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if not self.limits or len(self.labels) != len(self.limits) + 1:
            raise ValueError(
                "bands need at least one limit, and one more label than limits"
            )
        if any(lower >= upper for lower, upper in pairwise(self.limits)):
            raise ValueError(f"band limits must ascend: {self.limits}")

    def label(self, value: Column | str, null_label: str | None = None) -> Column:
        """Return the band label for `value`. Nulls get `null_label`, or the last label if unset."""
        value = col(value) if isinstance(value, str) else value
        band = when(value < self.limits[0], self.labels[0])
        for limit, label in zip(self.limits[1:], self.labels[1:]):
            band = band.when(value < limit, label)
        if null_label is not None:
            band = band.when(value.isNull(), null_label)
        return band.otherwise(self.labels[-1])


# The standard customer bands: age in years and annual salary.
AGE_BANDS = Bands(limits=(30, 50), labels=("Young", "Middle", "Senior"))
SALARY_BANDS = Bands(limits=(40000, 70000), labels=("Low", "Medium", "High"))
