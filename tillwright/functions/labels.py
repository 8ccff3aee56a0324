"""Business rules that map numeric values to labels."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class ThresholdScale:
    """Thresholds that bucket numeric values into labelled ranges.

    A value gets the label of the highest threshold it exceeds, or ``lowest`` if it exceeds none.
    With ``inclusive``, a value equal to a threshold also qualifies. Null and NaN get a null label.
    """

    cut_offs: Mapping[str, float]
    lowest: str
    inclusive: bool = False

    def reaches(self, value: ColumnOrName, label: str) -> Column:
        """Check whether the value qualifies for ``label`` or higher. Return null for null input."""
        value = as_column(value)
        threshold = self.cut_offs[label]
        return value >= threshold if self.inclusive else value > threshold

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the range that contains the value."""
        result = _null_if_missing(as_column(value))
        for label in sorted(self.cut_offs, key=self.cut_offs.get, reverse=True):
            result = result.when(self.reaches(value, label), label)
        return result.otherwise(self.lowest)


TOP_SELLER = "Top Seller"
MID_PERFORMER = "Mid Performer"
LOW_PERFORMER = "Low Performer"

# Thresholds and labels defined by the retailer.
PERFORMANCE_TIER = ThresholdScale({TOP_SELLER: 900, MID_PERFORMER: 500}, LOW_PERFORMER)
REVENUE_BAND = ThresholdScale({"High": 1000, "Medium": 500}, "Low")
PERFORMER = ThresholdScale({"top performer": 500}, "low performer", inclusive=True)
WEEK_STRENGTH = ThresholdScale({"Strong Week": 100}, "Average Week")
SALES_REVIEW = ThresholdScale({"Strong": 120}, "Needs review", inclusive=True)
WEATHER = ThresholdScale({"Warm": 75}, "Cooler")
GRADE = ThresholdScale({"Pass": 70}, "Fail", inclusive=True)


def sign_label(value: ColumnOrName) -> Column:
    """Return ``Positive``, ``Zero`` or ``Negative``, or null if the value is null or NaN."""
    value = as_column(value)
    return (
        _null_if_missing(value)
        .when(value > 0, "Positive")
        .when(value == 0, "Zero")
        .otherwise("Negative")
    )


def _null_if_missing(value: Column) -> Column:
    # Spark orders NaN above every number, so it would otherwise get the highest label.
    return F.when(value.isNull() | F.isnan(value), F.lit(None))
