"""Array expressions: first maximum, one-hot indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(values: Column) -> Column:
    """0-based position of the first maximal element.

    Spark orders NaN above every number and treats NaN as equal to NaN, so a
    NaN element is the maximum and the first NaN wins.  Null elements are
    skipped.  Null or empty arrays give null.
    """
    top = F.array_max(values)
    return (F.array_position(values, top) - 1).cast("int")


def one_hot(label: Column, categories: Column) -> Column:
    """1.0 at the label's position among ``categories``, 0.0 elsewhere."""
    return F.transform(
        categories, lambda c: F.when(c == label, 1.0).otherwise(0.0)
    )
