"""Probability-row arithmetic on ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x)


def normalize_probs(a: Column) -> Column:
    """Divide by the row sum; an all-zero row stays zero."""
    s = array_sum(a)
    return F.when(s == 0, a).otherwise(F.transform(a, lambda x: x / s))


def argmax_index(a: Column) -> Column:
    """0-based index of the first maximum."""
    return F.array_position(a, F.array_max(a)).cast("int") - 1


def sigmoid(z: Column) -> Column:
    """Logistic function with the input clipped to +-500."""
    zc = F.least(F.greatest(z, F.lit(-500.0)), F.lit(500.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-zc))


def softmax(a: Column) -> Column:
    """Softmax after subtracting the row maximum."""
    m = F.array_max(a)
    e = F.transform(a, lambda x: F.exp(x - m))
    s = array_sum(e)
    return F.transform(e, lambda x: x / s)
