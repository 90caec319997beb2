"""Sufficient statistics for linear models, computed in a single distributed pass."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    count: int
    means: np.ndarray
    covariance: np.ndarray


def pooled_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the count, means and population covariance of `columns`, skipping incomplete rows."""
    values = [F.col(name).cast("double") for name in columns]
    count, means, covariance = (
        df.dropna(subset=list(columns))
        .agg(
            F.count("*"),
            F.array(*(F.avg(x) for x in values)),
            F.array(*(F.array(*(F.covar_pop(x, y) for y in values)) for x in values)),
        )
        .first()
    )
    return Moments(
        count, np.array(means, dtype=float), np.array(covariance, dtype=float)
    )
