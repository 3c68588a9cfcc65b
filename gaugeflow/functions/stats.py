"""Aggregate expressions that stay defined on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeflow.functions.clock import col_of


def pearson(x, y, min_n: int = 3) -> Column:
    """Pearson correlation; NULL below ``min_n`` pairs or when a side is constant.

    Built from sums so that a constant side yields NULL instead of an error
    under ANSI mode.
    """
    x, y = col_of(x), col_of(y)
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    n = F.count(xs)
    cov = F.covar_samp(xs, ys)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    den = sx * sy
    return F.when((n >= min_n) & (den > 0), F.try_divide(cov, den))
