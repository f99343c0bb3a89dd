"""Split a change into its gain and loss parts.

``gain(d)`` is ``d`` when positive and 0 otherwise; ``loss(d)`` is ``d`` when
negative and 0 otherwise.  A NULL change gives 0 for both, so an unknown
value never adds to a node's totals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gain(delta: Column | str) -> Column:
    d = _col(delta)
    return F.when(d > 0, d).otherwise(0)


def loss(delta: Column | str) -> Column:
    d = _col(delta)
    return F.when(d < 0, d).otherwise(0)
