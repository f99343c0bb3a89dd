"""One call per query, with the parameters of a stock or delta run.

``stock_query`` and ``delta_query`` read the snapshot history -- the dumps
under a base directory whose names date them in a range, a single export, or a
DataFrame already loaded -- label only what the query names, apply the
optional equality filter, and either return the result or write it into a new
run-stamped folder.  Each missing date defaults to today on its own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import delta
from stockflow.operators.enrich import LABEL_SOURCES, derived_needed, enrich
from stockflow.operators.stock import aggregate_labelled, drop_null_keys, filter_equals
from stockflow.schema import KEYS, normalise_name
from stockflow.sources import dump_range, sinks


def _labelled(df: DataFrame, names: Sequence[str], groups: DataFrame | None, nodes: DataFrame | None) -> DataFrame:
    return enrich(df, groups, nodes, columns=derived_needed([normalise_name(n) for n in names]))
