"""Stock queries: how much is stored, for any keys, measures and functions.

``aggregate`` groups snapshot rows by a non-empty list of keys and applies one
aggregate function to every measure, or one function per measure.  Each
result column is named ``<function>_<measure>``.  Measures are whole numbers
(bytes are stored as doubles), so they are cast to ``bigint`` before
aggregating, which keeps totals past 2^53 exact.  With ``wide`` sums are decimals of
up to 38 digits, for totals beyond 64 bits; they combine before the shuffle alike.

Summing several days without ``now`` among the keys gives byte-days, not
occupancy; restrict the input to one day for a true stock figure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.enrich import LABEL_SOURCES, derived_needed, enrich
from stockflow.runtime import checkpoint_root
from stockflow.schema import FUNCTIONS, MEASURES, MISSING_LABEL, normalise_name

# Rows are ordered by dump instant, then replica, for first and last.
FIRST_LAST_ORDER = ("now_sec", "block_name", "node_name")

# Type of sums that may exceed 64 bits.
WIDE = "decimal(38,0)"


def _every_row(condition: Column) -> Column:
    """The condition, evaluated on every row.

    A label holds the check for ids missing from its lookup.  From a plain
    condition on the label Spark may conclude that unmatched rows cannot pass and
    drop them in the join, unchecked; from one that looks random it concludes
    nothing.
    """
    return F.when(F.rand(0) >= 0, condition)


def filter_equals(df: DataFrame, field: str, value: object) -> DataFrame:
    """Keep rows whose ``field`` equals ``value`` (exact, case-sensitive).

    The value is converted to the column's type first; a value that cannot be
    converted matches nothing instead of failing the job.
    """
    name = normalise_name(field)
    dtype = df.schema[name].dataType
    return df.filter(_every_row(F.col(name) == F.lit(value).try_cast(dtype)))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a missing key: SQL NULL, or the label ``'null'`` for strings."""
    cond: Column | None = None
    for k in (normalise_name(k) for k in keys):
        c = F.col(k).isNotNull()
        if df.schema[k].dataType.typeName() == "string":
            c = c & (F.col(k) != F.lit(MISSING_LABEL))
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(_every_row(cond))


def _total(measure: str, wide: bool) -> Column:
    x = F.col(measure).cast("bigint")
    return F.sum(x.cast(WIDE)) if wide else F.sum(x)


def _measure_expr(fn: str, measure: str, wide: bool = False) -> Column:
    x = F.col(measure).cast("bigint")
    if fn == "sum":
        agg = _total(measure, wide)
    elif fn == "count":
        agg = F.count(x)
    elif fn == "min":
        agg = F.min(x)
    elif fn == "max":
        agg = F.max(x)
    elif fn == "mean":
        agg = F.try_divide(_total(measure, wide).cast("double"), F.count(x))
    elif fn == "first":
        agg = F.min_by(x, F.struct(*[F.col(c) for c in FIRST_LAST_ORDER]))
    elif fn == "last":
        agg = F.max_by(x, F.struct(*[F.col(c) for c in FIRST_LAST_ORDER]))
    else:
        raise ValueError(f"unknown aggregate function {fn!r}; expected one of {FUNCTIONS}")
    return agg.alias(f"{fn}_{measure}")


def pair_functions(measures: Sequence[str], functions: Sequence[str]) -> list[tuple[str, str]]:
    """Pair functions with measures: one function for all, or one per measure."""
    ms = [normalise_name(m) for m in measures]
    fs = [normalise_name(f) for f in functions]
    for m in ms:
        if m not in MEASURES:
            raise ValueError(f"unknown measure {m!r}; expected one of {MEASURES}")
    for f in fs:
        if f not in FUNCTIONS:
            raise ValueError(f"unknown aggregate function {f!r}; expected one of {FUNCTIONS}")
    if len(fs) == 1:
        fs = fs * len(ms)
    if len(fs) != len(ms):
        raise ValueError(f"give one function or one per measure: {len(fs)} functions for {len(ms)} measures")
    return list(zip(fs, ms))


def sort_columns(
    df: DataFrame, order: Sequence[str], ascending: Sequence[bool] | bool | None = None
) -> list[Column]:
    """Sort columns for ``order``; a bare measure name means its aggregate.

    NULLs sort first ascending and last descending.
    """
    names = [normalise_name(o) for o in order]
    if ascending is None or isinstance(ascending, bool):
        asc = [True if ascending is None else ascending] * len(names)
    else:
        asc = [bool(a) for a in ascending]
        if len(asc) != len(names):
            raise ValueError(f"give no directions or one per sort column: {len(asc)} for {len(names)}")
    cols = []
    for name, up in zip(names, asc):
        if name not in df.columns:
            matches = [c for c in df.columns if c.endswith("_" + name) and c.split("_", 1)[0] in FUNCTIONS]
            if len(matches) != 1:
                raise ValueError(f"cannot sort by {name!r}: not a result column")
            name = matches[0]
        cols.append(F.col(name).asc_nulls_first() if up else F.col(name).desc_nulls_last())
    return cols


def aggregate(
    df: DataFrame,
    keys: Sequence[str] = ("dataset_name", "node_name"),
    measures: Sequence[str] = ("block_files", "block_bytes"),
    functions: Sequence[str] = ("sum",),
    order: Sequence[str] | None = None,
    ascending: Sequence[bool] | bool | None = None,
    limit: int | None = None,
    wide: bool = False,
) -> DataFrame:
    """Group by ``keys`` and aggregate each measure with its function.

    The plan is a partial (map-side) aggregate, one shuffle on the keys and a
    final aggregate, so a key holding a large share of the rows is reduced
    before it is shuffled.  ``order`` sorts the result; ``limit`` keeps the
    first rows of that order (planned as a top-k, not a full sort).
    """
    ks = [normalise_name(k) for k in keys]
    if not ks:
        raise ValueError("give at least one key")
    exprs = [_measure_expr(f, m, wide) for f, m in pair_functions(measures, functions)]
    out = df.groupBy(*ks).agg(*exprs)
    if order:
        out = out.orderBy(*sort_columns(out, order, ascending))
    if limit is not None:
        out = out.limit(int(limit))
    return out


# Functions that combine from per-part results: (part aggregates, how parts combine).
_DECOMPOSABLE = {"sum", "count", "min", "max", "mean"}


def aggregate_labelled(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    functions: Sequence[str] = ("sum",),
    groups: DataFrame | None = None,
    nodes: DataFrame | None = None,
    on_unknown: str = "fail",
    where: Callable[[DataFrame], DataFrame] | None = None,
    where_labels: Sequence[str] = (),
    order: Sequence[str] | None = None,
    ascending: Sequence[bool] | bool | None = None,
    limit: int | None = None,
    wide: bool = False,
) -> DataFrame:
    """Aggregate snapshot rows by keys that include derived labels.

    Every label is a function of a few snapshot columns (the dataset name, the
    node and group ids, the instant).  The rows are therefore first aggregated
    by those source columns -- a map-side-combined hash aggregate -- and only
    the resulting combinations are labelled (names parsed, lookups probed) and
    aggregated again by the requested keys.  Sums, counts, minima, maxima and
    means combine exactly from the parts; ``first`` and ``last`` are computed
    on labelled rows directly.  So are results per day: each dump has its own
    instant, so combining by instant and dataset name would leave most rows and
    shuffle them with their long names.

    ``where`` filters the labelled rows (it may read the keys and the labels
    named in ``where_labels``) before the final aggregate.
    """
    ks = [normalise_name(k) for k in keys]
    pairs = pair_functions(measures, functions)
    wanted = list(dict.fromkeys([*ks, *(normalise_name(w) for w in where_labels)]))
    derived = derived_needed(wanted)
    if "now" in wanted or any(f not in _DECOMPOSABLE for f, _ in pairs):
        labelled = enrich(df, groups, nodes, derived, on_unknown)
        labelled = where(labelled) if where else labelled
        return aggregate(labelled, keys, measures, functions, order, ascending, limit, wide)
    sources = list(dict.fromkeys(s for k in wanted for s in LABEL_SOURCES.get(k, [k])))
    parts: dict[str, Column] = {}
    for f, m in pairs:
        x = F.col(m).cast("bigint")
        if f in ("sum", "mean"):
            parts[f"_sum_{m}"] = _total(m, wide)
        if f in ("count", "mean"):
            parts[f"_count_{m}"] = F.count(x)
        if f == "min":
            parts[f"_min_{m}"] = F.min(x)
        if f == "max":
            parts[f"_max_{m}"] = F.max(x)
    per_source = df.groupBy(*sources).agg(*[c.alias(n) for n, c in parts.items()])
    labelled = enrich(per_source, groups, nodes, derived, on_unknown)
    labelled = where(labelled) if where else labelled
    final = []
    for f, m in pairs:
        if f == "sum":
            agg = F.sum(f"_sum_{m}")
        elif f == "count":
            agg = F.sum(f"_count_{m}").cast("bigint")
        elif f == "min":
            agg = F.min(f"_min_{m}")
        elif f == "max":
            agg = F.max(f"_max_{m}")
        else:
            agg = F.try_divide(F.sum(f"_sum_{m}").cast("double"), F.sum(f"_count_{m}"))
        final.append(agg.alias(f"{f}_{m}"))
    out = labelled.groupBy(*ks).agg(*final)
    if order:
        out = out.orderBy(*sort_columns(out, order, ascending))
    if limit is not None:
        out = out.limit(int(limit))
    return out


def with_position(df: DataFrame, sort_cols: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Sort ``df`` and number its rows 1, 2, ... in that order, without one task.

    The sorted rows are range-partitioned and tagged with an increasing id, then
    checkpointed so that the per-partition row counts and the rows agree.  The
    counts (one row per partition) give each partition's offset.
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*sort_cols).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row_id"), 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).drop("_n")
    pos = F.col("_offset") + F.col("_row_id").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    out = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(position_col, pos.cast("int"))
    return out.drop("_row_id", "_part", "_offset").orderBy(*sort_cols)


def top_rows(df: DataFrame, sort_cols: Sequence[Column], n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``sort_cols`` order, numbered 1..n.

    Planned as a top-k (each task keeps its best ``n``), so only ``n`` rows per
    task are merged.
    """
    top = df.orderBy(*sort_cols).limit(int(n))
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*sort_cols)).cast("int"))
