"""Label snapshot rows with their user group, node kind, day and name parts.

Lookups are joined by id as many-to-one left joins, so the row count never
changes.  A NULL id gives the label ``'null'``.  An id missing from its lookup
fails the job with a message naming the id -- but only if the label is used,
because the check is an expression inside the plan, not a separate pass.
``on_unknown="null"`` labels such rows ``'null'`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.calendar import snapshot_day
from stockflow.functions.dataset_names import label, name_parts
from stockflow.schema import DERIVED_COLUMNS, MISSING_LABEL


def _lookup_label(
    df: DataFrame,
    lookup: DataFrame,
    fact_id: str,
    lookup_id: str,
    lookup_value: str,
    out_col: str,
    what: str,
    on_unknown: str,
) -> DataFrame:
    if on_unknown not in ("fail", "null"):
        raise ValueError("on_unknown must be 'fail' or 'null'")
    side = lookup.selectExpr(
        f"CAST(`{lookup_id}` AS BIGINT) AS _lk_id",
        f"`{lookup_value}` AS _lk_value",
        "true AS _lk_known",
    )
    joined = df.join(side, F.col(fact_id) == F.col("_lk_id"), "left")
    fid = f"`{fact_id}`"
    if on_unknown == "fail":
        unknown = f"raise_error(concat('unknown {what} id ', CAST({fid} AS STRING)))"
    else:
        unknown = f"'{MISSING_LABEL}'"
    label_sql = (
        f"CASE WHEN {fid} IS NULL THEN '{MISSING_LABEL}' WHEN _lk_known IS NULL THEN {unknown} "
        "ELSE _lk_value END"
    )
    keep = [c for c in df.columns if c != out_col]
    return joined.select(*keep, F.expr(label_sql).alias(out_col))


def label_user_group(df: DataFrame, groups: DataFrame, on_unknown: str = "fail") -> DataFrame:
    """Append ``br_user_group``: the group name of ``br_user_group_id``."""
    return _lookup_label(
        df, groups, "br_user_group_id", "user_group_id", "user_group_name", "br_user_group", "user group", on_unknown
    )


def label_node_kind(df: DataFrame, nodes: DataFrame, on_unknown: str = "fail") -> DataFrame:
    """Append ``node_kind``: Disk, MSS or Buffer, looked up by ``node_id``."""
    return _lookup_label(df, nodes, "node_id", "node_id", "node_kind", "node_kind", "node", on_unknown)


# Name labels and the field of the parts struct each one reads.
NAME_LABELS = {"acquisition_era": "era", "processing_era": "processing", "data_tier": "tier"}
PARTS = "_name_parts"


def enrich(
    df: DataFrame,
    groups: DataFrame | None = None,
    nodes: DataFrame | None = None,
    columns: Sequence[str] = DERIVED_COLUMNS,
    on_unknown: str = "fail",
) -> DataFrame:
    """Append the derived columns named in ``columns`` to snapshot rows.

    Only the lookups a requested column needs are joined: Catalyst does not
    remove an unused left join by itself.
    """
    out = df
    for c in columns:
        if c == "br_user_group":
            if groups is None:
                raise ValueError("br_user_group needs the user-group lookup")
            out = label_user_group(out, groups, on_unknown)
        elif c == "node_kind":
            if nodes is None:
                raise ValueError("node_kind needs the node lookup")
            out = label_node_kind(out, nodes, on_unknown)
        elif c != "now" and c not in NAME_LABELS:
            raise ValueError(f"unknown derived column {c!r}")
    added = []
    if "now" in columns:
        added.append(snapshot_day("now_sec").alias("now"))
    name_labels = [c for c in columns if c in NAME_LABELS]
    if name_labels:
        # The parts are computed once per row (own projection) and each label reads a field.
        out = out.select("*", name_parts("dataset_name").alias(PARTS))
        added += [label(F.col(PARTS)[NAME_LABELS[c]], "dataset_name").alias(c) for c in name_labels]
    if added:
        out = out.select(*[c for c in out.columns if c != PARTS], *added)
    return out


def derived_needed(names: Sequence[str]) -> list[str]:
    """The derived columns among ``names``, in enrichment order."""
    wanted = set(names)
    return [c for c in [*DERIVED_COLUMNS, "processing_era"] if c in wanted]


# The snapshot columns each derived label is a function of.
LABEL_SOURCES: dict[str, list[str]] = {
    "br_user_group": ["br_user_group_id"],
    "node_kind": ["node_id"],
    "now": ["now_sec"],
    "acquisition_era": ["dataset_name"],
    "processing_era": ["dataset_name"],
    "data_tier": ["dataset_name"],
}
