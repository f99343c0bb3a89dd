"""Schemas of the snapshot export and the lookups, and the query vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 positional fields of one replica-snapshot export line, in file order.
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("now_sec", T.DoubleType()),
    ("dataset_name", T.StringType()),
    ("dataset_id", T.LongType()),
    ("dataset_is_open", T.StringType()),
    ("dataset_time_create", T.DoubleType()),
    ("dataset_time_update", T.DoubleType()),
    ("block_name", T.StringType()),
    ("block_id", T.LongType()),
    ("block_files", T.IntegerType()),
    ("block_bytes", T.DoubleType()),
    ("block_is_open", T.StringType()),
    ("block_time_create", T.DoubleType()),
    ("block_time_update", T.DoubleType()),
    ("node_name", T.StringType()),
    ("node_id", T.LongType()),
    ("br_is_active", T.StringType()),
    ("br_src_files", T.IntegerType()),
    ("br_src_bytes", T.DoubleType()),
    ("br_dest_files", T.IntegerType()),
    ("br_dest_bytes", T.DoubleType()),
    ("br_node_files", T.IntegerType()),
    ("br_node_bytes", T.DoubleType()),
    ("br_xfer_files", T.IntegerType()),
    ("br_xfer_bytes", T.DoubleType()),
    ("br_is_custodial", T.StringType()),
    ("br_user_group_id", T.LongType()),
    ("replica_time_create", T.DoubleType()),
    ("replica_time_update", T.DoubleType()),
]

SNAPSHOT_COLUMNS: list[str] = [name for name, _ in SNAPSHOT_FIELDS]

SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in SNAPSHOT_FIELDS])

# Columns the stored history adds to the 28 export fields.
LOAD_COLUMNS: list[str] = ["dump_dir", "loaded_at"]

USER_GROUP_SCHEMA = T.StructType(
    [T.StructField("user_group_id", T.LongType(), True), T.StructField("user_group_name", T.StringType(), True)]
)
NODE_SCHEMA = T.StructType(
    [
        T.StructField("node_id", T.LongType(), True),
        T.StructField("node_name", T.StringType(), True),
        T.StructField("node_kind", T.StringType(), True),
        T.StructField("node_technology", T.StringType(), True),
    ]
)

# Columns added by enrichment, in the order they are appended.
DERIVED_COLUMNS: list[str] = ["br_user_group", "node_kind", "now", "acquisition_era", "data_tier"]

# Keys a stock query may group or filter on.
KEYS: list[str] = [
    "now",
    "now_sec",
    "dataset_name",
    "block_name",
    "node_name",
    "br_is_custodial",
    "br_user_group",
    "data_tier",
    "acquisition_era",
    "processing_era",
    "node_kind",
]

# Other accepted spellings of a key, mapped to its column.
KEY_ALIASES: dict[str, str] = {"br_is_custiodial": "br_is_custodial"}

# Replica measures: files and bytes of the block, and of the replica as a
# transfer source, as subscribed, as stored on the node and as in transfer.
MEASURES: list[str] = [
    "block_files",
    "block_bytes",
    "br_src_files",
    "br_src_bytes",
    "br_dest_files",
    "br_dest_bytes",
    "br_node_files",
    "br_node_bytes",
    "br_xfer_files",
    "br_xfer_bytes",
]

# Stock aggregate functions.
FUNCTIONS: list[str] = ["sum", "count", "min", "max", "first", "last", "mean"]

# The label that stands for a missing derived value (distinct from SQL NULL).
MISSING_LABEL = "null"


def normalise_name(name: str) -> str:
    """Lower-case and strip a key, measure or function name and resolve aliases."""
    n = name.strip().lower()
    return KEY_ALIASES.get(n, n)


# Stored snapshot history: the export fields plus where and when a dump landed.
HISTORY_SCHEMA = T.StructType(
    SNAPSHOT_SCHEMA.fields
    + [T.StructField("dump_dir", T.StringType(), True), T.StructField("loaded_at", T.TimestampType(), True)]
)

# Raw export lines awaiting parsing.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("dump_dir", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# One entry of the dump base directory listing.
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("entry_name", T.StringType(), True),
        T.StructField("path", T.StringType(), True),
        T.StructField("entry_type", T.StringType(), True),
        T.StructField("replication", T.IntegerType(), True),
        T.StructField("owner", T.StringType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("modified_at", T.TimestampType(), True),
    ]
)

# Known schema of each stored table, so that reading never infers one.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "replica_snapshots": HISTORY_SCHEMA,
    "snapshot_lines": LINES_SCHEMA,
    "user_groups": USER_GROUP_SCHEMA,
    "storage_nodes": NODE_SCHEMA,
    "dump_listing": LISTING_SCHEMA,
}
