"""Column expressions: calendar days and intervals, dataset-name labels, sign split."""

from stockflow.functions.calendar import (
    day_bounds_sec,
    dir_date,
    epoch_day,
    interval_end,
    interval_number,
    interval_start,
    snapshot_day,
)
from stockflow.functions.dataset_names import (
    DATASET_NAME_PATTERN,
    acquisition_era,
    data_tier,
    name_conforms,
    processing_era,
)
from stockflow.functions.signs import gain, loss

__all__ = [
    "DATASET_NAME_PATTERN",
    "acquisition_era",
    "data_tier",
    "day_bounds_sec",
    "dir_date",
    "epoch_day",
    "gain",
    "interval_end",
    "interval_number",
    "interval_start",
    "loss",
    "name_conforms",
    "processing_era",
    "snapshot_day",
]
