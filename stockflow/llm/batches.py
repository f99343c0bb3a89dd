"""Size of the batches in which texts reach Python workers."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

#: Largest batches by setting: rows, and bytes.
LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 4 << 20}


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand over batches within LIMITS, unless the session has lower limits.

    Spark's defaults suit numbers; ten thousand texts, or a thousand long ones, can
    fill a worker's memory.
    """
    for name, most in LIMITS.items():
        now = re.match(r"\d+", spark.conf.get(name, None) or "")
        if not now or not 0 < int(now[0]) <= most:
            spark.conf.set(name, str(most))
