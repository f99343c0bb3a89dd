"""Writing results: CSV with or without a header, and run-stamped history.

Every write refuses to replace existing output.  A run-stamped write puts
each run's result in its own ``YYYY-mm-dd_HHhMMmSSs_execution_N`` folder under
a root, where N is one more than the number of entries already in the root
whose name holds the same date, or the next number that no other run has claimed;
the clock is passed in, never read inside.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockflow.sources.folders import children, create_file

# Text comes back as it was: edge spaces stay, and quotes are doubled so that backslashes are plain.
_EXACT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_csv(df: DataFrame, path: str, header: bool = False) -> str:
    """Write ``df`` as CSV; fails if ``path`` exists.

    A NULL is an empty field and the text ``null`` stays text, so the two
    kinds of missing remain distinct when the result is read back with the
    default null token.  Each part file carries its own header line.
    """
    df.write.mode("errorifexists").options(header=bool(header), **_EXACT).csv(path)
    return path


def read_csv_result(spark: SparkSession, path: str, schema: T.StructType, header: bool = False) -> DataFrame:
    """Read back a written CSV result with its schema (empty fields are NULL)."""
    # An unquoted empty field reads as the null token, a quoted one as empty text.
    # Lines end as they are written, whatever line ends the texts hold.
    exact = _EXACT | {"nullValue": "\x00", "emptyValue": "", "multiLine": True, "lineSep": "\n"}
    return spark.read.schema(schema).options(header=bool(header), **exact).csv(path)


def claim_run(spark: SparkSession, root: str, now: dt.datetime) -> str:
    """The next execution folder name under ``root`` for the clock reading ``now``, claimed for this run.

    A claim is a file that only one run can create, so runs started together get
    different numbers.
    """
    day = now.strftime("%Y-%m-%d")
    n = 1 + sum(day in entry.name for entry in children(spark, root) or [])
    while not create_file(spark, f"{root}/_claims/{day}_{n}"):
        n += 1
    return f"{now.strftime('%Y-%m-%d_%Hh%Mm%Ss')}_execution_{n}"


def write_run(df: DataFrame, root: str, now: dt.datetime, header: bool = False) -> str:
    """Write ``df`` as CSV into a new run-stamped folder under ``root``; returns its path."""
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{claim_run(spark, root.rstrip('/'), now)}"
    return write_csv(df, path, header)
