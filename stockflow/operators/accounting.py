"""Accounts of stored bytes: byte-days per month, and a daily ledger of what changed.

A day's stock is its latest dump.  For byte-days a day without a dump has the stock of
the day before, so each dump counts for as many days as it stands for; nothing is
copied per day.  Their totals are decimals of up to 38 digits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.enrich import LABEL_SOURCES, derived_needed, enrich
from stockflow.operators.replicas import REPLICA, daily_stock, first_landed, latest_dumps
from stockflow.operators.stock import WIDE, drop_null_keys, filter_equals
from stockflow.schema import KEYS, MEASURES, normalise_name


def stock_months(history: DataFrame) -> DataFrame:
    """now_sec, month (its first date) and days of every day's latest dump: how many days of the month it stands for."""
    until = F.coalesce(F.date_sub("next_day", 1), F.col("day"))
    months = F.explode(F.expr("sequence(trunc(day, 'MM'), trunc(until, 'MM'), INTERVAL 1 MONTH)")).alias("month")
    spread = latest_dumps(history).withColumn("until", until).select("now_sec", "day", "until", months)
    days = F.datediff(F.least("until", F.last_day("month")), F.greatest("day", "month")) + 1
    return spread.select("now_sec", "month", days.alias("days"))


def _known(name: str, allowed: list[str], what: str) -> str:
    if normalise_name(name) not in allowed:
        raise ValueError(f"unknown {what} {name!r}; expected one of {allowed}")
    return normalise_name(name)


def byte_days(
    history: DataFrame,
    groups: DataFrame,
    nodes: DataFrame,
    keys: Sequence[str] = ("br_user_group", "node_kind"),
    measure: str = "br_node_bytes",
    filt: tuple[str, object] | None = None,
    keep_missing: bool = False,
) -> DataFrame:
    """month, ``keys`` and byte_days: the exact total of ``measure`` over the month's days.

    ``filt`` keeps the rows whose key equals a value.  Rows with a missing key are
    left out unless ``keep_missing``; a total without any known value is 0.
    """
    keys = [_known(k, KEYS, "key") for k in keys]
    measure = _known(measure, MEASURES, "measure")
    wanted = keys + ([_known(filt[0], KEYS, "filter")] if filt else [])
    sources = [s for s in dict.fromkeys(s for k in wanted for s in LABEL_SOURCES.get(k, [k])) if s != "now_sec"]
    months = stock_months(history)
    dumps = [r.now_sec for r in months.select("now_sec").distinct().collect()]  # one per day
    stock = first_landed(history.where(F.col("now_sec").isin(dumps)), [*(s for s in sources if s not in ("block_name", "node_name")), measure])
    parts = stock.groupBy("now_sec", *sources).agg(F.sum(F.col(measure).cast("bigint").cast(WIDE)).alias("total"))
    labelled = enrich(parts, groups, nodes, derived_needed(wanted))
    labelled = filter_equals(labelled, *filt) if filt else labelled
    labelled = labelled if keep_missing else drop_null_keys(labelled, keys)
    total = F.coalesce(F.sum((F.col("total") * F.col("days")).cast(WIDE)), F.lit(0)).cast(WIDE)
    return labelled.join(F.broadcast(months), "now_sec").groupBy("month", *keys).agg(total.alias("byte_days"))


LEDGER = ["opening_bytes", "arrived_bytes", "departed_bytes", "moved_in_bytes", "moved_out_bytes", "resized_bytes", "closing_bytes"]


def group_ledger(history: DataFrame) -> DataFrame:
    """day, br_user_group_id and the LEDGER amounts: why each group's stored bytes changed since the day before.

    Days without dumps are passed over.  Every replica of a day's stock posts to that
    day and, as part of the opening stock, to the next; what it posts follows from its
    own neighbouring days, so no two stocks are joined.
    """
    stock = daily_stock(history, ["br_user_group_id", "br_node_bytes"])
    stock = stock.withColumn("bytes", F.coalesce(F.col("br_node_bytes").cast("bigint"), F.lit(0)))
    replica = F.struct("number", F.col("br_user_group_id").alias("owner"), "bytes")
    in_order = Window.partitionBy(*REPLICA).orderBy("number")
    seen = stock.select("day", "next_day", replica.alias("now"), F.lag(replica).over(in_order).alias("before"), F.lead(replica).over(in_order).alias("after"))
    seen = seen.selectExpr(
        "day", "next_day", "now", "CASE WHEN before.number = now.number - 1 THEN before END AS before", "CASE WHEN after.number = now.number + 1 THEN after END AS after"
    )

    def posting(day: str, **amounts: str) -> str:
        return f"struct({day} AS day, now.owner AS br_user_group_id, {', '.join(f'{amounts.get(a, 0)} AS {a}' for a in LEDGER)})".replace(" 0 AS", " 0L AS")

    to_day = posting(
        "day",
        arrived_bytes="IF(before IS NULL, now.bytes, 0L)",
        moved_in_bytes="IF(before IS NOT NULL AND NOT before.owner <=> now.owner, before.bytes, 0L)",
        resized_bytes="IF(before IS NULL, 0L, now.bytes - before.bytes)",
        closing_bytes="now.bytes",
    )
    to_next = posting(
        "next_day",
        opening_bytes="now.bytes",
        departed_bytes="IF(after IS NULL, now.bytes, 0L)",
        moved_out_bytes="IF(after IS NOT NULL AND NOT after.owner <=> now.owner, now.bytes, 0L)",
    )
    postings = seen.select(F.expr(f"inline(array({to_day}, {to_next}))")).where("day IS NOT NULL")
    return postings.groupBy("day", "br_user_group_id").agg(*[F.sum(a).alias(a) for a in LEDGER])
