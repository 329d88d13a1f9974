"""Read the change log in bounded batches. ``event_seq`` is the only cursor, and it has gaps."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    zeroifnull,
)

from orderloom.changelog.rules import event_rule_violations, with_rule_violations
from orderloom.operators.ordered import (
    batch_number,
    count_before,
    max_before,
    with_running_aggregates,
)
from orderloom.operators.selection import column_extent, integer_quantiles, nth_smallest
from orderloom.sources.tables import EVENTS


@dataclass(frozen=True)
class Batch:
    """A batch of events ending at position ``last``. ``top`` is the highest position in the log."""

    events: DataFrame
    last: int
    top: int


def get_next_batch(
    log: DataFrame,
    after: int | None,
    limit: int | None = None,
    up_to: int | None = None,
) -> Batch:
    """Return the batch following position ``after``, or from the start of the log if it is None.

    The batch ends after ``limit`` events or at position ``up_to``, whichever comes first. It is
    defined by a range filter on ``event_seq``, so it is read in parallel regardless of size and
    never extends past the reported ``top``.
    """
    position = col("event_seq")
    extent = column_extent(
        log if after is None else log.filter(position >= after), "event_seq"
    )
    if not extent.rows:
        max_position = column_extent(log, "event_seq").high or 0
        return Batch(log.limit(0), max_position, max_position)
    pending = log if after is None else log.filter(position > after)
    upper_bounds = [extent.high, up_to]
    if limit is not None and limit < extent.rows:
        upper_bounds.append(nth_smallest(pending, "event_seq", limit, extent))
    end_position = min(bound for bound in upper_bounds if bound is not None)
    return Batch(pending.filter(position <= end_position), end_position, extent.high)


def get_quantile_positions(log: DataFrame, *quantiles: Fraction) -> list[int]:
    """Return the position at each quantile of the valid events, or zeros if there are none."""
    EVENTS.require_columns(log.columns)
    positions = integer_quantiles(
        log, "event_seq", quantiles, counted=event_rule_violations() == ""
    )
    return positions or [0] * len(quantiles)


def plan_batches(log: DataFrame, batch_size: int) -> DataFrame:
    """Plan a backfill of ``batch_size`` events per run, flagging batches that would be rejected."""
    validated_events = with_rule_violations(log).selectExpr(
        "event_seq", "pedido_id", "regras != '' AS invalid"
    )
    numbered_events = with_running_aggregates(
        validated_events,
        "event_seq",
        earlier=count_before(),
        previous=max_before("event_seq"),
    )
    max_position = log.agg(F.max("event_seq")).scalar()
    batches = numbered_events.groupBy(
        batch_number("earlier", batch_size).alias("lote")
    ).agg(
        count("*").alias("eventos_lidos"),
        count_distinct("pedido_id").alias("pedidos"),
        zeroifnull(min_by("previous", "event_seq")).alias("checkpoint_antes"),
        F.max("event_seq").alias("checkpoint_depois"),
        count_if("invalid").alias("invalidos"),
    )
    return batches.select(
        *batches.drop("invalidos").columns,
        (max_position - col("checkpoint_depois")).alias("pendentes"),
        "invalidos",
        (col("invalidos") == 0).alias("aceito"),
    )
