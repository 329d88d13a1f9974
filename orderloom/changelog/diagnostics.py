"""Change log diagnostics: late-arriving orders, out-of-order timestamps and load size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    struct,
    substring,
    zeroifnull,
)

from orderloom.changelog.rules import filter_valid_events
from orderloom.functions.dates import to_epoch_micros
from orderloom.functions.money import sum_columns
from orderloom.operators.ordered import last_before, max_before, with_running_aggregates
from orderloom.runtime import create_literal_df, union_all
from orderloom.sources.parquet import materialize

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def find_late_orders(log: DataFrame) -> DataFrame:
    """Return orders whose first event is dated before the latest business day seen so far.

    A cursor on the business day would miss these orders. The running maximum date can only increase
    at a day's first event, so one aggregation reduces the log to the first event per order and per day.
    """
    events = filter_valid_events(log).selectExpr(
        "event_seq", "pedido_id", "date(data_venda) AS day"
    )
    first_events = events.groupingSets(
        [["pedido_id"], ["day"]], "pedido_id", "day"
    ).agg(
        F.min("event_seq").alias("event_seq"),
        min_by("day", "event_seq").alias("data_venda"),
    )
    materialized = materialize(first_events.drop("day"), "first-events")
    with_max_date = with_running_aggregates(
        materialized, "event_seq", data_alcancada=max_before("data_venda")
    )
    late_orders = with_max_date.filter(
        "pedido_id IS NOT NULL AND data_venda < data_alcancada"
    )
    return late_orders.withColumn(
        "dias_atraso", datediff("data_alcancada", "data_venda")
    )


def find_out_of_order_timestamps(log: DataFrame) -> DataFrame:
    """Return orders with out-of-order timestamps and their latest event by position and by time."""
    epoch_micros = to_epoch_micros("alterado_em").alias("instant")
    events = materialize(
        filter_valid_events(log).select("pedido_id", "event_seq", epoch_micros),
        "instants",
    )
    return (
        with_running_aggregates(
            events, "event_seq", ["pedido_id"], previous=last_before("instant")
        )
        .groupBy("pedido_id")
        .agg(
            count("*").alias("eventos"),
            count_if(col("instant") < col("previous")).alias("recuos"),
            F.max("event_seq").alias("seq_vigente"),
            F.max(struct("instant", "event_seq"))["event_seq"].alias(
                "seq_pelo_relogio"
            ),
        )
        .filter("recuos > 0")
    )


def estimate_distinct_orders(log: DataFrame) -> DataFrame:
    """Count valid events and estimate distinct orders, per month and in a ``total`` row.

    The total is the union of the monthly HyperLogLog sketches, so the log is scanned only once.
    """
    monthly_sketches = (
        filter_valid_events(log)
        .groupBy(substring("data_venda", 1, 7).alias("month"))
        .agg(
            count("*").alias("eventos"),
            hll_sketch_agg("pedido_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    periods = monthly_sketches.selectExpr(
        "explode(array(month, 'total')) AS periodo", "eventos", "sketch"
    )
    default_total = create_literal_df(
        log.sparkSession, "periodo string", [{"periodo": "total"}]
    )
    estimate = zeroifnull(hll_sketch_estimate(hll_union_agg("sketch")))
    return (
        union_all([periods, default_total])
        .groupBy("periodo")
        .agg(*sum_columns("eventos"), estimate.alias("pedidos_estimados"))
    )
