"""Build the order fact table and the daily summary from valid change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from orderloom.functions.money import (
    AMOUNT_TYPES,
    AMOUNTS,
    REVENUE,
    sum_columns,
    with_amounts,
)
from orderloom.functions.text import trim_and_lower
from orderloom.operators.compare import ADDED, CHANGED, REMOVED
from orderloom.operators.dedup import latest_per_key
from orderloom.orders import COMPLETED
from orderloom.sources.tables import Table

FACTS = Table(
    "pedidos_analiticos",
    {
        "pedido_id": "bigint",
        "event_seq": "bigint",
        "data_venda": "date",
        "categoria": "string",
        "quantidade": "bigint",
        "preco_centavos": "bigint",
        "custo_centavos": "bigint",
        "desconto_centavos": "bigint",
        "status": "string",
        "alterado_em": "string",
        **AMOUNT_TYPES,
    },
)

SUMMARY = Table(
    "resumo_diario",
    {"data_venda": "date", "categoria": "string", "pedidos": "bigint", **AMOUNT_TYPES},
)
SUMMARY_KEY = ["data_venda", "categoria"]

# The fact columns required to compute the summary.
COUNTED_COLUMNS = ["status", *SUMMARY_KEY, *AMOUNTS]


def as_facts(events: DataFrame) -> DataFrame:
    """Convert valid events to facts: cast the sale date, normalize the category and add amounts."""
    sale_date = col("data_venda").cast("date")
    category = trim_and_lower("categoria")
    return with_amounts(
        events.withColumns({"data_venda": sale_date, "categoria": category})
    )


def get_current_orders(events: DataFrame) -> DataFrame:
    """Return one fact per order from its highest ``event_seq``, with its event count in ``eventos``.

    Timestamps and business days do not affect ordering, so late or backdated changes still apply.
    """
    return as_facts(
        latest_per_key(events, "pedido_id", "event_seq", eventos=count("*"))
    )


def build_daily_summary(facts: DataFrame) -> DataFrame:
    """Aggregate the count and amounts of completed orders by business day and category."""
    completed = facts.filter(col("status") == COMPLETED)
    return completed.groupBy(SUMMARY_KEY).agg(
        count("*").alias("pedidos"), *sum_columns(*AMOUNTS)
    )


def apply_summary_changes(summary: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the summary incrementally from changed facts with their before images in ``antes``.

    Each change retracts the old contribution and adds the new one, so the cost scales with the
    number of changes rather than the size of the fact table. Groups with no orders left are dropped.
    """
    stack_sql = f"stack(2, -1L, {_counted_struct_sql('antes.')}, 1L, {_counted_struct_sql()}) AS (pedidos, fact)"
    completed = changes.selectExpr(stack_sql).filter(col("fact.status") == COMPLETED)
    signed_amounts = [f"pedidos * fact.{amount} AS {amount}" for amount in AMOUNTS]
    return (
        completed.selectExpr(
            "fact.data_venda", "fact.categoria", "pedidos", *signed_amounts
        )
        .unionByName(summary)
        .groupBy(SUMMARY_KEY)
        .agg(*sum_columns("pedidos", *AMOUNTS))
        .filter("pedidos > 0")
    )


def build_change_report(changes: DataFrame) -> DataFrame:
    """Report how an upsert changed each order's status and contribution to completed revenue."""
    old_revenue, new_revenue = [
        f"if({s}status = '{COMPLETED}', {s}{REVENUE}, 0)" for s in ("antes.", "")
    ]
    return changes.selectExpr(
        "pedido_id",
        "if(antes IS NULL, 'inserido', 'atualizado') AS operacao",
        "eventos",
        "antes.event_seq AS seq_antes",
        "antes.status AS status_antes",
        "event_seq AS seq_depois",
        "status AS status_depois",
        f"{new_revenue} - {old_revenue} AS delta_{REVENUE}",
    )


def diff_summary_since(events: DataFrame, position: int) -> DataFrame:
    """Return the summary rows that differ between ``position`` and the end of the log.

    One aggregation computes both states of every order, so the log is shuffled only once.
    """
    order_states = (
        as_facts(events)
        .groupBy("pedido_id")
        .agg(
            expr(
                f"max_by({_counted_struct_sql()}, event_seq) FILTER (WHERE event_seq <= {position:d}) AS old"
            ),
            expr(f"max_by({_counted_struct_sql()}, event_seq) AS new"),
        )
    )
    delta_columns = [f"delta_{amount}" for amount in AMOUNTS]
    summary_deltas = (
        order_states.selectExpr("stack(2, -1, old, 1, new) AS (sign, fact)")
        .select("sign", "fact.*")
        .filter(col("status") == COMPLETED)
        .groupBy(SUMMARY_KEY)
        .agg(
            expr("count_if(sign < 0) AS pedidos_antes"),
            expr("count_if(sign > 0) AS pedidos_depois"),
            *[expr(f"sum(sign * {amount}) AS delta_{amount}") for amount in AMOUNTS],
        )
    )
    has_changed = " OR ".join(
        ["pedidos_antes != pedidos_depois", *[f"{c} != 0" for c in delta_columns]]
    )
    change_type = (
        when(col("pedidos_antes") == 0, ADDED)
        .when(col("pedidos_depois") == 0, REMOVED)
        .otherwise(CHANGED)
    )
    return summary_deltas.filter(has_changed).select(
        *SUMMARY_KEY,
        change_type.alias("mudanca"),
        "pedidos_antes",
        "pedidos_depois",
        *delta_columns,
    )


def _counted_struct_sql(prefix: str = "") -> str:
    return f"struct({', '.join(prefix + column for column in COUNTED_COLUMNS)})"
