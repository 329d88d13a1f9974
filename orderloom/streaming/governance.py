"""Streaming jobs for order batches and access requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from orderloom.functions.dates import to_utc_date
from orderloom.functions.money import sum_columns
from orderloom.governance import access
from orderloom.governance.source import STORED_ORDERS, OrderSource, apply_batches
from orderloom.operators.dedup import filter_new_keys, earliest_per_key
from orderloom.runtime import run_concurrently, union_all
from orderloom.sources.batches import APPLIED_BATCHES, filter_by_deliveries
from orderloom.sources.commits import StoredTable, Transaction
from orderloom.sources.files import Location
from orderloom.streaming.portions import Stream

RECEIVED_ROWS = StoredTable(
    "linhas_recebidas",
    {"linha": "bigint", "entrega": "bigint", "lote": "string", "pedido_id": "bigint"},
    key="linha",
)

DECISIONS = StoredTable(
    "decisoes",
    {"solicitacao_id": "bigint", "dia": "date", "perfil": "string", "status": "string"},
    clustered_by="solicitacao_id",
)
ACCESS_COUNTS = StoredTable(
    "acessos_por_dia",
    {"dia": "date", "perfil": "string", "permitidas": "bigint", "negadas": "bigint"},
)


class BatchStream(Stream):
    """Upserts deliveries into the source orders, initialized from ``initial_orders_df``.

    Deliveries must arrive complete and in order. Each batch name is applied once, even on restart.
    """

    def __init__(self, root: Location, initial_orders_df: DataFrame) -> None:
        super().__init__(root)
        self.source = OrderSource(root)
        self.source.initialize(initial_orders_df)

    def ledger(self) -> DataFrame:
        """Return row count, applied flag, and new and current order counts per delivery and batch."""
        latest_snapshot = self.store.snapshot()
        initial_snapshot = self.store.snapshot(1)
        received_df = latest_snapshot.read(RECEIVED_ROWS)
        applied_df = latest_snapshot.read(APPLIED_BATCHES)
        earliest_df = earliest_per_key(
            filter_by_deliveries(received_df, applied_df), "pedido_id", "linha"
        )
        new_orders_df = filter_new_keys(
            earliest_df, initial_snapshot.read(STORED_ORDERS), "pedido_id"
        )
        current_counts_df = (
            latest_snapshot.read(STORED_ORDERS)
            .groupBy("lote")
            .count()
            .toDF("lote", "pedidos_vigentes")
        )
        count_dfs = [
            received_df.selectExpr("entrega", "lote", "1L AS linhas"),
            new_orders_df.selectExpr("entrega", "lote", "1L AS pedidos_novos"),
            applied_df.join(current_counts_df, "lote", "left").withColumn(
                "counted", lit(True)
            ),
        ]
        was_applied = (count("counted") > 0).alias("aplicada")
        return (
            union_all(count_dfs)
            .groupBy("entrega", "lote")
            .agg(
                *sum_columns("linhas"),
                was_applied,
                *sum_columns("pedidos_novos", "pedidos_vigentes"),
            )
        )

    def _apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        run_concurrently(
            self.root.spark,
            lambda: apply_batches(transaction, batch_df),
            lambda: transaction.append(
                RECEIVED_ROWS, RECEIVED_ROWS.conform(batch_df).distinct()
            ),
        )


class AccessStream(Stream):
    """Counts allowed and denied requests per UTC day and role, deduplicated by request ID.

    Seen IDs are tracked in a stored table. Spark's streaming deduplication would send all
    duplicates of a request to one task, whereas this approach deduplicates before the shuffle.
    """

    def counts(self) -> DataFrame:
        """Return the access counts as of the latest micro-batch."""
        return self.store.snapshot().read(ACCESS_COUNTS)

    def _apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        day = to_utc_date("enviada_utc").alias("dia")
        decisions_df = access.authorize_requests(
            batch_df.select("solicitacao_id", day, "perfil", "acao")
        )
        new_decisions_df = filter_new_keys(
            decisions_df, transaction.base.read(DECISIONS), "solicitacao_id"
        )
        increments_df = transaction.append(DECISIONS, new_decisions_df).rows.selectExpr(
            "dia",
            "perfil",
            f"bigint(status = '{access.SUCCEEDED}') AS permitidas",
            f"bigint(status = '{access.DENIED}') AS negadas",
        )
        grouped = increments_df.unionByName(
            transaction.base.read(ACCESS_COUNTS)
        ).groupBy("dia", "perfil")
        transaction.replace(
            ACCESS_COUNTS, grouped.agg(*sum_columns("permitidas", "negadas"))
        )
