"""Streaming jobs that clean raw orders and score new orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from orderloom.learning import cleaning
from orderloom.learning.cleaning import CLEAN_ORDERS, QUARANTINE
from orderloom.learning.model import SCORED_ORDERS, DelayModel
from orderloom.operators.skew import lookup_join
from orderloom.sources.commits import StoredTable, Transaction
from orderloom.sources.files import Location
from orderloom.sources.tables import RAW_ORDERS
from orderloom.streaming.portions import Stream

_RAW_ROW = f"struct<{RAW_ORDERS.ddl}>"

# A non-null key derived from the order ID, and its numeric part to cluster recent orders on disk.
_KEY = "coalesce('=' || pedido_id, '') AS chave"
_KEY_NUMBER = (
    "coalesce(try_cast(regexp_substr(chave, '[0-9]{1,18}') AS bigint), 0) AS numero"
)

# The first row seen for each order ID, with typed columns and its validation result.
SEEN_ORDERS = StoredTable(
    "pedidos_vistos",
    {
        "chave": "string",
        "numero": "bigint",
        "linha": _RAW_ROW,
        "conflitante": "boolean",
        "motivo": "string",
        **CLEAN_ORDERS.types,
    },
    key="chave",
    clustered_by="numero",
)
STORED_QUARANTINE = StoredTable(
    QUARANTINE.name, {"linha": _RAW_ROW, "motivo": "string"}, "linha"
)
STORED_SCORES = StoredTable(SCORED_ORDERS.name, SCORED_ORDERS.types)


class CleaningStream(Stream):
    """Maintains clean and quarantined orders, matching a batch run over all rows received so far.

    Exact duplicates have no effect, however late. A conflicting row for a known ID quarantines that
    order. Distinguishing the two takes one row and one flag per ID, however many rows share it.
    """

    def clean_orders(self) -> DataFrame:
        """Return the orders that are currently valid."""
        seen_df = self.store.snapshot().read(SEEN_ORDERS)
        return seen_df.filter("motivo = ''").select(CLEAN_ORDERS.columns)

    def quarantine(self) -> DataFrame:
        """Return the invalid, conflicting and retracted rows with their rejection reasons."""
        return self.store.snapshot().read(STORED_QUARANTINE).select("linha.*", "motivo")

    def _apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = batch_df.selectExpr(_KEY, "struct(*) AS linha").selectExpr(
            "*", _KEY_NUMBER
        )
        existing_df = transaction.base.read_for(
            SEEN_ORDERS, incoming_df, "linha", "conflitante"
        )
        validated_df = cleaning.with_typed_columns(
            _with_rejection_reasons(
                _get_first_rows_with_conflicts(incoming_df, existing_df)
            )
        )
        seen_df = transaction.append(SEEN_ORDERS, validated_df).rows

        rejected_df = seen_df.filter("motivo != ''").select(
            "chave", "linha", "conflitante"
        )
        conflict_flags_df = rejected_df.drop("linha")
        incoming_rejected_df = lookup_join(
            incoming_df.drop("numero"), conflict_flags_df, ["chave"], "inner", ["linha"]
        )
        transaction.append(
            STORED_QUARANTINE,
            _with_rejection_reasons(
                rejected_df.unionByName(incoming_rejected_df).distinct()
            ),
        )


class ScoringStream(Stream):
    """Appends a score for each incoming order exactly once. The model is not retrained."""

    def __init__(self, root: Location, model: DelayModel) -> None:
        super().__init__(root)
        self._model = model

    def scores(self) -> DataFrame:
        """Return all scored orders."""
        return self.store.snapshot().read(STORED_SCORES)

    def _apply(self, transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(STORED_SCORES, self._model.score(batch_df))


def _get_first_rows_with_conflicts(
    incoming_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the first row for each incoming ID, flagged if any other row has conflicted with it."""
    min_row = F.min("linha").alias("low")
    max_row = F.max("linha").alias("high")
    min_max_df = incoming_df.groupBy("chave").agg(min_row, max_row)
    return min_max_df.join(existing_df, "chave", "left").selectExpr(
        "chave",
        _KEY_NUMBER,
        "coalesce(linha, low) AS linha",
        "low != high OR coalesce(conflitante OR linha != low, false) AS conflitante",
    )


def _with_rejection_reasons(df: DataFrame) -> DataFrame:
    return cleaning.with_rejection_reasons(
        df.select("*", "linha.*"), col("conflitante")
    )
