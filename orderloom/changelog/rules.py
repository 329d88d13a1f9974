"""Row-level validation rules for change events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, isnotnull

from orderloom.functions.dates import is_zoned_timestamp, parse_iso_date
from orderloom.functions.money import DISCOUNT_ABOVE_GROSS, build_total_predicate
from orderloom.functions.text import is_blank
from orderloom.operators.rules import any_column_matches, failed_rules, split_rule_names
from orderloom.orders import STATUSES
from orderloom.sources.tables import EVENTS

# Per-event upper bounds for individual quantities or amounts, and for totals.
MAX_VALUE = 10**9
MAX_TOTAL = 10**12

_UNIT_AMOUNTS = ("preco_centavos", "custo_centavos")
_AMOUNTS = (*_UNIT_AMOUNTS, "desconto_centavos")


def event_rule_violations() -> Column:
    """Build a column of ``;``-separated violated rule names, empty for a valid event."""
    out_of_range = f"NOT BETWEEN -{MAX_VALUE} AND {MAX_VALUE}"
    return failed_rules(
        {
            "valor_ausente": any_column_matches(EVENTS.columns, "IS NULL"),
            "id_invalido": "event_seq <= 0 OR pedido_id <= 0",
            "quantidade_invalida": "quantidade <= 0",
            "valor_negativo": any_column_matches(_AMOUNTS, "< 0"),
            "limite_excedido": any_column_matches(
                ("quantidade", *_AMOUNTS), out_of_range
            ),
            "desconto_excessivo": DISCOUNT_ABOVE_GROSS,
            "total_excessivo": " OR ".join(
                build_total_predicate(c, f"> {MAX_TOTAL}") for c in _UNIT_AMOUNTS
            ),
            "status_invalido": f"status NOT IN {STATUSES}",
            "categoria_vazia": is_blank("categoria"),
            "data_invalida": isnotnull("data_venda")
            & parse_iso_date("data_venda").isNull(),
            "horario_invalido": isnotnull("alterado_em")
            & ~is_zoned_timestamp("alterado_em"),
        }
    )


def with_rule_violations(events_df: DataFrame) -> DataFrame:
    """Validate the input columns and add a ``regras`` column listing each event's violations."""
    EVENTS.require_columns(events_df.columns)
    return events_df.withColumn("regras", event_rule_violations())


def filter_valid_events(events_df: DataFrame) -> DataFrame:
    """Return the events that pass all validation rules."""
    return with_rule_violations(events_df).filter("regras = ''").drop("regras")


def filter_invalid_events(events_df: DataFrame) -> DataFrame:
    """Return the events that fail validation, with all violated rules in ``regras``."""
    return with_rule_violations(events_df).filter("regras != ''")


def summarize_rule_violations(events_df: DataFrame) -> DataFrame:
    """Return the event count and the first and last ``event_seq`` for each violated rule."""
    violations_df = with_rule_violations(events_df).withColumn(
        "regra", explode(split_rule_names("regras"))
    )
    return violations_df.groupBy("regra").agg(
        count("*").alias("eventos"),
        F.min("event_seq").alias("primeira_seq"),
        F.max("event_seq").alias("ultima_seq"),
    )
