"""Validation rules that every order must pass before its period is published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from orderloom.functions.dates import parse_iso_date
from orderloom.functions.money import DISCOUNT_ABOVE_GROSS
from orderloom.functions.text import is_blank, is_full_match
from orderloom.operators.rules import any_column_matches, failed_rules
from orderloom.orders import STATUSES
from orderloom.sources.tables import ORDERS

# Upper bounds for quantity and for amounts in cents (price, unit cost and discount).
MAX_QUANTITY = 100_000
MAX_AMOUNT = 10**9

# Regex patterns for the two PII fields: client ID and contact.
CLIENT_PATTERN = r"DEMO_ENTIDADE_[0-9]{3,}"
CONTACT_PATTERN = r"demo_[0-9]{3,}@example\.invalid"

_AMOUNTS = ("preco_centavos", "custo_unitario_centavos", "desconto_centavos")


def order_rule_violations() -> Column:
    """Return a column of failed rule names joined by ``;``, or an empty string if valid."""
    return failed_rules(
        {
            "valor_ausente": any_column_matches(ORDERS.columns, "IS NULL"),
            "chave_invalida": "pedido_id <= 0",
            "quantidade_invalida": f"quantidade NOT BETWEEN 1 AND {MAX_QUANTITY}",
            "valor_fora_da_faixa": any_column_matches(
                _AMOUNTS, f"NOT BETWEEN 0 AND {MAX_AMOUNT}"
            ),
            "desconto_invalido": DISCOUNT_ABOVE_GROSS,
            "data_invalida": isnotnull("data_venda")
            & parse_iso_date("data_venda").isNull(),
            "status_invalido": f"status NOT IN {STATUSES}",
            "categoria_vazia": is_blank("categoria"),
            "cliente_invalido": ~is_full_match("cliente_simulado", CLIENT_PATTERN),
            "contato_invalido": ~is_full_match("contato_simulado", CONTACT_PATTERN),
        }
    )


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that pass all validation rules."""
    ORDERS.require_columns(orders.columns)
    return orders.filter(order_rule_violations() == "")


def find_invalid_orders(orders: DataFrame) -> DataFrame:
    """Return the ID and rule violations of each invalid order, without exposing PII."""
    ORDERS.require_columns(orders.columns)
    return orders.select("pedido_id", order_rule_violations().alias("regras")).filter(
        "regras != ''"
    )
