"""Revenue, cost and profit in integer cents. Price and cost are per unit; discount is per sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

REVENUE = "faturamento_centavos"
COST = "custo_total_centavos"
PROFIT = "lucro_bruto_centavos"
AMOUNTS = (REVENUE, COST, PROFIT)
AMOUNT_TYPES = dict.fromkeys(AMOUNTS, "bigint")


def build_total_predicate(unit_amount: str, comparison: str) -> str:
    """Build a SQL predicate on quantity times a unit amount.

    Products near the 64-bit limit fall back to slower decimal arithmetic to avoid overflow.
    """
    fits_in_bigint = f"abs(double(quantidade) * {unit_amount}) < 1e18"
    bigint_predicate = f"quantidade * {unit_amount} {comparison}"
    decimal_predicate = (
        f"CAST(quantidade AS decimal(19, 0)) * {unit_amount} {comparison}"
    )
    return f"if({fits_in_bigint}, {bigint_predicate}, {decimal_predicate})"


DISCOUNT_ABOVE_GROSS = build_total_predicate("preco_centavos", "< desconto_centavos")


def with_amounts(df: DataFrame, unit_cost: str = "custo_centavos") -> DataFrame:
    """Add revenue, total cost and gross profit columns."""
    revenue = "quantidade * preco_centavos - desconto_centavos"
    cost = f"quantidade * {unit_cost}"
    return df.selectExpr(
        "*",
        f"{revenue} AS {REVENUE}",
        f"{cost} AS {COST}",
        f"{revenue} - {cost} AS {PROFIT}",
    )


def sum_columns(*columns: str) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name and defaulting to 0."""
    return [expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]


def cents_to_decimal(cents_col: str) -> Column:
    """Convert cents to an exact amount with two decimal places."""
    return (col(cents_col).cast("decimal(20, 0)") / 100).cast("decimal(20, 2)")
