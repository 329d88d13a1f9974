"""PII protection for published data: pseudonymization, encryption and leak detection."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    length,
    lit,
    overlay,
    regexp_count,
    sha2,
    substring,
    when,
)

from orderloom.functions.crypto import SecretKey
from orderloom.functions.documents import row_to_json
from orderloom.functions.money import AMOUNT_TYPES, REVENUE, sum_columns, with_amounts
from orderloom.functions.text import trim_and_lower
from orderloom.governance.rules import CLIENT_PATTERN, CONTACT_PATTERN
from orderloom.orders import COMPLETED
from orderloom.runtime import repartition_small_input
from orderloom.sources.tables import ORDERS, Table

PUBLISHED = Table(
    "dados",
    {
        "pedido_id": "bigint",
        "data_venda": "date",
        "cliente_pseudo": "string",
        "categoria": "string",
        "quantidade": "bigint",
        **AMOUNT_TYPES,
    },
)


def build_published_rows(
    valid_orders: DataFrame, pseudonym_key: SecretKey
) -> DataFrame:
    """Return completed orders with pseudonymized client IDs, conformed to the published schema."""
    replacements = {
        "cliente_pseudo": pseudonym_key.hmac(col("cliente_simulado")),
        "categoria": trim_and_lower("categoria"),
    }
    return PUBLISHED.conform(
        _get_completed_orders(valid_orders).withColumns(replacements)
    )


def compute_client_totals(
    valid_orders: DataFrame, key: SecretKey, next_key: SecretKey
) -> DataFrame:
    """Aggregate completed order count and revenue per client, with a pseudonym for each key.

    The pseudonym pairs support key rotation. Each client is hashed once per key, after aggregation.
    """
    orders_by_client = _get_completed_orders(valid_orders).groupBy("cliente_simulado")
    client_id = col("cliente_simulado")
    return orders_by_client.agg(
        count("*").alias("pedidos"), *sum_columns(REVENUE)
    ).select(
        key.hmac(client_id).alias("cliente_pseudo"),
        next_key.hmac(client_id).alias("pseudo_outra_chave"),
        "pedidos",
        REVENUE,
    )


def encrypt_orders(orders: DataFrame, key: SecretKey) -> DataFrame:
    """Encrypt all orders, valid or not, row by row so each can be decrypted independently."""
    ciphertext = key.encrypt(row_to_json(ORDERS.columns))
    return repartition_small_input(orders, "pedido_id").select(
        "pedido_id", ciphertext.alias("cifra")
    )


def decrypt_orders(encrypted_orders: DataFrame, key: SecretKey) -> DataFrame:
    """Decrypt orders. The job fails on a wrong key or tampered ciphertext."""
    plaintext = key.decrypt(col("cifra")).cast("string")
    return encrypted_orders.select(
        from_json(plaintext, ORDERS.ddl).alias("pedido")
    ).select("pedido.*")


def verify_encryption(encrypted_orders: DataFrame, key: SecretKey) -> DataFrame:
    """Add each row's plaintext digest and flag whether a wrong key and tampering are rejected."""
    ciphertext = col("cifra")
    wrong_key = SecretKey(encrypted_orders.sparkSession, secrets.token_bytes(32))
    return encrypted_orders.withColumns(
        {
            "sha256_decifrado": sha2(key.try_decrypt(ciphertext), 256),
            "outra_chave_recusada": wrong_key.try_decrypt(ciphertext).isNull(),
            "adulteracao_recusada": key.try_decrypt(
                _corrupt_one_byte(ciphertext)
            ).isNull(),
        }
    )


def find_leaks(df: DataFrame, column: str) -> DataFrame:
    """Return rows containing client IDs or contacts, replacing the text with match counts."""
    text = col(column)
    match_counts = {
        "identificadores": regexp_count(text, lit(CLIENT_PATTERN)).cast("bigint"),
        "contatos": regexp_count(text, lit(CONTACT_PATTERN)).cast("bigint"),
    }
    rows_with_pii = df.filter(text.rlike(CLIENT_PATTERN) | text.rlike(CONTACT_PATTERN))
    return rows_with_pii.withColumns(match_counts).drop(column)


def _get_completed_orders(orders: DataFrame) -> DataFrame:
    return with_amounts(
        orders.filter(col("status") == COMPLETED), "custo_unitario_centavos"
    )


def _corrupt_one_byte(data: Column) -> Column:
    midpoint = (length(data) / 2).cast("int")
    replacement_byte = when(substring(data, midpoint, 1) == b"\0", b"\1").otherwise(
        b"\0"
    )
    return overlay(data, replacement_byte, midpoint)
