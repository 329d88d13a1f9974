"""Signed audit chains: each record's signature covers its payload and the previous signature.

Verifying a record only requires its predecessor, so even a single chain is verified in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    max_by,
    translate,
    when,
    zeroifnull,
)

from orderloom.functions.crypto import SecretKey
from orderloom.functions.documents import number_at, text_at, with_json_object
from orderloom.operators.ordered import last_before, with_running_aggregates
from orderloom.runtime import repartition_small_input, utc_now
from orderloom.sources.files import Location, to_canonical_json

# Used as the previous signature for the first record in a chain.
GENESIS_SIGNATURE = "0" * 64

UNREADABLE = "ilegivel"

_PAYLOAD_FIELD_PATHS = {
    "utc": "$.utc",
    "perfil": "$.perfil",
    "acao": "$.acao",
    "status": "$.status",
    "versao": "$.detalhes.versao",
}
_VIOLATION_COLUMNS = (
    "seq_quebrada",
    "elo_quebrado",
    "assinatura_invalida",
    "seq_interna_errada",
)


@dataclass(frozen=True)
class AuditExport:
    """All parsed records of a chain and the ``seq`` of its first violation, or None if intact."""

    records: DataFrame
    first_fault: int | None


def build_next_record(
    last_record: dict[str, Any] | None, event: dict[str, Any], key: SecretKey
) -> dict[str, Any]:
    """Build a signed record for ``event`` at the current time, chained to ``last_record``."""
    seq, previous_signature = (
        (last_record["seq"] + 1, last_record["assinatura"])
        if last_record
        else (1, GENESIS_SIGNATURE)
    )
    payload = to_canonical_json({"seq": seq, "utc": utc_now(), **event})
    signature = key.sign(previous_signature.encode() + payload)
    return {
        "seq": seq,
        "payload": payload.decode(),
        "anterior": previous_signature,
        "assinatura": signature,
    }


def find_chain_violations(records_df: DataFrame, key: SecretKey) -> DataFrame:
    """Find a chain's records with a sequence gap, broken link, bad signature or wrong payload seq.

    Links are checked against the stored signatures, so a violation does not cascade down the chain.
    """
    validated_df = _with_record_violations(
        repartition_small_input(records_df, "seq"), key
    ).drop("payload")
    lagged_df = with_running_aggregates(
        validated_df,
        "seq",
        shaped_like=records_df,
        previous=last_before("struct(seq, assinatura)"),
    )
    violation_flags = {
        "seq_quebrada": col("seq") != zeroifnull("previous.seq") + 1,
        "elo_quebrado": col("anterior")
        != coalesce("previous.assinatura", lit(GENESIS_SIGNATURE)),
    }
    return (
        lagged_df.withColumns(violation_flags)
        .select("seq", *_VIOLATION_COLUMNS)
        .filter(" OR ".join(_VIOLATION_COLUMNS))
    )


def get_chain_heads(
    records_df: DataFrame, key: SecretKey, chain_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each chain's latest ``seq`` and ``assinatura``, and its integrity flag ``intacta``."""
    expected_links_df = records_df.selectExpr(
        *chain_keys, "seq + 1 AS seq", "assinatura AS expected"
    )
    expected_link = when(col("seq") == 1, GENESIS_SIGNATURE).otherwise(col("expected"))
    is_valid = (col("anterior") == expected_link) & ~expr(
        "assinatura_invalida OR seq_interna_errada"
    )
    last_seq = zeroifnull(F.max("seq"))
    return (
        _with_record_violations(records_df, key, is_own=True)
        .join(expected_links_df, [*chain_keys, "seq"], "left")
        .groupBy(*chain_keys)
        .agg(
            last_seq.alias("seq"),
            max_by("assinatura", "seq").alias("assinatura"),
            ((count_if(is_valid) == last_seq) & (count("*") == last_seq)).alias(
                "intacta"
            ),
        )
    )


def parse_audit_records(records_df: DataFrame) -> DataFrame:
    """Return each record's ``seq`` and its payload's timestamp, role, action, status and version."""
    fields = [
        text_at("document", path).alias(name)
        for name, path in _PAYLOAD_FIELD_PATHS.items()
    ]
    return with_json_object(records_df, "document", "payload").select("seq", *fields)


def export_chain(
    records_df: DataFrame, key: SecretKey, output_dir: Location
) -> AuditExport:
    """Export the payloads before the first violation as JSON Lines, in sequence order.

    Also writes the verification result. The source chain is never modified or repaired.
    """
    (first_invalid_seq,) = (
        find_chain_violations(records_df, key).agg(F.min("seq")).first()
    )
    is_trusted = (
        lit(True) if first_invalid_seq is None else col("seq") < first_invalid_seq
    )
    # Safe to replace: in valid JSON, raw line breaks only occur as whitespace between tokens.
    json_line = translate("payload", "\r\n", "  ")
    records_df.filter(is_trusted).orderBy("seq").select(json_line).write.text(
        (output_dir / "registros").path
    )
    verification = {
        "cadeia_integra": first_invalid_seq is None,
        "primeira_falha": first_invalid_seq,
    }
    (output_dir / "verificacao.json").write_json(verification)
    return AuditExport(
        parse_audit_records(records_df).withColumn("confiavel", is_trusted),
        first_invalid_seq,
    )


def count_outcomes(records_df: DataFrame) -> DataFrame:
    """Count records by role, action and status, regardless of signature validity."""
    group_keys = ["perfil", "acao", "status"]
    return (
        parse_audit_records(records_df)
        .fillna(UNREADABLE, group_keys)
        .groupBy(group_keys)
        .agg(
            count("*").alias("registros"),
            F.min("seq").alias("primeira_seq"),
            F.max("seq").alias("ultima_seq"),
        )
    )


def _with_record_violations(
    records_df: DataFrame, key: SecretKey, is_own: bool = False
) -> DataFrame:
    expected_signature = key.hmac(concat("anterior", "payload"))
    payload_seq = number_at("document", "$.seq", "decimal(38, 18)")
    violation_flags = {
        "assinatura_invalida": ~expected_signature.eqNullSafe(col("assinatura")),
        "seq_interna_errada": ~payload_seq.eqNullSafe(col("seq")),
    }
    parsed_df = with_json_object(records_df, "document", "payload", is_own)
    return parsed_df.withColumns(violation_flags).drop("document")
