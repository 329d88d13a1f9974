"""Batch processing of version requests, with the same results as sequential processing.

A restore's outcome does not depend on earlier requests, so all restores are evaluated first.
A request for the active version then only needs the latest successful restore that precedes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from orderloom.functions.money import REVENUE
from orderloom.functions.text import is_full_match
from orderloom.governance import access, archive
from orderloom.governance.archive import VERSION_KEY, is_intact
from orderloom.governance.versions import NAME_PATTERN
from orderloom.operators.dedup import latest_per_key
from orderloom.operators.ordered import last_before, with_running_aggregates
from orderloom.operators.skew import lookup_join
from orderloom.runtime import union_all
from orderloom.sources.commits import StoredTable, Transaction

SERVED_ACTIONS = (access.QUERY, access.VERIFY, access.RESTORE)

RESPONSES = StoredTable(
    "respostas",
    {
        "solicitacao_id": "bigint",
        "pasta_id": "bigint",
        "acao": "string",
        "status": "string",
        "motivo": "string",
        "versao_usada": "string",
    },
)
ACTIVE_VERSIONS = StoredTable(
    "versoes_ativas", {"pasta_id": "bigint", "versao": "string"}
)

_IS_RESTORE = f"acao = '{access.RESTORE}'"


def build_responses(requests: DataFrame, integrity_results: DataFrame) -> DataFrame:
    """Return the outcome and resolved version of each query, verify or restore request."""
    responses = with_running_aggregates(
        _build_pre_restore_responses(requests, integrity_results),
        "solicitacao_id",
        ["pasta_id"],
        shaped_like=requests,
        restored=last_before(f"if({_IS_RESTORE}, versao_usada, NULL)"),
    )
    # A restored version is already verified, so a request that defaults to it always succeeds.
    uses_restored_version = expr("wants_active AND restored IS NOT NULL")
    overrides = {
        "status": access.SUCCEEDED,
        "motivo": None,
        "versao_usada": col("restored"),
    }
    return responses.withColumns(
        {
            c: when(uses_restored_version, value).otherwise(col(c))
            for c, value in overrides.items()
        }
    ).select(RESPONSES.columns)


def resolve_active_versions(
    responses: DataFrame, integrity_results: DataFrame
) -> DataFrame:
    """Return each workspace's last restored version, defaulting to its latest, intact or not."""
    restores = responses.filter(
        f"{_IS_RESTORE} AND versao_usada IS NOT NULL"
    ).selectExpr("pasta_id", "versao_usada AS versao", "solicitacao_id")
    active_version = coalesce(
        max_by("versao", "solicitacao_id"), F.max("versao")
    ).alias("versao")
    return (
        union_all([restores, integrity_results.select(VERSION_KEY)])
        .groupBy("pasta_id")
        .agg(active_version)
    )


def serve(
    transaction: Transaction, requests: DataFrame, integrity_results: DataFrame
) -> DataFrame:
    """Write all responses and the final active versions, and return the responses."""
    responses = transaction.replace(
        RESPONSES, build_responses(requests, integrity_results)
    ).rows
    transaction.replace(
        ACTIVE_VERSIONS, resolve_active_versions(responses, integrity_results)
    )
    return responses


def list_versions(
    files: DataFrame, integrity_results: DataFrame, requests: DataFrame
) -> DataFrame:
    """List archived versions with active and integrity flags, plus metrics for intact versions."""
    restores = _build_pre_restore_responses(
        requests.filter(_IS_RESTORE), integrity_results
    )
    active_versions = resolve_active_versions(restores, integrity_results).withColumn(
        "is_active", lit(True)
    )
    metrics = archive.compute_version_indicators(
        archive.parse_published_orders(files, integrity_results), integrity_results
    )
    return (
        integrity_results.join(active_versions, VERSION_KEY, "left")
        .join(metrics, VERSION_KEY, "left")
        .select(
            *VERSION_KEY,
            isnotnull("is_active").alias("ativa"),
            is_intact().alias("integra"),
            "criada_utc",
            col("pedidos_concluidos").alias("linhas"),
            REVENUE,
        )
    )


def _build_pre_restore_responses(
    requests: DataFrame, integrity_results: DataFrame
) -> DataFrame:
    """Build responses assuming each workspace's latest version is still active."""
    supported_requests = requests.filter(col("acao").isin(*SERVED_ACTIONS)).drop(
        "enviada_utc"
    )
    keyed_requests = supported_requests.withColumn("wanted", struct("versao"))
    joined = lookup_join(
        access.authorize_requests(keyed_requests),
        _build_version_lookup(integrity_results),
        ["pasta_id", "wanted"],
        "left",
        spread_by=["solicitacao_id"],
        shaped_like=keyed_requests,
    )
    is_authorized = col("status") == access.SUCCEEDED
    uses_active_version = is_authorized & expr(f"versao IS NULL AND NOT {_IS_RESTORE}")
    target_version = when(uses_active_version, col("found")).otherwise(col("versao"))
    failure_reason = (
        when(
            target_version.isNull() | ~is_full_match(target_version, NAME_PATTERN),
            "versao_invalida",
        )
        .when(isnull("found"), "versao_inexistente")
        .when(~is_intact(), "integridade")
    )
    validated = joined.withColumns(
        {
            "wants_active": uses_active_version,
            "motivo": when(is_authorized, failure_reason),
        }
    )
    outcome_columns = {
        "status": when(isnotnull("motivo"), access.FAILED).otherwise(col("status")),
        "versao_usada": when(is_authorized & isnull("motivo"), col("found")),
    }
    return validated.withColumns(outcome_columns).select(
        *RESPONSES.columns, "wants_active"
    )


def _build_version_lookup(integrity_results: DataFrame) -> DataFrame:
    """Map names to versions. The struct join key is null-safe; null maps to the latest version."""
    versions = integrity_results.selectExpr("pasta_id", "versao AS found", "situacao")
    by_name = versions.withColumn("versao", col("found"))
    lookup = union_all([by_name, latest_per_key(versions, "pasta_id", "found")])
    return lookup.selectExpr(
        "pasta_id", "struct(versao) AS wanted", "found", "situacao"
    )
