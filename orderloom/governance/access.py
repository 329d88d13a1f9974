"""Role-based access control. Authentication and role assignment are left to the platform."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

# Supported actions.
PUBLISH = "publicar"
APPLY_BATCHES = "simular-lote"
LIST = "listar"
QUERY = "consultar"
VERIFY = "verificar"
COMPARE = "comparar"
RESTORE = "restaurar"
AUDIT = "auditoria"
CATALOG = "catalogo"

# Allowed actions for each role.
PERMISSIONS = {
    "admin": (
        PUBLISH,
        APPLY_BATCHES,
        LIST,
        QUERY,
        VERIFY,
        COMPARE,
        RESTORE,
        AUDIT,
        CATALOG,
    ),
    "engenheiro": (PUBLISH, APPLY_BATCHES, LIST, QUERY, VERIFY, COMPARE, CATALOG),
    "analista": (LIST, QUERY, VERIFY, CATALOG),
    "auditor": (LIST, VERIFY, COMPARE, AUDIT, CATALOG),
}

# The placeholder logged for unknown roles, and the possible request statuses.
UNAUTHENTICATED = "nao_autenticado"
SUCCEEDED = "sucesso"
DENIED = "negado"
FAILED = "falha"


def is_allowed(role: str | None, action: str) -> bool:
    """Check whether the role may perform the action. Unknown roles and actions are denied."""
    return action in PERMISSIONS.get(role, ())


def sanitize_role(role: str | None) -> str:
    """Map unknown roles to ``UNAUTHENTICATED`` to keep untrusted input out of the audit log."""
    return role if role in PERMISSIONS else UNAUTHENTICATED


def authorize_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests, sanitize their roles and add an allowed or denied ``status``."""
    allowed_predicate = " OR ".join(
        f"(perfil = '{role}' AND acao IN {actions})"
        for role, actions in PERMISSIONS.items()
    )
    role = when(col("perfil").isin(*PERMISSIONS), col("perfil")).otherwise(
        UNAUTHENTICATED
    )
    status = when(expr(allowed_predicate), SUCCEEDED).otherwise(DENIED)
    return requests_df.distinct().withColumns({"perfil": role, "status": status})
