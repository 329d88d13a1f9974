"""Predefined governance queries over a directory of Parquet tables, using the configured keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.governance import access, archive, audit, keys, privacy, rules, serving
from orderloom.governance.archiving import VersionArchive
from orderloom.governance.comparison import VersionComparison
from orderloom.governance.keys import get_configured_key
from orderloom.governance.request_audit import RequestAudit
from orderloom.governance.source import OrderSource
from orderloom.governance.versions import OrderSelection
from orderloom.governance.workspace import BOOTSTRAP, INITIALIZE, Workspace
from orderloom.operators.compare import DIFF_SUMMARY_SCHEMA
from orderloom.operators.selection import column_extent
from orderloom.period import Period
from orderloom.plans.publishing import PublishingPipeline
from orderloom.runtime import empty_on_quality_error, union_all
from orderloom.sources.commits import Store
from orderloom.sources.files import create_scratch_folder
from orderloom.sources.parquet import materialize
from orderloom.sources.tables import (
    ARCHIVED_FILES,
    AUDIT_RECORDS,
    ORDER_BATCHES,
    ORDERS,
    REQUESTS,
    Table,
)

ADMIN = "admin"
ANALYST = "analista"

JANUARY = OrderSelection(Period.month("2026-01"))
ALL_VALID_ORDERS = OrderSelection(skip_invalid=True)
BACKFILL_MONTHS = [
    "2025-10",
    "2025-11",
    "2025-12",
    "2026-01",
    "2026-02",
    "2026-03",
    "2026-04",
]

_VERSION_ROWS = Table(
    "versao", {"pedido_id": "bigint", "versao": "string", **privacy.PUBLISHED.types}
)


def publish_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that would block publishing, with all their rule violations."""
    return rules.find_invalid_orders(ORDERS.read(spark, data_dir))


@empty_on_quality_error(_VERSION_ROWS.ddl)
def publish_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish January's orders to a new workspace and read back the published rows."""
    workspace = _create_flow(spark).workspace
    workspace.initialize()
    version = workspace.publish(ADMIN, JANUARY, ORDERS.read(spark, data_dir))
    return (
        version.rows()
        .withColumn("versao", lit(version.name))
        .select(_VERSION_ROWS.columns)
    )


@empty_on_quality_error(DIFF_SUMMARY_SCHEMA)
def reconcile_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish January's orders and reconcile the version against its encrypted source copy."""
    workspace = _create_flow(spark).workspace
    workspace.initialize()
    version = workspace.publish(ADMIN, JANUARY, ORDERS.read(spark, data_dir))
    return version.reconcile(keys.Keys.from_settings(spark))


def publish_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run publish, verify and query actions for January under two roles; return the audit trail."""
    pipeline = _create_flow(spark)
    publish_kwargs = {"selection": JANUARY, "orders": ORDERS.read(spark, data_dir)}
    pipeline.call(BOOTSTRAP, INITIALIZE)
    pipeline.try_call(ADMIN, access.PUBLISH, **publish_kwargs)
    pipeline.try_call(ADMIN, access.VERIFY)
    pipeline.try_call(ADMIN, access.QUERY)
    pipeline.try_call(ANALYST, access.PUBLISH, **publish_kwargs)
    pipeline.try_call(ANALYST, access.QUERY)
    return pipeline.audit_trail()


def publish_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill seven months sequentially under the strict policy and return a per-month report."""
    pipeline = _create_flow(spark)
    pipeline.workspace.initialize()
    return pipeline.backfill(ADMIN, BACKFILL_MONTHS, ORDERS.read(spark, data_dir))


def apply_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the named batches into a stored copy of the orders and return the result."""
    source = OrderSource(create_scratch_folder(spark, "order-source"))
    source.initialize(ORDERS.read(spark, data_dir))
    source.apply(ORDER_BATCHES.read(spark, data_dir))
    return source.orders()


def compare_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the versions published before and after the batches."""
    return _compare_before_and_after_batches(spark, data_dir).changed_orders()


def diff_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the version diff caused by the batches, overall and by month, with the alert."""
    return _compare_before_and_after_batches(spark, data_dir).report()


def restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish twice, roll back, request an unknown version and republish; return a row per step."""
    pipeline = _create_flow(spark)
    pipeline.workspace.initialize(ORDERS.read(spark, data_dir))
    steps = [
        (access.PUBLISH, {"selection": ALL_VALID_ORDERS}),
        (access.APPLY_BATCHES, {"batches": ORDER_BATCHES.read(spark, data_dir)}),
        (access.PUBLISH, {"selection": ALL_VALID_ORDERS}),
        (access.RESTORE, {"version": "v0001"}),
        (access.RESTORE, {"version": "v0009"}),
        (access.PUBLISH, {"selection": ALL_VALID_ORDERS}),
    ]
    states = []
    for step_number, (action, kwargs) in enumerate(steps, start=1):
        status = pipeline.try_call(ADMIN, action, **kwargs)
        step_columns = [lit(step_number).alias("passo"), lit(status).alias("status")]
        states.append(pipeline.workspace.overview().select(*step_columns, "*"))
    return union_all(states)


def pseudonym_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per client, pseudonymized with the current and next keys."""
    return privacy.compute_client_totals(
        rules.filter_valid_orders(ORDERS.read(spark, data_dir)),
        get_configured_key(spark, keys.PSEUDONYM),
        get_configured_key(spark, keys.NEXT_PSEUDONYM),
    )


def encrypted_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an encrypted copy of all orders and verify that only the correct key decrypts it."""
    key = get_configured_key(spark, keys.ENCRYPTION)
    encrypted_orders = materialize(
        privacy.encrypt_orders(ORDERS.read(spark, data_dir), key), "encrypted"
    )
    return privacy.verify_encryption(encrypted_orders, key)


def leak_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived files and audit records that contain client IDs or contacts."""
    files = ARCHIVED_FILES.read(spark, data_dir).selectExpr(
        "'arquivo' AS origem",
        "concat_ws('/', pasta_id, versao, nome) AS caminho",
        "conteudo",
    )
    records = AUDIT_RECORDS.read(spark, data_dir).selectExpr(
        "'auditoria' AS origem", "string(seq) AS caminho", "payload AS conteudo"
    )
    return privacy.find_leaks(files.unionByName(records), "conteudo")


def verify_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived version's integrity status and its missing, modified and extra files."""
    files = ARCHIVED_FILES.read(spark, data_dir)
    key = get_configured_key(spark, keys.SIGNING)
    return archive.verify_versions(files, key).drop(
        "criada_utc", "limite_alerta", "em_partes"
    )


def consult_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the rows of every intact archived version and return per-version metrics."""
    files, integrity_results = _load_and_verify_archive(spark, data_dir)
    return archive.export_versions(
        files, integrity_results, create_scratch_folder(spark, "archive-export")
    )


def archive_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each intact archived version against the previous one."""
    return archive.compare_consecutive_versions(
        *_load_and_verify_archive(spark, data_dir)
    )


def archive_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and archive versions before and after the batches, then return the archive report."""
    workspace, version_names = _publish_before_and_after_batches(spark, data_dir)
    version_archive = VersionArchive(
        create_scratch_folder(spark, "archive"), get_configured_key(spark, keys.SIGNING)
    )
    for name in version_names:
        version_archive.add(1, workspace.verify(ADMIN, name))
    return version_archive.report().drop("pasta_id")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset, schema and policy metadata of every archived version."""
    return archive.build_catalog(ARCHIVED_FILES.read(spark, data_dir))


def list_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived versions with their metrics, flagging each workspace's active version."""
    files, integrity_results = _load_and_verify_archive(spark, data_dir)
    return serving.list_versions(
        files, integrity_results, REQUESTS.read(spark, data_dir)
    )


def serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests to query, verify or restore an archived version."""
    _, integrity_results = _load_and_verify_archive(spark, data_dir)
    with Store(
        create_scratch_folder(spark, "served-requests")
    ).transaction() as transaction:
        return serving.serve(
            transaction, REQUESTS.read(spark, data_dir), integrity_results
        )


def access_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or deny each request based on its role and action."""
    return access.authorize_requests(
        REQUESTS.read(spark, data_dir).select("solicitacao_id", "perfil", "acao")
    )


def audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all requests to one signed audit chain per workspace, in two batches, oldest first."""
    requests = REQUESTS.read(spark, data_dir)
    key = get_configured_key(spark, keys.SIGNING)
    min_id, max_id, count = column_extent(requests, "solicitacao_id")
    in_first_batch = col("solicitacao_id") <= ((min_id + max_id) // 2 if count else 0)
    audit_log = RequestAudit(create_scratch_folder(spark, "request-audit"), key)
    audit_log.append(requests.filter(in_first_batch))
    audit_log.append(requests.filter(~in_first_batch))
    return audit_log.records()


def audit_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all integrity violations in the audit chain; empty if the chain is intact."""
    records = AUDIT_RECORDS.read(spark, data_dir)
    return audit.find_chain_violations(records, get_configured_key(spark, keys.SIGNING))


def audit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit chain's verified prefix and return all records flagged as trusted or not."""
    records = AUDIT_RECORDS.read(spark, data_dir)
    key = get_configured_key(spark, keys.SIGNING)
    return audit.export_chain(
        records, key, create_scratch_folder(spark, "audit-export")
    ).records


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit records by role, action and outcome."""
    return audit.count_outcomes(AUDIT_RECORDS.read(spark, data_dir))


def _create_flow(spark: SparkSession) -> PublishingPipeline:
    return PublishingPipeline(create_scratch_folder(spark, "workspace"))


def _compare_before_and_after_batches(
    spark: SparkSession, data_dir: str
) -> VersionComparison:
    workspace, version_names = _publish_before_and_after_batches(spark, data_dir)
    return workspace.compare(ADMIN, *version_names)


def _publish_before_and_after_batches(
    spark: SparkSession, data_dir: str
) -> tuple[Workspace, list[str]]:
    workspace = _create_flow(spark).workspace
    workspace.initialize(ORDERS.read(spark, data_dir))
    before = workspace.publish(ADMIN, ALL_VALID_ORDERS)
    workspace.apply_batches(ADMIN, ORDER_BATCHES.read(spark, data_dir))
    after = workspace.publish(ADMIN, ALL_VALID_ORDERS)
    return workspace, [before.name, after.name]


def _load_and_verify_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    files = ARCHIVED_FILES.read(spark, data_dir)
    integrity_results = archive.verify_versions(
        files, get_configured_key(spark, keys.SIGNING)
    )
    return files, materialize(integrity_results, "archive-verdicts")
