"""Tests for access control and signed audit chains. The corrupt records are synthetic."""

from __future__ import annotations

import io
import itertools
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from orderloom.errors import IntegrityError
from orderloom.governance import access, audit
from orderloom.governance.request_audit import CHAINS, RequestAudit
from orderloom.sources.parquet import materialize
from orderloom.sources.tables import AUDIT_RECORDS, REQUESTS
from tests.brute_force import build_audit_chains
from tests.support import (
    compact,
    list_files,
    make_table_df,
    hmac_sha256,
    setting,
    make_df,
    tamper,
    collect_sorted,
    measure_jobs_and_input_rows,
)


def make_signed_chain(key, length, payload_overrides=()):
    """Build a correctly signed chain keyed by sequence number, with optional payload overrides."""
    default_fields = {
        "perfil": "admin",
        "acao": "listar",
        "detalhes": {"versao": "v0001"},
    }
    records = {}
    previous_signature = audit.GENESIS_SIGNATURE
    for seq in range(1, length + 1):
        payload = dict(payload_overrides).get(
            seq, compact({"seq": seq, **default_fields})
        )
        signature = hmac_sha256(key.material, previous_signature + payload)
        records[seq] = {
            "seq": seq,
            "payload": payload,
            "anterior": previous_signature,
            "assinatura": signature,
        }
        previous_signature = signature
    return records


def test_authorization_requires_exact_role_and_action_match(spark):
    roles = [*access.PERMISSIONS, "Admin", "admin ", None]
    actions = [*access.PERMISSIONS["admin"], "LISTAR", None]
    pairs = list(itertools.product(roles, actions))
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    requests_df = make_df(spark, rows * 2, number="int", perfil="string", acao="string")
    decisions = collect_sorted(access.authorize_requests(requests_df))
    assert [row[3] == "sucesso" for row in decisions] == [
        access.is_allowed(*pair) for pair in pairs
    ]
    assert sum(row[3] == "sucesso" for row in decisions) == 9 + 7 + 4 + 5
    assert {row[1] for row in decisions} == {*access.PERMISSIONS, "nao_autenticado"}


class TestVerification:
    @pytest.fixture
    def damaged(self, spark, keys):
        invalid_payloads = {
            70: '{"seq":71}',
            75: '{"seq":"75"}',
            80: '{"seq":80} trailing',
        }
        records = make_signed_chain(keys.signing, 100, invalid_payloads)
        records[10]["payload"] = records[10]["payload"].replace("admin", "auditor")
        records[50]["anterior"] = "f" * 64
        records[60]["assinatura"] = records[60]["assinatura"].upper()
        return make_table_df(
            spark,
            AUDIT_RECORDS,
            [record for seq, record in records.items() if not 20 <= seq < 40],
        )

    def test_intact_chain_has_no_violations(self, spark, keys, folder):
        records_df = make_table_df(
            spark, AUDIT_RECORDS, make_signed_chain(keys.signing, 100).values()
        )
        head = audit.get_chain_heads(records_df, keys.signing).first()
        assert (head.seq, head.intacta) == (100, True)
        export = audit.export_chain(records_df, keys.signing, folder)
        assert (export.first_fault, export.records.filter("confiavel").count()) == (
            None,
            100,
        )
        with_duplicate_df = records_df.union(records_df.filter("seq = 100"))
        assert (
            not audit.get_chain_heads(with_duplicate_df, keys.signing).first().intacta
        )

    def test_locates_each_violation_without_cascading(self, damaged, keys):
        assert collect_sorted(audit.find_chain_violations(damaged, keys.signing)) == [
            (10, False, False, True, False),
            (40, True, True, False, False),
            (50, False, True, True, False),
            (60, False, False, True, False),
            (61, False, True, False, False),
            (70, False, False, False, True),
            (75, False, False, False, True),
            (80, False, False, False, True),
        ]
        assert not audit.get_chain_heads(damaged, keys.signing).first().intacta

    def test_exports_only_records_before_first_violation(self, damaged, keys, folder):
        export = audit.export_chain(damaged, keys.signing, folder)
        trusted_df = export.records.filter("confiavel").select("seq", "versao")
        assert collect_sorted(trusted_df) == [(seq, "v0001") for seq in range(1, 10)]
        exported_payloads = [
            text
            for path in list_files(folder, "part-*")
            for text in path.read_text().split()
        ]
        assert exported_payloads == [
            record["payload"] for record in make_signed_chain(keys.signing, 9).values()
        ]
        verification_report = (folder / "verificacao.json").read_json()
        assert verification_report == {"cadeia_integra": False, "primeira_falha": 10}

    def test_outcome_counts_include_unparseable_fields(self, damaged):
        assert collect_sorted(audit.count_outcomes(damaged)) == [
            ("admin", "listar", "ilegivel", 76, 1, 100),
            ("auditor", "listar", "ilegivel", 1, 10, 10),
            ("ilegivel", "ilegivel", "ilegivel", 3, 70, 80),
        ]


class TestAppending:
    @pytest.fixture
    def requests(self):
        rng = random.Random(6)
        start = datetime(2026, 1, 1, tzinfo=UTC)
        unique_requests = [
            {
                "solicitacao_id": request_id,
                "pasta_id": rng.choice([1, rng.randint(0, 30)]),
                "enviada_utc": start + timedelta(milliseconds=500 * request_id),
                "perfil": rng.choice(["admin", "auditor", "guest", None]),
                "acao": rng.choice(["listar", "publicar", 'é"\\\x1f\n},"seq":0', None]),
            }
            for request_id in range(300)
        ]
        return unique_requests + unique_requests[::9]

    @pytest.mark.usefixtures("without_broadcasts")
    def test_incremental_batches_match_sequential_appends(
        self, spark, folder, keys, requests
    ):
        requests_df = make_table_df(spark, REQUESTS, requests)
        audit_log = RequestAudit(folder, keys.signing)
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
            appended_counts = [
                audit_log.append(requests_df.filter(col("solicitacao_id") < n))
                for n in (40, 300, 300)
            ]
        assert appended_counts == [40, 260, 0]
        assert len(list_files(folder / "commits")) == len(appended_counts)
        assert collect_sorted(audit_log.records()) == sorted(
            build_audit_chains(requests, keys.signing.material)
        )

    def test_failed_append_leaves_no_files(self, spark, folder, keys, requests):
        failing_expr = expr("if(solicitacao_id = 299, raise_error('unreadable'), acao)")
        requests_df = materialize(make_table_df(spark, REQUESTS, requests), "requests")
        with pytest.raises(PySparkException):
            RequestAudit(folder, keys.signing).append(
                requests_df.withColumn("acao", failing_expr)
            )
        assert list_files(folder) == []

    def test_scan_count_is_independent_of_chain_length(
        self, spark, folder, keys, requests
    ):
        def measure_scans(chain_length):
            seed_df = make_table_df(spark, REQUESTS, requests[:1])
            exploded_df = seed_df.withColumn(
                "solicitacao_id", expr(f"explode(sequence(1L, {chain_length}))")
            )
            audit_log = RequestAudit(folder / str(chain_length), keys.signing)
            requests_df = materialize(exploded_df, "requests")
            job_count, rows_read = measure_jobs_and_input_rows(
                spark, lambda: audit_log.append(requests_df)
            )
            return job_count, rows_read / chain_length

        assert measure_scans(100) == measure_scans(50_000)

    def test_rejects_append_after_record_deletion(self, spark, folder, keys, requests):
        def drop_first_record(parquet_bytes):
            buffer = io.BytesIO()
            pq.write_table(pq.read_table(io.BytesIO(parquet_bytes)).slice(1), buffer)
            return buffer.getvalue()

        requests_df = make_table_df(spark, REQUESTS, requests)
        audit_log = RequestAudit(folder, keys.signing)
        appended_count = audit_log.append(
            requests_df.filter("pasta_id = 1 AND solicitacao_id < 100")
        )
        tamper(list_files(folder / CHAINS.name)[-1], drop_first_record)
        with pytest.raises(IntegrityError):
            audit_log.append(requests_df)
        assert audit_log.records().count() == appended_count - 1
