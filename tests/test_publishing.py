"""Tests for publishing, verifying, comparing and restoring versions. All keys and identities are synthetic."""

from __future__ import annotations

import hashlib
import json
import shutil
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, desc, explode, expr, when

from orderloom.errors import AccessDenied, IntegrityError, InvalidArgument, QualityError
from orderloom.functions.crypto import SecretKey
from orderloom.governance import archive, privacy, rules
from orderloom.governance.archiving import VersionArchive
from orderloom.governance.comparison import VersionComparison
from orderloom.governance.keys import Keys
from orderloom.governance.source import OrderSource
from orderloom.governance.versions import OrderSelection
from orderloom.governance.workspace import Workspace
from orderloom.period import Period
from orderloom.plans.publishing import PublishingPipeline
from orderloom.sources import commits, manifests
from orderloom.sources.files import Location
from orderloom.sources.parquet import write_table
from orderloom.sources.tables import ORDER_BATCHES, ORDERS
from tests.samples import BATCH_ROWS, ORDER_ROWS, make_batch_row, order
from tests.support import (
    compact,
    list_files,
    make_table_df,
    hmac_sha256,
    measure_shuffle_and_output_rows,
    setting,
    tamper,
    collect_sorted,
    measure_jobs_and_input_rows,
)

JANUARY = OrderSelection(Period.month("2026-01"))
ALL_VALID = OrderSelection(skip_invalid=True)


@pytest.fixture(scope="module")
def published_root(spark, tmp_path_factory):
    root = Location(spark, str(tmp_path_factory.mktemp("workspace")))
    workspace = Workspace(root, Keys.from_settings(spark))
    workspace.initialize(make_table_df(spark, ORDERS, ORDER_ROWS))
    workspace.publish("engenheiro", JANUARY)
    return root


@pytest.fixture
def flow(published_root, folder):
    """Return a pipeline on an isolated workspace with January published as the first version."""
    shutil.copytree(published_root.path, folder.path, dirs_exist_ok=True)
    return PublishingPipeline(folder)


@pytest.fixture
def workspace(flow):
    return flow.workspace


def get_latest_audit_record(pipeline):
    return (
        pipeline.audit_trail()
        .orderBy(desc("seq"))
        .select("perfil", "acao", "status")
        .first()
    )


def test_invalid_orders_list_all_rule_violations(spark):
    invalid_cases = [
        (order(-1, quantidade=100_001), "chave_invalida;quantidade_invalida"),
        (order(1, preco_centavos=-(2**63)), "valor_fora_da_faixa;desconto_invalido"),
        (
            order(2, data_venda="2026-02-30", status="feito"),
            "data_invalida;status_invalido",
        ),
        (order(3, categoria="\xa0"), "categoria_vazia"),
        (order(4, cliente_simulado="DEMO_ENTIDADE_001\n"), "cliente_invalido"),
        (order(5, contato_simulado="demo_001@example-invalid"), "contato_invalido"),
        ({"pedido_id": 6}, "valor_ausente"),
    ]
    orders = make_table_df(
        spark,
        ORDERS,
        [row for row, _ in invalid_cases] + [order(7, quantidade=100_000)],
    )
    assert collect_sorted(rules.find_invalid_orders(orders)) == [
        (row["pedido_id"], reasons) for row, reasons in invalid_cases
    ]


class TestPublishing:
    def test_consult_exports_rows_and_indicators(self, workspace):
        result = workspace.consult("analista")
        assert list(result.indicators.values()) == [4, 57500, 37000, 20500]
        assert result.version.facts["indicadores"] == result.indicators
        assert (result.folder / "indicadores.json").read_json() == result.indicators
        assert list_files(result.folder, "*.csv")

    def test_identities_are_pseudonymized_and_recoverable_only_with_the_key(
        self, workspace, keys
    ):
        version = workspace.verify("auditor")
        expected = [
            (n, hmac_sha256(keys.pseudonym.material, f"DEMO_ENTIDADE_00{n}"))
            for n in (1, 2, 4, 6)
        ]
        assert (
            collect_sorted(version.rows().select("pedido_id", "cliente_pseudo"))
            == expected
        )
        assert collect_sorted(version.source_orders(keys)) == [
            tuple(row.values()) for row in ORDER_ROWS
        ]
        assert collect_sorted(version.reconcile(keys)) == [("v0001", 4, 0, 0, 0)]

    def test_versions_exports_and_commits_do_not_leak_pii_or_keys(
        self, workspace, folder
    ):
        workspace.consult("admin")
        workspace.export_audit("admin")
        for subdir in ("versoes", "exportacoes", "commits"):
            content = b"".join(
                path.read_bytes() for path in list_files(folder / subdir)
            )
            assert content
            assert not any(
                secret in content for secret in (b"DEMO_ENT", b"@example", b"test-")
            )

    @pytest.mark.parametrize(
        "fault", [order(9, status="cancelado", quantidade=0), order(1)]
    )
    def test_publish_fails_on_one_invalid_or_duplicate_order(
        self, spark, flow, workspace, fault
    ):
        with pytest.raises(QualityError):
            workspace.publish(
                "admin", JANUARY, make_table_df(spark, ORDERS, [*ORDER_ROWS, fault])
            )
        assert workspace.overview().first()[:2] == ("v0001", 1)
        assert get_latest_audit_record(flow) == ("admin", "publicar", "falha")

    def test_manifest_write_failure_leaves_no_partial_version(
        self, workspace, folder, monkeypatch
    ):
        def raise_disk_full(*_args):
            raise OSError("disk full")

        files_before = list_files(folder / "versoes")
        monkeypatch.setattr(manifests, "write_manifest", raise_disk_full)
        with pytest.raises(OSError):
            workspace.publish("admin", JANUARY)
        assert list_files(folder / "versoes") == files_before

    def test_concurrent_reader_does_not_see_uncommitted_version(
        self, flow, workspace, monkeypatch
    ):
        write_manifest = manifests.write_manifest

        def verify_then_write_manifest(*args):
            assert workspace.verify("auditor").name == "v0001"
            return write_manifest(*args)

        monkeypatch.setattr(manifests, "write_manifest", verify_then_write_manifest)
        workspace.publish("admin", JANUARY)
        assert workspace.verify("auditor").name == "v0002"
        calls = collect_sorted(
            flow.audit_trail().filter("seq > 2").select("seq", "acao")
        )
        assert calls == [(3, "verificar"), (4, "publicar"), (5, "verificar")]

    def test_backfill_assigns_versions_to_empty_but_not_rejected_months(
        self, spark, flow
    ):
        invalid = order(1, data_venda="2026-02-01", quantidade=0)
        orders = [invalid, order(2, data_venda="2026-04-30")]
        months = ["2026-02", "2026-03", "2026-04"]
        assert collect_sorted(
            flow.backfill("admin", months, make_table_df(spark, ORDERS, orders))
        ) == [
            ("2026-02", 1, 1, None, None, None),
            ("2026-03", 0, 0, "v0002", 0, 0),
            ("2026-04", 1, 0, "v0003", 1, 10000),
        ]


def test_publish_requires_initialized_workspace_and_source(folder, keys):
    workspace = Workspace(folder, keys)
    with pytest.raises(InvalidArgument, match="not initialized"):
        workspace.publish("admin")
    workspace.initialize()
    with pytest.raises(InvalidArgument, match="no source"):
        workspace.publish("admin")


def test_large_source_is_written_once_and_extracted_once(
    spark, folder, keys, monkeypatch
):
    monkeypatch.setattr(commits, "MAX_UNCLUSTERED_ROWS", 100)
    orders = write_table(
        make_table_df(spark, ORDERS, [order(n) for n in range(1, 1001)]),
        folder / "given",
    )
    workspace = Workspace(folder / "workspace", keys)
    # Counting the orders shuffles one partial count per task.
    expected_shuffle_rows = 1000 + orders.rows.rdd.getNumPartitions()
    assert measure_shuffle_and_output_rows(
        spark, lambda: workspace.initialize(orders.rows)
    ) == (expected_shuffle_rows, 1000)
    _, rows_read = measure_jobs_and_input_rows(
        spark, lambda: workspace.publish("admin", JANUARY)
    )
    # The source is scanned twice: once for validation and once for extraction.
    assert 2000 <= rows_read < 2100
    assert workspace.verify("admin").rows().count() == 1000


class TestPublishingAgain:
    def test_source_is_scanned_for_duplicate_ids_only_once(self, spark, folder, keys):
        workspace = Workspace(folder, keys)
        workspace.initialize(
            make_table_df(spark, ORDERS, [order(n) for n in range(1, 1001)])
        )
        workspace.publish("admin", ALL_VALID)
        _, rows_read = measure_jobs_and_input_rows(
            spark, lambda: workspace.publish("admin", ALL_VALID)
        )
        assert 1000 <= rows_read < 1100
        # The overview scans only the active version, not the source.
        assert (
            measure_jobs_and_input_rows(spark, workspace.overview().collect)[1] == 1000
        )

    def test_duplicate_id_blocks_publish_until_replaced_by_batch(
        self, spark, folder, keys
    ):
        null_id_order = order(3) | {"pedido_id": None}
        duplicate_order = order(2, data_venda="2026-02-01")
        workspace = Workspace(folder, keys)
        workspace.initialize(
            make_table_df(
                spark,
                ORDERS,
                [
                    order(1),
                    duplicate_order,
                    duplicate_order,
                    null_id_order,
                    null_id_order,
                ],
            )
        )
        workspace.publish("admin", replace(JANUARY, skip_invalid=True))
        assert workspace.overview().first()[:4] == ("v0001", 1, 5, 1)
        for _ in range(2):
            with pytest.raises(QualityError, match="1 repeat"):
                workspace.publish("admin", ALL_VALID)
        batch = [
            make_batch_row(n, 1, "a", row)
            for n, row in enumerate([duplicate_order, duplicate_order, null_id_order])
        ]
        workspace.apply_batches("admin", make_table_df(spark, ORDER_BATCHES, batch))
        workspace.publish("admin", ALL_VALID)
        assert workspace.overview().first()[:4] == ("v0002", 2, 5, 2)

    def test_batches_and_explicit_orders_are_still_validated(self, spark, folder, keys):
        workspace = Workspace(folder, keys)
        workspace.initialize(make_table_df(spark, ORDERS, []))
        workspace.publish("admin", ALL_VALID)
        assert workspace.overview().first() == ("v0001", 1, 0, 0, 0)
        rows = [order(1), order(1), order(2, quantidade=0)]
        batch = [make_batch_row(n, 1, "a", row) for n, row in enumerate(rows)]
        workspace.apply_batches("admin", make_table_df(spark, ORDER_BATCHES, batch))
        assert collect_sorted(
            workspace.publish("admin", ALL_VALID).rows().select("pedido_id")
        ) == [(1,)]
        with pytest.raises(QualityError, match="1 break a rule"):
            workspace.publish("admin")
        with pytest.raises(QualityError, match="1 repeat"):
            workspace.publish("admin", ALL_VALID, make_table_df(spark, ORDERS, rows))


class TestChecks:
    def test_verify_decrypts_source_copy_and_records_result(
        self, flow, workspace, folder
    ):
        workspace.verify("auditor")
        tamper(list_files(folder / "versoes", "consulta.sql")[0], bytes.lower)
        flow.try_call("auditor", "verificar")
        assert [row[1:] for row in collect_sorted(flow.checks())] == [
            ("auditor", "sucesso", None, len(ORDER_ROWS), 4),
            ("auditor", "falha", "arquivo_alterado", None, None),
        ]

    def test_source_check_detects_row_mismatch_or_wrong_key(
        self, workspace, folder, keys
    ):
        version = workspace.verify("auditor")
        largest_file = max(
            list_files(folder, "origem_cifrada/*"), key=lambda path: path.stat().st_size
        )
        shutil.copy(largest_file, largest_file.with_name("again.parquet"))
        wrong_keys = replace(keys, encryption=keys.signing)
        for candidate_keys, reason in [
            (keys, "origem_divergente"),
            (wrong_keys, "copia_indecifravel"),
        ]:
            with pytest.raises(IntegrityError) as exc_info:
                version.require_source(candidate_keys)
            assert exc_info.value.details == {"motivo": reason}

    def test_archived_versions_are_scanned_and_compared(
        self, spark, workspace, folder, keys
    ):
        edge_case_category = 'a,"b"\r\nc\\ demo_123@example.invalid'
        orders = make_table_df(
            spark,
            ORDERS,
            [order(n, categoria=edge_case_category) for n in range(6, 26)],
        )
        versions = [
            workspace.verify("admin"),
            workspace.publish("admin", JANUARY, orders),
        ]
        versions.append(workspace.publish("admin", JANUARY, orders.limit(0)))
        version_archive = VersionArchive(folder / "archive", keys.signing)
        assert all(
            version_archive.add(7, version, rows_per_part=6) for version in versions
        )
        assert not version_archive.add(7, versions[0])
        assert [
            row[1:4] + row[5:] for row in collect_sorted(version_archive.report())
        ] == [
            ("v0001", "OK", 4, "pedido_id", 8, 30.0, 0, 0, None, None, None, None),
            ("v0002", "OK", 20, "pedido_id", 8, 30.0, 0, 20, 19, 3, 1, True),
            ("v0003", "OK", 0, "pedido_id", 8, 30.0, 0, 0, 0, 20, 0, True),
        ]

        files = version_archive.files().filter("versao = 'v0002'")
        parsed_orders = archive.parse_published_orders(
            files, archive.verify_versions(files, keys.signing)
        )
        assert collect_sorted(
            privacy.PUBLISHED.conform(parsed_orders)
        ) == collect_sorted(versions[1].rows())
        for content, expected_status in [
            (None, "arquivo_ausente"),
            ("other", "arquivo_alterado"),
        ]:
            corrupted_content = when(col("nome") == "dados.csv.2", content).otherwise(
                col("conteudo")
            )
            corrupted_files = files.withColumn("conteudo", corrupted_content)
            assert (
                archive.verify_versions(corrupted_files, keys.signing).first().situacao
                == expected_status
            )

    def test_report_does_not_rescan_compared_versions(
        self, spark, workspace, folder, keys
    ):
        orders = make_table_df(spark, ORDERS, [order(n) for n in range(1, 251)])
        version_archive = VersionArchive(folder / "archive", keys.signing)
        for _ in range(2):
            version_archive.add(
                7, workspace.publish("admin", JANUARY, orders), rows_per_part=1
            )
        # Lower the file open cost so the archive is scanned in place, as a large one would be.
        with setting(spark, "spark.sql.files.openCostInBytes", "1"):
            _, files_read = measure_jobs_and_input_rows(
                spark, lambda: version_archive.report().collect()
            )
        # The 500 parts are verified, scanned for leaks, and read for each side of the comparison.
        assert 2000 <= files_read < 2100

    def test_report_includes_unpaired_corrupted_and_empty_versions(
        self, spark, workspace, folder, keys, monkeypatch
    ):
        versions = [workspace.verify("admin")]
        for rows in ([order(1)], []):
            versions.append(
                workspace.publish("admin", JANUARY, make_table_df(spark, ORDERS, rows))
            )
        version_archive = VersionArchive(folder / "archive", keys.signing)
        assert collect_sorted(version_archive.report()) == []
        for version in versions:
            version_archive.add(1, version)
        # Simulate two more workspaces in which some versions are missing their data file.
        files = version_archive.files().withColumn(
            "pasta_id", explode(expr("array(1L, 2L, 3L)"))
        )
        missing_predicate = (
            "pasta_id = 2 AND versao = 'v0002' OR pasta_id = 3 AND versao != 'v0002'"
        )
        content = expr(
            f"if(nome = 'dados.csv' AND ({missing_predicate}), NULL, conteudo)"
        )
        monkeypatch.setattr(
            version_archive, "files", lambda: files.withColumn("conteudo", content)
        )
        assert [
            row[:5] + row[10:] for row in collect_sorted(version_archive.report())
        ] == [
            (1, "v0001", "OK", 4, 57500, None, None, None, None),
            (1, "v0002", "OK", 1, 10000, 0, 3, 0, True),
            (1, "v0003", "OK", 0, 0, 0, 1, 0, True),
            (2, "v0001", "OK", 4, 57500, None, None, None, None),
            (2, "v0002", "arquivo_ausente", None, None, None, None, None, None),
            (2, "v0003", "OK", 0, 0, 0, 4, 0, True),
            (3, "v0001", "arquivo_ausente", None, None, None, None, None, None),
            (3, "v0002", "OK", 1, 10000, None, None, None, None),
            (3, "v0003", "arquivo_ausente", None, None, None, None, None, None),
        ]

    def test_archiving_limits_rows_per_part_without_shuffle(
        self, spark, workspace, folder, keys
    ):
        orders = make_table_df(spark, ORDERS, [order(n) for n in range(1, 601)])
        version = workspace.publish("admin", JANUARY, orders)
        version_archive = VersionArchive(folder / "archive", keys.signing)
        shuffle_rows, _ = measure_shuffle_and_output_rows(
            spark, lambda: version_archive.add(7, version, rows_per_part=40)
        )
        assert shuffle_rows < 60
        parts = version_archive.files().filter("nome LIKE 'dados.csv%'").collect()
        row_counts = {part.nome: part.conteudo.count("\n") - 1 for part in parts}
        assert (max(row_counts.values()), sum(row_counts.values())) == (40, 600)

    def test_source_digest_sums_row_hmacs(self, workspace, keys):
        version = workspace.verify("auditor")
        rows = version.source_orders(keys).collect()
        macs = [
            hmac_sha256(keys.encryption.material, compact(row.asDict())) for row in rows
        ]
        chunk_sums = [
            str(sum(int(mac[offset : offset + 15], 16) for mac in macs))
            for offset in (0, 15, 30, 45)
        ]
        assert version.facts["impressao_origem"] == keys.signing.sign(
            " ".join(chunk_sums).encode()
        )


class TestVersions:
    def test_compare_and_restore(self, spark, workspace, folder):
        original_files = {
            path: path.read_bytes() for path in list_files(folder / "versoes")
        }
        workspace.apply_batches(
            "engenheiro", make_table_df(spark, ORDER_BATCHES, BATCH_ROWS)
        )
        workspace.publish("admin", JANUARY)

        comparison = workspace.compare("auditor", "v0001", "v0002")
        assert collect_sorted(comparison.changed_orders()) == [
            (2, "alterado", 19000, 39000),
            (3, "adicionado", None, 12000),
            (4, "removido", 5000, None),
            (7, "adicionado", None, 15000),
            (8, "adicionado", None, 5000),
        ]
        assert collect_sorted(comparison.report())[-1] == (
            "total",
            4,
            6,
            3,
            1,
            1,
            47000,
            50.0,
            True,
        )

        workspace.restore("admin", "v0001")
        assert workspace.overview().first() == ("v0001", 2, 8, 4, 57500)
        versions = workspace.list_versions("analista").select(
            "versao", "linhas", "ativa"
        )
        assert collect_sorted(versions) == [("v0001", 4, True), ("v0002", 6, False)]
        assert all(
            path.read_bytes() == content for path, content in original_files.items()
        )

    @pytest.mark.parametrize(
        "name", [None, "v0009", "../v0001", "v0001/dados", "v0001\n"]
    )
    def test_restore_rejects_malformed_or_unknown_version(self, workspace, name):
        with pytest.raises(InvalidArgument):
            workspace.restore("admin", name)

    @pytest.mark.parametrize(
        "file", ["dados/*", "origem_cifrada/*", "politicas.*", "manifesto.*"]
    )
    def test_consult_rejects_tampered_version(self, workspace, folder, file):
        tamper(list_files(folder / "versoes", file)[0], lambda content: content + b" ")
        with pytest.raises(IntegrityError):
            workspace.consult("admin")
        assert list_files(folder / "exportacoes") == []

    def test_forged_manifest_is_rejected_even_if_catalog_hash_matches(
        self, workspace, folder
    ):
        (manifest,) = list_files(folder, "manifesto.json")
        original_hash = hashlib.sha256(manifest.read_bytes()).hexdigest().encode()
        tamper(manifest, lambda content: content.replace(b"57500", b"99999"))
        forged_hash = hashlib.sha256(manifest.read_bytes()).hexdigest().encode()
        tamper(
            list_files(folder / "commits")[-1],
            lambda content: content.replace(original_hash, forged_hash),
        )
        with pytest.raises(IntegrityError, match="not signed"):
            workspace.verify("admin")

    @pytest.mark.parametrize("purpose", ["signing", "encryption"])
    @pytest.mark.usefixtures("workspace")
    def test_verify_rejects_wrong_key(self, spark, folder, keys, purpose):
        wrong_keys = replace(keys, **{purpose: SecretKey(spark, b"another")})
        with pytest.raises(IntegrityError):
            Workspace(folder, wrong_keys).verify("admin")


class TestAccessAndAudit:
    @pytest.mark.parametrize(
        ("role", "action", "recorded"),
        [
            ("analista", "publicar", "analista"),
            ("auditor", "consultar", "auditor"),
            ("Admin", "listar", "nao_autenticado"),
        ],
    )
    def test_denied_call_is_audited(self, flow, role, action, recorded):
        with pytest.raises(AccessDenied):
            flow.call(role, action)
        assert get_latest_audit_record(flow) == (recorded, action, "negado")

    def test_reinitializing_preserves_existing_state(self, spark, flow, workspace):
        flow.call("bootstrap", "inicializar", orders=make_table_df(spark, ORDERS, []))
        assert workspace.overview().first() == ("v0001", 1, 6, 4, 57500)
        assert workspace.describe("auditor")["esquema.json"]["chave"] == "pedido_id"

    def test_audit_export_contains_only_prior_calls(self, workspace):
        paths = list_files(workspace.export_audit("auditor"), "part-*")
        records = [
            json.loads(line) for path in paths for line in path.read_text().splitlines()
        ]
        assert [record["acao"] for record in records] == ["inicializar", "publicar"]

    @pytest.mark.parametrize(
        "damage",
        [
            lambda commit_files: tamper(
                commit_files[1],
                lambda content: content.replace(b"engenheiro", b"admin"),
            ),
            lambda commit_files: tamper(
                commit_files[1], lambda content: content.replace(b'"auditoria"', b'"x"')
            ),
            lambda commit_files: commit_files[0].unlink(),
        ],
    )
    def test_broken_audit_chain_blocks_calls_and_appends(
        self, workspace, folder, damage
    ):
        damage(list_files(folder / "commits"))
        files_before = list_files(folder)
        with pytest.raises(IntegrityError, match="audit chain"):
            workspace.list_versions("admin")
        assert list_files(folder) == files_before


def test_batch_upsert_is_idempotent_and_keeps_latest_row(spark, folder):
    earlier_rows = [
        make_batch_row(5, 1, "a", order(1, quantidade=5)),
        make_batch_row(6, 1, "a", {"pedido_id": 2}),
    ]
    later_rows = [
        make_batch_row(7, 2, "a", order(1, quantidade=7)),
        make_batch_row(3, 3, "b", order(1, quantidade=3)),
        make_batch_row(4, 3, "b", order(9, quantidade=4)),
    ]
    source = OrderSource(folder)
    source.initialize(make_table_df(spark, ORDERS, ORDER_ROWS[:3]))
    deliveries = [earlier_rows, earlier_rows + later_rows, earlier_rows + later_rows]
    assert [
        source.apply(make_table_df(spark, ORDER_BATCHES, rows)) for rows in deliveries
    ] == [2, 1, 0]
    actual = collect_sorted(source.orders().select("pedido_id", "quantidade", "lote"))
    assert actual == [(1, 5, "a"), (2, None, "a"), (3, 3, None), (9, 4, "b")]
    assert collect_sorted(source.applied_batches()) == [("a", 1), ("b", 3)]


def test_comparison_tracks_month_changes_and_does_not_alert_at_threshold(spark, keys):
    def build_version(num_moved):
        dates = ["2026-02-01"] * num_moved + ["2026-01-01"] * (10 - num_moved)
        orders = [
            order(i + 1, data_venda=sale_date) for i, sale_date in enumerate(dates)
        ]
        return privacy.build_published_rows(
            make_table_df(spark, ORDERS, orders), keys.pseudonym
        )

    assert collect_sorted(
        VersionComparison(build_version(0), build_version(3), alert_percent=30).report()
    ) == [
        ("2026-01", 10, 7, 0, 3, 0, -30000, -30.0, False),
        ("2026-02", 0, 3, 3, 0, 0, 30000, None, False),
        ("total", 10, 10, 0, 0, 3, 0, 0.0, False),
    ]
    empty_version = build_version(0).limit(0)
    empty_report = VersionComparison(
        empty_version, empty_version, alert_percent=30
    ).report()
    assert collect_sorted(empty_report) == [("total", 0, 0, 0, 0, 0, 0, None, False)]


def test_encryption_round_trip_preserves_orders(spark, keys):
    rows = [
        order(1, categoria='"é\x1f\n'),
        dict.fromkeys(ORDERS.columns) | {"pedido_id": 2},
    ]
    encrypted = privacy.encrypt_orders(
        make_table_df(spark, ORDERS, rows), keys.encryption
    )
    decrypted = privacy.decrypt_orders(encrypted, keys.encryption)
    assert collect_sorted(decrypted) == [tuple(row.values()) for row in rows]
    for row, verification in zip(
        rows, collect_sorted(privacy.verify_encryption(encrypted, keys.encryption))
    ):
        assert verification[2:] == (
            hashlib.sha256(compact(row).encode()).hexdigest(),
            True,
            True,
        )
        assert b"DEMO" not in verification[1]
