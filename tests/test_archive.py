"""Tests for verifying, reading and serving archived versions. The corrupt files are synthetic."""

from __future__ import annotations

import hashlib
import json
import random
import re
from datetime import UTC, datetime

import pytest

from orderloom.governance import access, archive, privacy, serving
from orderloom.governance.keys import Keys
from orderloom.governance.sql import SAMPLE_KEYS
from orderloom.sources.commits import Store
from orderloom.sources.parquet import materialize
from orderloom.sources.tables import ARCHIVED_FILES, REQUESTS
from tests.support import (
    compact,
    make_table_df,
    hmac_sha256,
    get_physical_plan,
    make_df,
    collect_sorted,
)

SIGNING_KEY = SAMPLE_KEYS["signing"].encode()


def make_version_files(
    version, revenues=(), alert=30, key=SIGNING_KEY, unlisted=None, **manifest_fields
):
    """Build an archived version's files from (order ID, revenue) pairs."""
    order_lines = [
        f'{order_id},2026-01-01,ab,"cama, 27""",1,{cents},10,{cents - 10}'
        for order_id, cents in revenues
    ]
    files = dict.fromkeys(archive.EXPECTED_FILES, "opaque") | {
        "dados.csv": "\n".join([",".join(privacy.PUBLISHED.columns), *order_lines, ""]),
        "esquema.json": '{"versao": "1", "colunas_publicadas": ["a", "b"]}',
        "catalogo.json": '{\n "dataset": "receita",\n "dono_do_dado": 7\n}',
        "politicas.json": compact({"alerta_variacao_volume_percentual": alert}),
    }
    digests = {
        file_name: hashlib.sha256(text.encode()).hexdigest()
        for file_name, text in files.items()
    }
    digests.pop(unlisted, None)
    content = {
        "versao": version,
        "criada_utc": "manhã",
        "arquivos_sha256": digests,
        **manifest_fields,
    }
    manifest = {"hmac_sha256": hmac_sha256(key, compact(content)), "conteudo": content}
    return files | {"manifesto.json": json.dumps(manifest, indent=2)}


VERSIONS = {
    (1, "v0001"): make_version_files("v0001", [(1, 100), (2, 200)]),
    (1, "v0002"): make_version_files("v0002", [(1, 999)]) | {"consulta.sql": "changed"},
    (1, "v0100"): make_version_files("v0100", [(2, 250), (3, 300), (4, 400)], alert=50)
    | {"x": None},
    (1, "v0101"): make_version_files("v0101"),
    (1, "v0200"): make_version_files("v0200", [(5, 500)]),
    (2, "v0001"): make_version_files("v0001"),
    (2, "v0002"): make_version_files("v0002") | {"manifesto.json": None},
    (2, "v0003"): make_version_files("v0003") | {"manifesto.json": '{"conteudo": {}}'},
    (2, "v0004"): make_version_files("v0004", key=b"forged"),
    (2, "v0005"): make_version_files("v0001"),
    (2, "v0006"): make_version_files("v0006", unlisted="consulta.sql"),
    (2, "v0007"): make_version_files("v0007")
    | {"dados.csv": "not,\ncsv", "catalogo.json": None},
    (3, "draft"): make_version_files("draft"),
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [
        (*version, *file)
        for version, version_files in VERSIONS.items()
        for file in version_files.items()
    ]
    return make_table_df(spark, ARCHIVED_FILES, rows)


@pytest.fixture(scope="module")
def verdicts(spark, files):
    key = Keys.from_settings(spark).signing
    return materialize(archive.verify_versions(files, key), "verdicts")


def test_classifies_each_integrity_failure(verdicts):
    assert [
        row[:6]
        for row in collect_sorted(verdicts.filter("situacao != 'OK' OR extras > 0"))
    ] == [
        (1, "v0002", "arquivo_alterado", 0, 1, 0),
        (1, "v0100", "OK", 0, 0, 1),
        (2, "v0002", "sem_manifesto", None, None, None),
        (2, "v0003", "manifesto_ilegivel", None, None, None),
        (2, "v0004", "hmac_invalido", None, None, None),
        (2, "v0005", "contrato_invalido", None, None, None),
        (2, "v0006", "contrato_invalido", None, None, None),
        (2, "v0007", "arquivo_ausente", 1, 1, 0),
    ]


def test_manifest_verification_preserves_numeric_representation(spark, keys):
    signed_files = make_version_files(
        "v0001", a=30.0, b={"z": [0.0, 1e-07, 30], "é": 12.5, "big": 10**40}
    )
    manifest = signed_files["manifesto.json"]
    cases = [
        (manifest, "OK"),
        (manifest.replace('"a": 30.0', '"a": 1, "a": 30.0'), "OK"),
        (manifest.replace('"a": 30.0', '"a": 30.0, "a": 1'), "hmac_invalido"),
        (manifest.replace("30.0", "30"), "hmac_invalido"),
        (manifest.replace("1e-07", "2e-07"), "hmac_invalido"),
    ]
    rows = [
        (workspace_id, "v0001", *file)
        for workspace_id, (text, _) in enumerate(cases)
        for file in (signed_files | {"manifesto.json": text}).items()
    ]
    result_df = archive.verify_versions(
        make_table_df(spark, ARCHIVED_FILES, rows), keys.signing
    )
    assert [row[2] for row in collect_sorted(result_df)] == [
        verdict for _, verdict in cases
    ]


def test_ignores_part_files_not_listed_in_manifest(spark, keys):
    version_files = make_version_files("v0001", [(1, 100)])
    rows = [
        (1, "v0001", *file)
        for file in (
            version_files | {"dados.csv.1": version_files["dados.csv"]}
        ).items()
    ]
    files = make_table_df(spark, ARCHIVED_FILES, rows)
    verdicts = archive.verify_versions(files, keys.signing)
    assert verdicts.first()[2:6] == ("OK", 0, 0, 1)
    assert archive.parse_published_orders(files, verdicts).count() == 1


def test_catalog_includes_parseable_metadata_for_all_versions(files):
    catalog = {row[:2]: row[2:] for row in archive.build_catalog(files).collect()}
    assert catalog.keys() == VERSIONS.keys()
    assert catalog[1, "v0100"] == ("receita", None, None, "1", None, 2, 50.0)
    assert catalog[2, "v0007"] == (None, None, None, "1", None, 2, 30.0)


def test_only_intact_versions_are_exported(files, verdicts, folder):
    assert collect_sorted(archive.export_versions(files, verdicts, folder)) == [
        (1, "v0001", 2, 300, 20, 280),
        (1, "v0100", 3, 950, 30, 920),
        (1, "v0101", 0, 0, 0, 0),
        (1, "v0200", 1, 500, 10, 490),
        (2, "v0001", 0, 0, 0, 0),
        (3, "draft", 0, 0, 0, 0),
    ]


def test_version_comparison_skips_corrupt_versions_and_uses_newer_policy(
    files, verdicts
):
    assert collect_sorted(archive.compare_consecutive_versions(files, verdicts)) == [
        (1, "v0100", "v0001", 2, 1, 1, 650, 50.0, False),
        (1, "v0101", "v0100", 0, 3, 0, -950, -100.0, True),
        (1, "v0200", "v0101", 1, 0, 0, 500, None, False),
    ]


def test_version_comparison_avoids_sort_aggregate(files, verdicts):
    assert "SortAggregate" not in get_physical_plan(
        archive.compare_consecutive_versions(files, verdicts)
    )


def serve_sequentially(requests, intact_versions):
    active_versions = dict(sorted(VERSIONS))
    responses = []
    for request_id, workspace_id, _, role, action, requested_version in sorted(
        set(requests)
    ):
        if action not in ("consultar", "verificar", "restaurar"):
            continue
        target_version = (
            active_versions.get(workspace_id)
            if requested_version is None and action != "restaurar"
            else requested_version
        )
        if not access.is_allowed(role, action):
            outcome = ("negado", None, None)
        elif not re.fullmatch("v[0-9]{4}", target_version or ""):
            outcome = ("falha", "versao_invalida", None)
        elif (workspace_id, target_version) not in VERSIONS:
            outcome = ("falha", "versao_inexistente", None)
        elif (workspace_id, target_version) not in intact_versions:
            outcome = ("falha", "integridade", None)
        else:
            outcome = ("sucesso", None, target_version)
            if action == "restaurar":
                active_versions[workspace_id] = target_version
        responses.append((request_id, workspace_id, action, *outcome))
    return responses, sorted(active_versions.items())


@pytest.mark.usefixtures("without_broadcasts")
def test_batch_serving_matches_sequential_reference(spark, folder, files, verdicts):
    rng = random.Random(5)
    requests = [
        (
            7 * i,
            rng.choice([1, 1, 2, 3, 4]),
            datetime(2026, 1, 1, tzinfo=UTC),
            rng.choice(["admin", "admin", "analista", "auditor", "Admin", None]),
            rng.choice(["consultar", "verificar", "restaurar", "listar", None]),
            rng.choice(
                [None, None, None, "v0001", "v0002", "v0100", "v0001\n", "draft", ""]
            ),
        )
        for i in range(1500)
    ]
    requests_df = make_table_df(spark, REQUESTS, requests + requests[:99])
    store = Store(folder)
    intact_versions = {
        row[:2] for row in verdicts.filter(archive.is_intact()).collect()
    }
    expected_responses, expected_active = serve_sequentially(requests, intact_versions)
    with store.transaction() as transaction:
        assert (
            collect_sorted(serving.serve(transaction, requests_df, verdicts))
            == expected_responses
        )
    assert (
        collect_sorted(store.snapshot().read(serving.ACTIVE_VERSIONS))
        == expected_active
    )
    listed_versions = serving.list_versions(files, verdicts, requests_df).collect()
    assert sorted(row[:2] for row in listed_versions if row.ativa) == expected_active
    assert {
        row[:2] for row in listed_versions if row.linhas is not None
    } == intact_versions


def test_counts_pii_leaks_without_exposing_values(spark):
    text_with_pii = "xDEMO_ENTIDADE_123DEMO_ENTIDADE_4567 demo_001@example.invalid"
    texts = [text_with_pii, "DEMO_ENTIDADE_12", None]
    leaks_df = privacy.find_leaks(
        make_df(spark, enumerate(texts), id="int", text="string"), "text"
    )
    assert collect_sorted(leaks_df) == [(0, 2, 1)]
