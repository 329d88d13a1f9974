"""Tests for file I/O, commits and manifests: round trips and corruption detection."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, spark_partition_id

from orderloom.errors import (
    CommitConflict,
    IntegrityError,
    InvalidArgument,
    SchemaMismatch,
)
from orderloom.period import Period
from orderloom.settings import get_required_setting
from orderloom.sources import commits, csv, sealed
from orderloom.sources.commits import Store, StoredTable
from orderloom.sources.files import (
    fresh_folder,
    create_scratch_folder,
    temporary_folder,
)
from orderloom.sources.parquet import write_table
from orderloom.sources.stages import StageChain
from orderloom.sources.tables import Table
from tests.support import list_files, make_table_df, setting, tamper, collect_sorted

NOTES = StoredTable("notes", {"id": "bigint", "text": "string"}, key="id")
LOG = StoredTable("log", NOTES.types)

# Synthetic values that exercise CSV parser edge cases.
EDGE_CASE_STRINGS = [
    "",
    None,
    " a ",
    "a,b",
    '"',
    '""x',
    "a\\",
    '\\"',
    "a\r\nb",
    "\r",
    "\n",
    "#x",
    "\0",
    "é😀",
]


def test_csv_round_trip_preserves_edge_case_strings(spark, folder):
    csv.write_csv(
        make_table_df(spark, NOTES, enumerate(EDGE_CASE_STRINGS)), folder / "notes"
    )
    assert collect_sorted(csv.read_delivered_csv(folder / "notes", NOTES)) == list(
        enumerate(EDGE_CASE_STRINGS)
    )


def test_empty_csv_has_a_header(spark, folder):
    csv.write_csv(make_table_df(spark, NOTES, []), folder / "notes")
    assert [path.read_text() for path in list_files(folder)] == ["id,text\n"]


def test_delivered_csv_accepts_crlf_and_bom(folder):
    (folder / "a.csv").write_bytes(
        'id,"text"\r\n1,"a\nb"\r\n2,c\r\n'.encode("utf-8-sig")
    )
    assert collect_sorted(csv.read_delivered_csv(folder / "a.csv", NOTES)) == [
        (1, "a\nb"),
        (2, "c"),
    ]


@pytest.mark.parametrize(
    "content", [b"text,id\na,1\n", b"id,TEXT\n1,a\n", b"id\n1\n", b""]
)
def test_unexpected_header_raises_schema_mismatch(folder, content):
    (folder / "a.csv").write_bytes(content)
    with pytest.raises(SchemaMismatch):
        csv.read_delivered_csv(folder / "a.csv", NOTES)


def test_malformed_value_fails_strict_read_and_is_null_in_delivered_csv(folder):
    (folder / "a.csv").write_bytes(b"id,text\n1.5,a\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        csv.read_csv(folder / "a.csv", NOTES).collect()
    assert collect_sorted(csv.read_delivered_csv(folder / "a.csv", NOTES)) == [
        (None, "a")
    ]


def test_delivered_csv_rejects_wrong_field_count(folder):
    (folder / "a.csv").write_bytes(b"id,text\n1,a,b\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        csv.read_delivered_csv(folder / "a.csv", NOTES).collect()


def test_large_splittable_csv_is_read_in_multiple_partitions(spark, folder):
    rows = [(row_id, f"a,{row_id}") for row_id in range(5000)]
    lines = ["id,text\r\n", *[f'{row_id},"{text}"\r\n' for row_id, text in rows]]
    (folder / "a.csv").write_bytes("".join(lines).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20k"):
        result_df = csv.read_delivered_csv(folder / "a.csv", NOTES, splittable=True)
        assert result_df.select(spark_partition_id()).distinct().count() > 3
        assert collect_sorted(result_df) == rows


def test_delivered_csv_accepts_alternate_nan_and_infinity_spellings(folder):
    (folder / "a.csv").write_bytes(b'x,day\nnan,2026-01-05\n-inf,2026\n"",""\n')
    result_df = csv.read_delivered_csv(
        folder / "a.csv", Table("a", {"x": "double", "day": "date"})
    )
    expected = [("NaN", "2026-01-05"), ("-Infinity", None), (None, None)]
    assert result_df.selectExpr("string(x)", "string(day)").collect() == expected


def test_explode_csv_records_returns_one_row_per_record(spark):
    files_df = make_table_df(
        spark, NOTES, [(1, 'id,text\r\n5,"a,""b"""\r\n6, c\r\n'), (2, "id,text\n")]
    )
    records_df = csv.explode_csv_records(files_df, "text", NOTES).select("registro.*")
    assert collect_sorted(records_df) == [(5, 'a,"b"'), (6, " c")]


def test_explode_csv_records_preserves_quoted_line_breaks(spark):
    rows = list(enumerate(filter(None, EDGE_CASE_STRINGS)))
    lines = (
        make_table_df(spark, NOTES, rows)
        .select(csv.to_csv_line(NOTES.columns))
        .collect()
    )
    files_df = make_table_df(
        spark, NOTES, [(1, "id,text\n" + "".join(line for (line,) in lines))]
    )
    assert (
        collect_sorted(
            csv.explode_csv_records(files_df, "text", NOTES).select("registro.*")
        )
        == rows
    )


def test_decryption_requires_untampered_blocks_and_correct_key(spark, keys):
    encrypted_df = sealed.encrypt_rows(
        make_table_df(spark, NOTES, enumerate(EDGE_CASE_STRINGS)), keys.encryption
    )
    assert collect_sorted(
        sealed.decrypt_blocks(encrypted_df, keys.encryption, NOTES)
    ) == list(enumerate(EDGE_CASE_STRINGS))
    tampered_df = encrypted_df.withColumn("bloco", concat("bloco", lit(b"x")))
    for blocks_df, key in [
        (encrypted_df, keys.signing),
        (tampered_df, keys.encryption),
    ]:
        with pytest.raises(PySparkException, match="AES_CRYPTO_ERROR"):
            sealed.decrypt_blocks(blocks_df, key, NOTES).collect()


def test_write_table_returns_row_count_and_metrics(spark, folder):
    result = write_table(spark.range(5), folder / "ids", F.sum("id").alias("total"))
    assert (result.count, result.metrics, result.rows.count()) == (5, {"total": 10}, 5)


def test_write_json_rejects_overwrite_and_nan(folder):
    (folder / "a.json").write_json({"a": 1})
    with pytest.raises(Py4JJavaError):
        (folder / "a.json").write_json({"a": 2})
    with pytest.raises(ValueError):
        (folder / "b.json").write_json({"a": math.nan})
    assert [path.name for path in list_files(folder)] == ["a.json"]


def test_fresh_folder_removes_only_its_own_files_on_error(folder):
    (folder / "kept.json").write_json({})
    with pytest.raises(OSError), fresh_folder(folder, "draft") as draft_folder:
        (draft_folder / "half.json").write_json({})
        raise OSError("disk full")
    assert [path.name for path in list_files(folder)] == ["kept.json"]


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "job")
    second = create_scratch_folder(spark, "job")
    assert first != second
    assert Path(first.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "job") as temp_folder:
        (temp_folder / "a.json").write_json({})
        assert temp_folder.exists()
    assert not temp_folder.exists()


def test_required_setting_falls_back_to_environment_or_raises(spark, monkeypatch):
    with pytest.raises(InvalidArgument, match="ORDERLOOM_SOME_NAME"):
        get_required_setting(spark, "some.name")
    monkeypatch.setenv("ORDERLOOM_SOME_NAME", "value")
    assert get_required_setting(spark, "some.name") == "value"


@pytest.mark.parametrize(
    "bounds", [("2026-02-01", "2026-01-31"), ("2026-02-30", "2026-03-01")]
)
def test_period_rejects_inverted_range_or_invalid_date(bounds):
    with pytest.raises(InvalidArgument):
        Period.parse(*bounds)


class TestStore:
    def test_tables_and_state_are_committed_atomically(self, spark, folder):
        store = Store(folder)
        with store.transaction() as transaction:
            transaction.append(NOTES, make_table_df(spark, NOTES, [(1, "a")]))
            transaction.state["cursor"] = 1
            assert store.snapshot().read(NOTES).count() == 0
        assert collect_sorted(store.snapshot().read(NOTES)) == [(1, "a")]
        assert store.snapshot().state == {"cursor": 1}

    def test_failed_transaction_leaves_no_files(self, spark, folder):
        with pytest.raises(OSError), Store(folder).transaction() as transaction:
            transaction.append(NOTES, make_table_df(spark, NOTES, [(1, "a")]))
            raise OSError("disk full")
        assert list_files(folder) == []

    def test_slower_concurrent_writer_raises_commit_conflict(self, spark, folder):
        store = Store(folder)
        with pytest.raises(CommitConflict), store.transaction() as slow_transaction:
            slow_transaction.append(NOTES, make_table_df(spark, NOTES, [(1, "slower")]))
            with store.transaction() as fast_transaction:
                fast_transaction.append(
                    NOTES, make_table_df(spark, NOTES, [(1, "faster")])
                )
        assert collect_sorted(store.snapshot().read(NOTES)) == [(1, "faster")]
        assert len(list_files(folder, "*.parquet")) == 1

    @pytest.mark.usefixtures("without_broadcasts")
    def test_compaction_preserves_upserts_and_appends(self, spark, folder, monkeypatch):
        monkeypatch.setattr(commits, "MAX_PARTS", 3)
        store = Store(folder)
        latest_by_key = {}
        appended_rows = []
        for step in range(6):
            rows = [
                (key, f"step {step}")
                for key in (range(100) if step == 0 else [0, step])
            ]
            with store.transaction() as transaction:
                transaction.append(NOTES, make_table_df(spark, NOTES, rows))
                transaction.append(LOG, make_table_df(spark, LOG, rows))
            latest_by_key.update(rows)
            appended_rows += rows
        first_snapshot = store.snapshot(1)
        latest_snapshot = store.snapshot()
        assert collect_sorted(latest_snapshot.read(NOTES)) == sorted(
            latest_by_key.items()
        )
        assert collect_sorted(latest_snapshot.read(LOG)) == sorted(appended_rows)
        lookup_keys_df = make_table_df(spark, NOTES, [(0,), (0,), (50,), (500,)])
        assert collect_sorted(
            latest_snapshot.read_for(NOTES, lookup_keys_df, "text")
        ) == [(0, "step 5"), (50, "step 0")]
        assert collect_sorted(
            latest_snapshot.read_for(NOTES, latest_snapshot.read(LOG), "text")
        ) == sorted(latest_by_key.items())
        assert len(latest_snapshot.parts["notes"]) <= 3
        assert latest_snapshot.parts["notes"][0] == first_snapshot.parts["notes"][0]
        assert first_snapshot.read(NOTES).filter("text = 'step 0'").count() == 100

    def test_latest_commit_is_found_across_subfolders(self, folder, monkeypatch):
        monkeypatch.setattr(commits, "COMMITS_PER_FOLDER", 2)
        store = Store(folder)
        for commit_number in range(1, 5):
            with store.transaction() as transaction:
                transaction.entry[LOG.name] = {"id": commit_number}
        (folder / "commits" / f"{5:012d}").make_folder()
        assert store.snapshot().number == store.entries(LOG).count() == 4

    def test_upsert_returns_latest_rows_above_broadcast_key_limit(
        self, spark, folder, monkeypatch
    ):
        monkeypatch.setattr(commits, "_MAX_BROADCAST_KEYS", 1)
        store = Store(folder)
        table = StoredTable("notes", NOTES.types, "id", clustered_by="id")
        upserted_keys = [-9, 7, 8, 2**63 - 1]
        versions = [
            dict.fromkeys(range(-9, 500), "old"),
            dict.fromkeys(upserted_keys, "new"),
        ]
        for rows in versions:
            with store.transaction() as transaction:
                transaction.append(table, make_table_df(spark, table, rows.items()))
        assert collect_sorted(store.snapshot().read(table)) == sorted(
            (versions[0] | versions[1]).items()
        )


class TestStages:
    @pytest.fixture
    def chain(self, folder):
        chain = StageChain(
            folder / "a folder", {"raw": None, "clean": "raw", "report": "clean"}
        )
        for stage_name in ("raw", "clean"):
            self.build(chain, stage_name)
        return chain

    @staticmethod
    def build(chain, stage_name):
        with chain.build(stage_name) as (stage, _):
            (stage.folder / "data" / f"{stage_name}.txt").write_bytes(b"content")

    @pytest.mark.parametrize(
        ("damage", "verdict"),
        [
            (lambda path: tamper(path, bytes.upper), "alterado"),
            (lambda path: path.unlink(), "ausente"),
            (lambda path: path.with_name("added.txt").write_text("more"), "extra"),
        ],
    )
    def test_upstream_corruption_reports_affected_stage(
        self, chain, folder, damage, verdict
    ):
        damage(*list_files(folder, "raw.txt"))
        with pytest.raises(IntegrityError, match="run stage raw again"):
            self.build(chain, "report")
        failures_df = chain.file_report("clean").filter("situacao != 'OK'")
        assert collect_sorted(failures_df.select("etapa", "situacao")) == [
            ("raw", verdict)
        ]

    def test_tampered_manifest_is_rejected(self, chain):
        (manifest,) = list_files(chain.finished("clean").folder, "manifesto.json")
        tamper(manifest, lambda content: content + b" ")
        with pytest.raises(IntegrityError, match="run stage clean again"):
            chain.open("clean")

    def test_rebuilding_stage_invalidates_downstream_stages(self, chain):
        self.build(chain, "raw")
        assert chain.finished("raw") and not chain.finished("clean")
        with pytest.raises(IntegrityError, match="older raw"):
            self.build(chain, "report")
