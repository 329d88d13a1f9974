"""Tests for computing digests of files too large to load into memory."""

from __future__ import annotations

import hashlib

import pytest

from orderloom.sources.digests import BINARY_FILE_MAX_LENGTH_KEY
from orderloom.sources.manifests import (
    compare_files,
    compute_digests,
    write_digests,
    summarize_sources,
)
from tests.support import get_physical_plan, setting

CONTENTS = {
    "short.csv": b"a,b\n",
    "at the limit.csv": b"x" * 100,
    "mês=01/long 100% #1.csv": b"1,2\n" * 200_000,
    "not unpacked.gz": bytes(range(101)),
}
DIGESTS = {
    name: hashlib.sha256(content).hexdigest() for name, content in CONTENTS.items()
}


@pytest.fixture
def source(folder, tmp_path):
    for name, content in CONTENTS.items():
        (tmp_path / "source" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "source" / name).write_bytes(content)
    return folder / "source"


def test_small_files_are_hashed_without_python_udfs(source):
    digests_df = compute_digests(source)
    assert dict(digests_df.collect()) == DIGESTS
    assert "Python" not in get_physical_plan(digests_df)


@pytest.mark.parametrize("skip_unreadable", [False, True])
def test_files_over_size_limit_produce_same_digests(spark, source, skip_unreadable):
    with setting(spark, BINARY_FILE_MAX_LENGTH_KEY, "100"):
        assert sorted(compute_digests(source, skip_unreadable).collect()) == sorted(
            DIGESTS.items()
        )


def test_detects_modified_large_file(spark, folder, source, tmp_path):
    recorded_summary = write_digests(source, folder / "digests")
    with setting(spark, BINARY_FILE_MAX_LENGTH_KEY, "100"):
        assert summarize_sources(source) == [recorded_summary]
        (tmp_path / "source" / "not unpacked.gz").write_bytes(bytes(101))
        mismatches_df = compare_files(source, folder / "digests").filter(
            "situacao != 'OK'"
        )
        assert mismatches_df.select("arquivo", "situacao").collect() == [
            ("not unpacked.gz", "alterado")
        ]
