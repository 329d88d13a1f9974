"""Tests for the corpus job CLI."""

from __future__ import annotations

import pytest

from orderloom.llm import cli


def run(job, sample_tables, output):
    return cli.main(
        [job, "--data", str(sample_tables / "sf0.001"), "--output", str(output)]
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [("chat-examples", "text"), ("passage-dedup", "text"), ("sequences", "token_ids")],
)
def test_job_writes_training_data(spark, sample_tables, tmp_path, job, column):
    assert run(job, sample_tables, tmp_path / "result") == 0
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .filter(f"length({column}) > 100")
        .count()
    )


@pytest.mark.usefixtures("spark")
def test_surrogates_job_requires_secret_key(
    sample_tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.delenv("ORDERLOOM_SECRET_SURROGATE", raising=False)
    assert run("surrogates", sample_tables, tmp_path / "result") == 1
    assert "ORDERLOOM_SECRET_SURROGATE" in capsys.readouterr().err
