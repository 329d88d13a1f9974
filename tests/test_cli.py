"""End-to-end CLI tests, from input files to printed output."""

from __future__ import annotations

import json

import pytest

from orderloom import cli
from orderloom.sources import tables
from orderloom.sources.csv import write_csv
from orderloom.streaming.changelog import OrderStream
from tests import samples
from tests.support import make_table_df


@pytest.fixture
def run(spark, folder, capsys):
    """Return a CLI runner bound to one store; extra keyword arguments are input tables, passed as CSV."""

    def run_command(command, status=0, **inputs):
        args = [*command.split(), "--store", (folder / "store").path]
        for option, (table, rows) in inputs.items():
            input_file = folder.unique_child(option) / "input.csv"
            write_csv(make_table_df(spark, table, rows), input_file)
            args += [f"--{option}", input_file.path]
        assert cli.main(args) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help_describes_every_step(capsys, command):
    with pytest.raises(SystemExit):
        cli.main([command, "--help"])
    output = capsys.readouterr().out
    assert all(
        description in output for description in cli.COMMANDS[command].STEPS.values()
    )


def test_sales(run):
    assert "after its end" in run(
        "sales run --start 2026-02-01 --end 2026-01-01", status=1
    )
    assert "needs --products" in run("sales load", status=1)
    assert "105300" in run(
        "sales run --start 2026-01-01 --end 2026-03-31",
        products=(tables.PRODUCTS, samples.PRODUCT_ROWS),
        deliveries=(tables.SALES, samples.SALE_ROWS),
    )
    assert (
        json.loads(run("sales extract --start 2026-01-05 --end 2026-01-15"))["linhas"]
        == 3
    )
    assert "older extracao" in run("sales reconcile", status=1)
    assert "14300" in run("sales analyze")
    assert "invalidas" in run("sales refused")
    assert "vendas_extraidas" in run(
        "sales trace --start 2026-01-01 --end 2026-03-31",
        products=(tables.PRODUCTS, samples.PRODUCT_ROWS),
        deliveries=(tables.SALES, [samples.make_sale(99)]),
    )


def test_learning(run):
    assert "run stage ingestao again" in run("learning preprocessamento", status=1)
    raw_input = (tables.RAW_ORDERS, samples.make_dirty_history())
    output = run("--splittable learning ingestao", raw=raw_input)
    assert json.loads(output)["linhas"] == 1226


def test_changes(run):
    assert "57500" in run("changes run", opening=(tables.EVENTS, samples.FIRST_EVENTS))
    invalid_log = (tables.EVENTS, [*samples.ALL_EVENTS, samples.make_event(12, 0)])
    schedule_command = "changes schedule --strict --limit 5 --repetitions 3"
    assert "1 break a rule" in run(schedule_command, status=1, log=invalid_log)
    history = run("changes history")
    assert (history.count("sucesso"), history.count("falha")) == (2, 1)
    assert run("changes recheck").count("OK") == 2
    assert "com_retentativa" in run("changes health")
    assert "resumo_diario" in run("changes reconcile", log=invalid_log)
    assert "relatorio" in run("changes export")


def test_publishing(run, folder):
    run("publishing inicializar", orders=(tables.ORDERS, samples.ORDER_ROWS))
    assert "may not perform" in run("publishing publicar", status=1)
    assert json.loads(run("publishing publicar --role admin"))["versao"] == "v0001"
    assert (
        json.loads(run("publishing consultar --role analista"))["faturamento_centavos"]
        == 57500
    )
    batches = (tables.ORDER_BATCHES, samples.BATCH_ROWS)
    assert json.loads(run("publishing simular-lote --role admin", batches=batches)) == 5
    assert "104500" in run("publishing publicar --role admin --months 2026-01")
    assert "47000" in run(
        "publishing comparar --role auditor --earlier v0001 --version v0002"
    )
    assert (
        json.loads(run("publishing restaurar --role admin --version v0001")) == "v0001"
    )
    assert (
        json.loads(run("publishing verificar --role auditor"))["linhas_publicadas"] == 4
    )
    assert "57500" in run(
        f"publishing arquivar --role auditor --archive {folder.path}/archive"
    )


def test_stream(spark, folder, run):
    make_table_df(spark, tables.EVENTS, samples.ALL_EVENTS).write.parquet(
        (folder / "inbox").path
    )
    run(f"stream orders --inbox {folder.path}/inbox")
    assert OrderStream(folder / "store").picture().checkpoint == 11
