"""Tests for raw order cleaning and the temporal train/validation/test split."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from orderloom.errors import IntegrityError, QualityError, SchemaMismatch
from orderloom.learning import cleaning
from orderloom.learning.splitting import TemporalSplit
from orderloom.sources.parquet import materialize
from orderloom.sources.tables import RAW_ORDERS
from tests.samples import make_dirty_history, make_order_history, make_raw_order
from tests.support import make_table_df, collect_sorted


def test_quality_counts_account_for_every_raw_row(spark):
    raw_df = make_table_df(spark, RAW_ORDERS, make_dirty_history())
    report = cleaning.validate_orders(raw_df).agg(*cleaning.quality_counts()).first()
    assert report == (1226, 20, 6, 1200, 48, 0, 48, 24, 0)
    assert collect_sorted(
        cleaning.count_rejection_reasons(cleaning.quarantine(raw_df))
    ) == [
        ("alvo_invalido", 1, 1),
        ("data_invalida", 1, 1),
        ("distancia_invalida", 1, 1),
        ("quantidade_invalida", 2, 2),
        ("valor_invalido", 1, 1),
    ]


def test_quarantine_keeps_raw_values_and_all_rejection_reasons(spark):
    # Synthetic rows with deliberately corrupted values.
    invalid_cases = [
        (make_raw_order("PED1\n"), "id_invalido;"),
        (make_raw_order("PED2", data_pedido="2025-1-1"), "data_invalida;"),
        (make_raw_order("PED3", valor_pedido="1.249,90"), "valor_pedido_nao_numerico;"),
        (
            make_raw_order("PED4", valor_pedido="-inf"),
            "valor_pedido_nao_finito;valor_invalido;",
        ),
        (
            make_raw_order("PED5", quantidade="two"),
            "quantidade_nao_numerico;quantidade_invalida;",
        ),
        (make_raw_order("PED6", quantidade=" NaN "), "quantidade_invalida;"),
        (make_raw_order("PED7", distancia_km="Infinity"), "distancia_km_nao_finito;"),
        (make_raw_order("PED8", atrasou="0.5"), "alvo_invalido;"),
        (make_raw_order(None), "id_conflitante;id_invalido;"),
        (
            make_raw_order(None, data_pedido=None),
            "id_conflitante;id_invalido;data_invalida;",
        ),
    ]
    raw_df = make_table_df(spark, RAW_ORDERS, [row for row, _ in invalid_cases] * 2)
    expected = {(*row.values(), reasons) for row, reasons in invalid_cases}
    assert set(collect_sorted(cleaning.quarantine(raw_df))) == expected
    assert cleaning.clean_orders(raw_df).count() == 0


def test_parses_accepted_formats_into_typed_values(spark):
    raw_values = {
        "valor_pedido": "",
        "quantidade": "3.0",
        "distancia_km": "+1.2e2",
        "atrasou": "1e0",
    }
    raw_df = make_table_df(
        spark,
        RAW_ORDERS,
        [make_raw_order("PED1", canal=" BALCÃO", regiao="\t", **raw_values)] * 3,
    )
    expected = ("PED1", date(2025, 1, 1), None, 3, 120.0, "balcao", None, "5", 1)
    assert collect_sorted(cleaning.clean_orders(raw_df)) == [expected]


def test_quarantines_all_conflicting_rows_and_drops_exact_duplicates(spark):
    placeholder_id_rows = [
        make_raw_order("PED0", quantidade=str(n + 1)) for n in range(300)
    ]
    near_duplicates = [
        make_raw_order("PED1", canal=""),
        make_raw_order("PED1", canal=None),
    ]
    exact_duplicates = [make_raw_order("PED2")] * 300
    raw_df = make_table_df(
        spark,
        RAW_ORDERS,
        [
            *placeholder_id_rows,
            *near_duplicates,
            *exact_duplicates,
            *make_order_history(60),
        ],
    )
    assert cleaning.clean_orders(raw_df).count() == 301
    conflicts_df = cleaning.quarantine(raw_df).groupBy("pedido_id", "motivo").count()
    assert collect_sorted(conflicts_df) == [
        ("PED0", "id_conflitante;", 300),
        ("PED1", "id_conflitante;", 2),
    ]
    assert collect_sorted(cleaning.find_duplicate_ids(raw_df)) == [
        ("PED0", 300, 300, 0, True),
        ("PED1", 2, 2, 0, True),
        ("PED2", 300, 1, 299, False),
    ]


@pytest.mark.parametrize("job", [cleaning.clean_orders, cleaning.quarantine])
def test_rejects_mismatched_schema(spark, job):
    with pytest.raises(SchemaMismatch):
        job(make_table_df(spark, RAW_ORDERS, []).select(sorted(RAW_ORDERS.columns)))


@pytest.fixture(scope="module")
def orders(spark):
    return materialize(
        cleaning.clean_orders(make_table_df(spark, RAW_ORDERS, make_order_history())),
        "orders",
    )


def test_embargo_before_each_cutoff_prevents_label_leakage(orders):
    split = TemporalSplit.fit(orders)
    assert (split.validation_cut, split.test_cut) == (
        date(2025, 5, 25),
        date(2025, 7, 12),
    )
    assert split.sizes == {"treino": 685, "validacao": 205, "teste": 240, "embargo": 70}
    report_df = split.report(split.assign(orders)).select(
        "particao", "linhas", "inicio", "fim"
    )
    assert collect_sorted(report_df) == [
        ("embargo", 70, date(2025, 5, 18), date(2025, 7, 11)),
        ("teste", 240, date(2025, 7, 12), date(2025, 8, 28)),
        ("treino", 685, date(2025, 1, 1), date(2025, 5, 17)),
        ("validacao", 205, date(2025, 5, 25), date(2025, 7, 4)),
    ]


def test_partitions_must_contain_each_order_exactly_once(orders):
    split = TemporalSplit.fit(orders)
    assigned_df = split.assign(orders)
    split.require_cover(assigned_df)
    for invalid_df in (
        assigned_df.limit(1199),
        assigned_df.replace("PED000001", "PED001199"),
    ):
        with pytest.raises(IntegrityError):
            split.require_cover(invalid_df)


def test_split_requires_minimum_days_and_both_classes(orders):
    with pytest.raises(QualityError, match="60 distinct days, not 59"):
        TemporalSplit.fit(orders.filter("data_pedido < '2025-03-01'"))
    with pytest.raises(QualityError, match="both late and punctual"):
        TemporalSplit.fit(
            orders.withColumn("atrasou", expr("int(data_pedido > '2025-05-17')"))
        )
