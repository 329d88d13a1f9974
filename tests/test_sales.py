"""Tests for loading, extracting and analysing sales."""

from __future__ import annotations

import uuid

import pytest

from orderloom.errors import QualityError, SchemaMismatch
from orderloom.period import Period
from orderloom.plans.sales import SalesPipeline
from orderloom.sales import deliveries
from orderloom.sales.loading import LoadResult, SalesStore, read_delivery_files
from orderloom.sources.tables import DELIVERED_SALES, PRODUCTS, SALES
from tests.samples import PRODUCT_ROWS, SALE_ROWS, make_delivery_line, make_sale
from tests.support import list_files, make_table_df, collect_sorted

QUARTER = Period.parse("2026-01-01", "2026-03-31")

DELIVERED_LINES = [
    make_delivery_line(1, "bad", 20, quantidade=9),
    make_delivery_line(2, "bad", 21, produto_id=99, preco_centavos=-1),
    make_delivery_line(3, "bad", None, produto_id=None, status="Concluida"),
    make_delivery_line(4, "first", 20, quantidade=3),
    make_delivery_line(5, "first", 1, quantidade=7),
    make_delivery_line(6, "second", 20, quantidade=9),
    make_delivery_line(7, "second", 22),
    make_delivery_line(8, "second", 22),
]


@pytest.fixture
def products(spark):
    return make_table_df(spark, PRODUCTS, PRODUCT_ROWS)


@pytest.fixture
def sales(spark):
    return make_table_df(spark, SALES, SALE_ROWS)


@pytest.fixture
def lines(spark):
    return make_table_df(spark, DELIVERED_SALES, DELIVERED_LINES)


class TestLoading:
    def test_load_is_atomic_per_file_and_insert_only(
        self, folder, products, sales, lines
    ):
        store = SalesStore(folder)
        store.initialize(sales)
        assert store.load(products, lines) == LoadResult(
            inserted_sales=2, refused_files=1
        )
        loaded = store.sales().filter("venda_id NOT BETWEEN 2 AND 12")
        expected = [(1, 2, None), (20, 3, "first"), (22, 2, "second")]
        assert (
            collect_sorted(loaded.select("venda_id", "quantidade", "arquivo"))
            == expected
        )
        assert collect_sorted(store.refused_files()) == [("bad", 3, 2)]

        store.initialize(sales)
        assert store.load(products, lines).inserted_sales == 0
        assert (store.sales().count(), store.products().count()) == (14, 4)

    def test_load_writes_nothing_on_duplicate_products_or_schema_mismatch(
        self, folder, products, lines
    ):
        store = SalesStore(folder)
        with pytest.raises(QualityError):
            store.load(products.union(products), lines)
        with pytest.raises(SchemaMismatch):
            store.load(products, lines.drop("status"))
        assert list_files(folder) == []

    def test_csv_rows_are_ordered_by_file_name_and_line(self, folder):
        for name, sale_ids in [("b.csv", [5, 4, 3]), ("a.csv", [9, 8])]:
            records = [
                SALES.columns,
                *[map(str, make_sale(sale_id).values()) for sale_id in sale_ids],
            ]
            (folder / name).write_bytes("\n".join(map(",".join, records)).encode())
        actual = (
            read_delivery_files(folder)
            .orderBy("linha")
            .select("arquivo", "venda_id")
            .collect()
        )
        assert actual == [
            ("a.csv", 9),
            ("a.csv", 8),
            ("b.csv", 5),
            ("b.csv", 4),
            ("b.csv", 3),
        ]

    @pytest.mark.parametrize("splittable", [False, True])
    def test_malformed_files_do_not_block_valid_files(
        self, folder, products, splittable
    ):
        def make_csv_row(sale_id):
            return ",".join(map(str, make_sale(sale_id).values()))

        # The malformed files are synthetic test cases.
        header = ",".join(SALES.columns)
        quoted_row = make_csv_row(2).replace("concluida", '"concluida"')
        files = {
            "good.csv": f"{header}\n{make_csv_row(1)}\n",
            "windows.csv": f"\N{BYTE ORDER MARK}{header}\r\n{quoted_row}\r\n{make_csv_row(3)}\r\n\r\n",
            "short.csv": f"{header}\n{make_csv_row(4)}\n5,2026-01-05\n",
            "long.csv": f"{header}\n{make_csv_row(6)},more\n",
            "renamed.csv": f"{header.upper()}\n{make_csv_row(7)}\n",
            "headless.csv": f"{make_csv_row(8)}\n",
        }
        for name, content in files.items():
            (folder / "inbox" / name).write_bytes(content.encode())
        store = SalesStore(folder / "store")
        store.load(products, read_delivery_files(folder / "inbox", splittable))
        assert {row.arquivo for row in store.refused_files().collect()} == set(
            list(files)[2:]
        )
        assert collect_sorted(store.sales().select("venda_id")) == [(1,), (2,), (3,)]


@pytest.mark.usefixtures("without_broadcasts")
class TestDeliveryChecks:
    def test_delivery_report_accounts_for_every_line(self, products, sales, lines):
        assert collect_sorted(
            deliveries.build_delivery_report(lines, sales, products)
        ) == [
            ("bad", 3, 2, False, 0, 0, 0),
            ("first", 2, 0, True, 1, 1, 0),
            ("second", 3, 0, True, 1, 0, 2),
        ]

    def test_null_violates_only_not_null_constraint(self, products, lines):
        assert collect_sorted(deliveries.audit_constraints(lines, products)) == [
            ("custo_negativo", 0, 0, None),
            ("desconto_excessivo", 1, 1, 2),
            ("desconto_negativo", 0, 0, None),
            ("preco_negativo", 1, 1, 2),
            ("produto_inexistente", 1, 1, 2),
            ("quantidade_invalida", 0, 0, None),
            ("status_invalido", 1, 1, 3),
            ("valor_ausente", 1, 1, 3),
            ("venda_repetida", 3, 2, 4),
        ]
        assert collect_sorted(deliveries.find_orphan_lines(lines, products)) == [
            (2, "bad", 21, 99)
        ]

    def test_duplicates_are_compared_with_first_occurrence(self, lines):
        expected = [(4, 20, 2, 1, False), (6, 20, 3, 1, True), (8, 22, 2, 7, True)]
        assert collect_sorted(deliveries.find_duplicate_lines(lines)) == expected

    def test_ids_must_be_strictly_increasing_within_file(self, lines):
        assert collect_sorted(deliveries.check_arrival_order(lines)) == [
            ("bad", 2, 0, 0, None, True),
            ("first", 2, 1, 0, 5, False),
            ("second", 3, 0, 1, 8, False),
        ]

    def test_delivered_and_stored_sales_are_reconciled_by_column(self, sales, lines):
        findings = deliveries.reconcile_with_stored(lines, sales)
        assert findings.count() == 10
        expected = [
            ("quantidade", 1, 1),
            ("so_armazenada", 11, 2),
            ("so_recebida", 3, 20),
        ]
        assert collect_sorted(findings.filter("vendas > 0")) == expected


def test_pipeline_reports_all_aggregation_levels_and_supports_stage_reruns(
    spark, folder, products
):
    lines = make_table_df(
        spark, DELIVERED_SALES, [(row[0], "all", *row) for row in SALE_ROWS]
    )
    expected = [
        ("categoria", "Informatica", 4, 7, 74000, 47000, 27000),
        ("categoria", "Papelaria", 6, 50, 31300, 16000, 15300),
        ("mes", "2026-01", 3, 13, 14300, 8400, 5900),
        ("mes", "2026-02", 3, 25, 41000, 23600, 17400),
        ("mes", "2026-03", 4, 19, 50000, 31000, 19000),
        ("total", "total", 10, 57, 105300, 63000, 42300),
    ]
    assert (
        collect_sorted(SalesPipeline(folder).run(QUARTER, products, lines)) == expected
    )
    restarted_pipeline = SalesPipeline(folder)
    restarted_pipeline.extract(QUARTER)
    assert collect_sorted(restarted_pipeline.analyze()) == expected
