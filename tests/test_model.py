"""Tests for features, the model and persisted stages, checked against a NumPy reference model."""

from __future__ import annotations

import math
import re
import shutil
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import lit

from orderloom.errors import IntegrityError, InvalidArgument, QualityError
from orderloom.learning import profiles, stages
from orderloom.learning.estimator import OrderFeatures, build_delay_pipeline
from orderloom.learning.features import (
    NUMERIC_FEATURES,
    QUANTILES,
    FeatureTransformer,
    unpivot_categories,
    fit_numeric_stats,
    with_features,
    with_category_indices,
)
from orderloom.learning.model import METRICS, MODEL_FILE, SCORED_ORDERS, DelayModel
from orderloom.learning.splitting import TemporalSplit, filter_partitions
from orderloom.plans.learning import LearningPipeline
from orderloom.sources.csv import read_csv, write_csv
from orderloom.sources.files import Location
from orderloom.sources.parquet import read_table, write_table
from orderloom.sources.tables import NEW_ORDERS, RAW_ORDERS
from tests.brute_force import ExactModel, pairwise_auc
from tests.samples import make_dirty_history, make_order_history, make_raw_order
from tests.support import (
    list_files,
    make_table_df,
    get_physical_plan,
    tamper,
    collect_sorted,
    measure_jobs_and_input_rows,
)

NEW_ROWS = [
    ("PED1", date(2026, 1, 5), 120.0, 2, 900.0, " Site", "SUL"),
    ("PED1", date(2026, 1, 5), 120.0, 2, 900.0, " Site", "SUL"),
    ("PED2", date(2026, 1, 6), math.nan, 0, -5.0, "never seen", "ilha"),
    ("PED3", date(2026, 1, 7), math.inf, None, math.nan, " ", "norte"),
    (None,) * 7,
]


@pytest.fixture(scope="module")
def finished_root(spark, tmp_path_factory):
    """Return the root of a pipeline stopped after preprocessing and resumed without raw input."""
    root = Location(spark, str(tmp_path_factory.mktemp("model")))
    LearningPipeline(
        root, make_table_df(spark, RAW_ORDERS, make_dirty_history())
    ).run_through(stages.PREPROCESSING)
    LearningPipeline(root, new_orders=make_table_df(spark, NEW_ORDERS, NEW_ROWS)).run()
    return root


@pytest.fixture(scope="module")
def done(finished_root):
    return stages.LearningStages(finished_root).chain.open(*stages.STAGES)


@pytest.fixture(scope="module")
def orders(done):
    clean_df = stages.read_clean_orders(done[stages.PREPROCESSING])
    return TemporalSplit.fit(clean_df).assign(clean_df)


@pytest.fixture(scope="module")
def exact(orders):
    return ExactModel(filter_partitions(orders, "treino").collect())


@pytest.fixture
def copied_root(finished_root, folder):
    shutil.copytree(finished_root.path, (folder / "copy").path)
    return folder / "copy"


class TestFeatures:
    def test_all_splits_are_transformed_with_training_statistics(
        self, done, orders, exact
    ):
        preprocessing_dir = done[stages.PREPROCESSING].folder
        vector_col = FeatureTransformer.load(preprocessing_dir).vector()
        actual = (
            read_table(preprocessing_dir, stages.MATRIX)
            .orderBy("pedido_id")
            .select(vector_col)
            .collect()
        )
        non_embargo_df = orders.where("particao != 'embargo'").orderBy("pedido_id")
        expected = exact.matrix(non_embargo_df.collect())
        np.testing.assert_allclose(
            [vector.toArray() for (vector,) in actual], expected, atol=1e-9
        )

    def test_target_does_not_leak_into_features(self, orders, folder):
        relabeled_df = orders.withColumns(
            {"atrasou": lit(1), "dias_entrega_real": lit("99")}
        )
        train_df = with_features(filter_partitions(orders, "treino"))
        transformer = FeatureTransformer.fit(train_df, train_df.count(), folder)

        def collect_vectors(df):
            matrix_df = transformer.transform(with_features(df))
            return collect_sorted(matrix_df.select("pedido_id", transformer.vector()))

        assert collect_vectors(orders) == collect_vectors(relabeled_df)

    def test_dense_vectors_skip_json_parsing_and_match_sparse_vectors(
        self, spark, done, monkeypatch
    ):
        transformer = FeatureTransformer.load(done[stages.PREPROCESSING].folder)
        matrix_df = transformer.transform(
            with_features(make_table_df(spark, NEW_ORDERS, NEW_ROWS))
        )
        dense_df = matrix_df.select("pedido_id", transformer.vector())
        monkeypatch.setattr("orderloom.learning.features.MAX_DENSE_WIDTH", 0)
        sparse_df = matrix_df.select("pedido_id", transformer.vector())
        assert "from_json" in get_physical_plan(
            sparse_df
        ) and "from_json" not in get_physical_plan(dense_df)
        assert collect_sorted(dense_df) == collect_sorted(sparse_df)

    def test_vocabulary_is_built_in_single_scan(self, spark, folder):
        input_df = write_table(
            make_table_df(spark, NEW_ORDERS, NEW_ROWS), folder / "given"
        ).rows
        vocabulary_df = with_category_indices(
            unpivot_categories(input_df).distinct(), "coluna"
        )
        assert measure_jobs_and_input_rows(spark, vocabulary_df.collect)[1] == len(
            NEW_ROWS
        )
        regions = [
            row[1:] for row in collect_sorted(vocabulary_df) if row[0] == "regiao"
        ]
        assert regions == [("SUL", 0), ("desconhecido", 1), ("ilha", 2), ("norte", 3)]

    def test_constant_non_null_feature_is_centered_without_missing_indicator(
        self, orders, folder
    ):
        train_df = with_features(orders.withColumn("distancia_km", lit(0.1)))
        transformer = FeatureTransformer.fit(train_df, train_df.count(), folder)
        row = transformer.transform(
            with_features(orders.where("distancia_km IS NULL"))
        ).first()
        assert (row.distancia_km, row.falta_distancia_km) == (pytest.approx(0), None)
        assert "falta_distancia_km" not in transformer.numeric_columns

    @pytest.mark.parametrize("partitions", [1, 4, 7])
    def test_constant_feature_scales_to_zero_for_any_partition_count(
        self, spark, partitions
    ):
        # The last feature is constant only after clipping.
        feature_exprs = [
            "49.9D",
            "3L",
            "12.7D",
            "49.9D / 3",
            "if(id % 200 = 0, id, 0.1D)",
        ]
        train_df = (
            spark.range(0, 50_000, 1, partitions)
            .selectExpr(feature_exprs)
            .toDF(*NUMERIC_FEATURES)
        )
        scaled_df = train_df.select(
            [stats.standardized() for stats in fit_numeric_stats(train_df)]
        )
        assert collect_sorted(scaled_df.distinct()) == [(0.0,) * 5]

    @pytest.mark.parametrize("clipping", [(0.5, 0.5), (-0.1, 0.9), (0.1, 1.1)])
    def test_fit_rejects_invalid_clipping_quantiles(self, orders, clipping):
        with pytest.raises(InvalidArgument):
            fit_numeric_stats(with_features(orders), clipping)

    def test_fit_rejects_all_null_feature(self, orders, folder):
        train_df = with_features(orders.where("distancia_km IS NULL"))
        with pytest.raises(QualityError, match="distancia_km"):
            FeatureTransformer.fit(train_df, train_df.count(), folder)

    def test_estimated_clipping_bounds_are_within_rank_error(self, orders):
        features_df = with_features(orders).select(*NUMERIC_FEATURES)
        features_pdf = features_df.toPandas()
        for name, count, *estimates in profiles.estimate_clipping_bounds(
            features_df, 0.005
        ).collect():
            non_null_values = features_pdf[name].dropna()
            assert count == len(non_null_values)
            for fraction, estimate in zip(QUANTILES, estimates):
                assert (non_null_values < estimate).mean() <= fraction + 0.005
                assert (non_null_values <= estimate).mean() >= fraction - 0.005

    def test_estimator_fits_saves_and_loads_in_spark_ml_pipeline(
        self, orders, exact, folder
    ):
        regression = LogisticRegression(
            labelCol="atrasou", regParam=1 / 685, standardization=False
        )
        pipeline_model = Pipeline(stages=[OrderFeatures(), regression]).fit(
            filter_partitions(orders, "treino")
        )
        pipeline_model.save((folder / "saved").path)
        test_df = filter_partitions(orders, "teste").orderBy("pedido_id")
        scored_rows = (
            PipelineModel.load((folder / "saved").path).transform(test_df).collect()
        )
        expected = exact.probabilities(test_df.collect())
        np.testing.assert_allclose(
            [row.probability[1] for row in scored_rows], expected, atol=1e-3
        )

    def test_saved_pipeline_preserves_quantiles_and_scores_unseen_categories(
        self, orders, folder
    ):
        train_df = filter_partitions(orders, "treino")
        clipping = (0.2, 0.7)
        build_delay_pipeline(train_df.count(), clipping).fit(train_df).save(
            (folder / "saved").path
        )
        loaded_model = PipelineModel.load((folder / "saved").path)
        test_df = (
            filter_partitions(orders, "teste")
            .withColumn("canal", lit("unseen"))
            .orderBy("pedido_id")
        )
        actual = [
            row.probability[1] for row in loaded_model.transform(test_df).collect()
        ]
        expected = ExactModel(train_df.collect(), clipping).probabilities(
            test_df.collect()
        )
        np.testing.assert_allclose(actual, expected, atol=1e-3)
        assert loaded_model.stages[0].clipping == clipping


class TestModel:
    def test_coefficients_match_reference_model(self, finished_root, exact):
        model = stages.LearningStages(finished_root).model()
        actual = [row.coeficiente for row in model.coefficients().collect()]
        np.testing.assert_allclose(actual, exact.weights, atol=1e-4)

    @pytest.mark.usefixtures("without_broadcasts")
    def test_fits_and_scores_high_cardinality_categories(self, spark, folder):
        orders_df = spark.range(165_000).selectExpr(
            "string(id) AS pedido_id",
            "DATE '2025-01-01' AS data_pedido",
            *("9D AS valor_pedido", "1L AS quantidade", "5D AS distancia_km"),
            "if(id % 3 = 0, 'hot', string(id)) AS canal",
            "'sul' AS regiao",
            "int(id % 3 = 1 OR id % 6 = 0) AS atrasou",
        )
        transformer = FeatureTransformer.fit(
            with_features(orders_df), 165_000, folder / "features"
        )
        model = DelayModel.fit(
            transformer.transform(with_features(orders_df)), transformer, folder
        )
        assert transformer.sizes == {"canal": 110_001, "regiao": 1}
        scored_df = model.score(orders_df.drop("atrasou"))
        actual_df = scored_df.selectExpr(
            "pedido_id % 3", "round(probabilidade_atraso, 3)"
        ).distinct()
        # With an L2 penalty of 1, a category with one late order gets weight w = 1 - sigmoid(w).
        assert collect_sorted(actual_df) == [(0, 0.5), (1, 0.599), (2, 0.401)]

    def test_predictions_and_metrics_on_held_out_orders(self, done, orders, exact):
        evaluation_dir = done[stages.EVALUATION].folder
        predictions = collect_sorted(
            read_csv(evaluation_dir / stages.PREDICTIONS.name, stages.PREDICTIONS)
        )
        _, _, labels, probabilities, predicted_labels = map(np.array, zip(*predictions))
        expected = exact.probabilities(
            filter_partitions(orders, "teste").orderBy("pedido_id").collect()
        )
        np.testing.assert_allclose(probabilities, expected, atol=1e-4)
        assert (predicted_labels == (probabilities >= 0.5)).all()

        test_metrics = [
            m
            for m in (evaluation_dir / METRICS.name).read_json()
            if m["particao"] == "teste"
        ]
        baseline, regression = sorted(
            test_metrics, key=lambda metrics: metrics["modelo"]
        )
        assert regression["roc_auc"] == pytest.approx(
            pairwise_auc(probabilities, labels)
        )
        assert regression["acuracia"] == pytest.approx(
            (predicted_labels == labels).mean()
        )
        assert (
            regression["roc_auc"] > 0.7
            and regression["acuracia"] > baseline["acuracia"]
        )
        assert (baseline["linhas"], baseline["roc_auc"], baseline["f1"]) == (
            240,
            0.5,
            0,
        )

    def test_training_reports_only_validation_metrics(self, done):
        reported_metrics = (done[stages.TRAINING].folder / METRICS.name).read_json()
        assert [metrics["particao"] for metrics in reported_metrics] == [
            "validacao"
        ] * 2

    def test_scores_every_new_order(self, done, exact):
        scored_df = read_table(done[stages.SCORING].folder, SCORED_ORDERS)
        scored_rows = scored_df.orderBy("pedido_id").collect()
        assert [row.canal for row in scored_rows] == [
            None,
            "site",
            "site",
            "never seen",
            None,
        ]
        input_orders = [
            dict(zip(NEW_ORDERS.columns, row)) for row in [NEW_ROWS[-1], *NEW_ROWS[:-1]]
        ]
        expected = exact.probabilities(
            [order | row.asDict() for order, row in zip(input_orders, scored_rows)]
        )
        actual = [row.probabilidade_atraso for row in scored_rows]
        np.testing.assert_allclose(actual, expected, atol=1e-4)


class TestStages:
    def test_completed_pipeline_reports_without_rerunning_stages(
        self, copied_root, done
    ):
        pipeline = LearningPipeline(copied_root)
        assert pipeline.run().first()[:-1] == (1226, 20, 6, 685, 205, 240, 70, 14, 5)
        assert len(list_files(copied_root, "manifesto.json")) == len(stages.STAGES)
        assert stages.read_quarantined_rows(done[stages.PREPROCESSING]).count() == 6
        file_report_df = pipeline.stages.chain.file_report(stages.EVALUATION).select(
            "etapa", "situacao"
        )
        assert set(file_report_df.collect()) == {
            (name, "OK") for name in list(stages.STAGES)[:4]
        }

    def test_clean_orders_are_sorted_by_date_within_files(self, spark, folder):
        # Order IDs decrease as dates increase.
        rows = [
            row | {"pedido_id": f"PED{9999 - i}"}
            for i, row in enumerate(make_order_history())
        ]
        pipeline = LearningPipeline(
            folder, make_table_df(spark, RAW_ORDERS, [*rows, *rows[:3], {}])
        )
        paths = list_files(
            pipeline.run_through(stages.PREPROCESSING).folder, "aceita=true/*"
        )
        dates_per_file = [
            pq.ParquetFile(path).read()["data_pedido"].to_pylist() for path in paths
        ]
        assert sum(map(len, dates_per_file)) == len(rows)
        assert all(dates == sorted(dates) for dates in dates_per_file)

    @pytest.mark.parametrize("partition", ["treino", "validacao", "teste", "embargo"])
    def test_split_date_filter_is_pushed_down(self, orders, partition):
        filtered_df = orders.where(TemporalSplit.fit(orders).is_in(partition))
        assert re.search(
            r"PushedFilters: .*Than\w*\(data_pedido", get_physical_plan(filtered_df)
        )
        assert collect_sorted(filtered_df) == collect_sorted(
            filter_partitions(orders, partition)
        )

    def test_tampered_model_blocks_scoring_until_retrained(self, spark, copied_root):
        pipeline = LearningPipeline(
            copied_root, new_orders=make_table_df(spark, NEW_ORDERS, NEW_ROWS)
        )
        tamper(
            *list_files(copied_root, MODEL_FILE),
            lambda content: content.replace(b"0.", b"1."),
        )
        with pytest.raises(IntegrityError, match="run stage treinamento again"):
            pipeline.run_stage(stages.SCORING)
        pipeline.run_stage(stages.TRAINING)
        assert pipeline.run().first().novos_pontuados == 5

    def test_csv_ingestion_replaces_previous_snapshot(self, spark, folder):
        rows = [make_raw_order("PED1", canal="", regiao=' "a",\r\nb ')] * 2 + [{}]
        write_csv(make_table_df(spark, RAW_ORDERS, rows), folder / "source")
        learning_stages = stages.LearningStages(folder)
        source_df = stages.read_raw_csv(folder / "source")
        learning_stages.ingest(source_df)
        snapshot_df = read_table(learning_stages.ingest(source_df).folder, RAW_ORDERS)
        expected = [(None, None, None)] + [("PED1", None, ' "a",\r\nb ')] * 2
        assert (
            collect_sorted(snapshot_df.select("pedido_id", "canal", "regiao"))
            == expected
        )

    def test_reprocesses_input_only_when_changed(self, spark, copied_root, done):
        def ingest_and_get_metadata(rows):
            pipeline = LearningPipeline(
                copied_root, make_table_df(spark, RAW_ORDERS, rows)
            )
            return pipeline.run_through(stages.INGESTION).facts

        subset_pipeline = LearningPipeline(
            copied_root, new_orders=make_table_df(spark, NEW_ORDERS, NEW_ROWS[:2])
        )
        assert subset_pipeline.run().first().novos_pontuados == 2
        assert (
            ingest_and_get_metadata(reversed(make_dirty_history()))
            == done[stages.INGESTION].facts
        )
        assert ingest_and_get_metadata(make_dirty_history()[1:])["linhas"] == 1225

    def test_modified_source_file_is_reported_and_reingested(self, spark, folder):
        source = folder / "orders.csv"
        source.write_bytes(f"{','.join(RAW_ORDERS.columns)}\nPED1,,,,,,,,0\n".encode())

        def build_pipeline():
            return LearningPipeline(
                folder / "model", stages.read_raw_csv(source), source=source
            )

        build_pipeline().run_through(stages.INGESTION)
        tamper(
            *list_files(folder, "orders.csv"),
            lambda content: content.replace(b",0", b",1"),
        )
        with pytest.raises(
            IntegrityError, match="run stage ingestao again: orders.csv differs"
        ):
            build_pipeline().run_stage(stages.TRAINING)
        failed_files_df = (
            build_pipeline()
            .stages.chain.file_report(stages.INGESTION)
            .where("situacao != 'OK'")
        )
        assert collect_sorted(failed_files_df.select("etapa", "arquivo")) == [
            ("origem", "orders.csv")
        ]
        assert stages.label_counts(build_pipeline().run_through(stages.INGESTION)) == (
            1,
            1,
        )

    def test_failed_stage_leaves_no_output(self, spark, folder):
        with pytest.raises(InvalidArgument, match="raw orders"):
            LearningPipeline(folder).run()
        with pytest.raises(QualityError):
            LearningPipeline(
                folder, make_table_df(spark, RAW_ORDERS, make_order_history(days=30))
            ).run()
        assert list_files(folder / stages.PREPROCESSING) == []
