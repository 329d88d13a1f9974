"""Resumable ML pipeline: ingest, preprocess, train, evaluate and score."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.errors import InvalidArgument
from orderloom.learning import stages
from orderloom.learning.model import METRICS, REGRESSION
from orderloom.learning.splitting import EMBARGO, PARTITIONS, TEST
from orderloom.sources.files import Location
from orderloom.sources.stages import Stage
from orderloom.sources.tables import Table

REPORT = Table(
    "relatorio.json",
    {
        **dict.fromkeys(["linhas_brutas", "duplicatas", "rejeitados"], "bigint"),
        **dict.fromkeys([*PARTITIONS, EMBARGO], "bigint"),
        "colunas_matriz": "int",
        "novos_pontuados": "bigint",
        "roc_auc_teste": "double",
    },
)


class LearningPipeline:
    """Runs all stages in one directory. Ingestion requires ``raw``, scoring ``new_orders``.

    ``source`` is the file or directory ``raw`` was read from, recorded as the stages' lineage.
    """

    def __init__(
        self,
        root: Location,
        raw: DataFrame | None = None,
        new_orders: DataFrame | None = None,
        source: Location | None = None,
    ) -> None:
        self.stages = stages.LearningStages(root)
        self._reports = root / "relatorios"
        self._source = source
        self._inputs = {stages.INGESTION: raw, stages.SCORING: new_orders}
        self._steps = {
            stages.INGESTION: lambda: self.stages.ingest(
                _require_input(raw, "raw orders"), source
            ),
            stages.PREPROCESSING: self.stages.preprocess,
            stages.TRAINING: self.stages.train,
            stages.EVALUATION: self.stages.evaluate,
            stages.SCORING: lambda: self.stages.score(
                _require_input(new_orders, "new orders")
            ),
        }

    def run_stage(self, stage_name: str) -> Stage:
        """Run one stage, even if it has already completed."""
        return self._steps[_known(stage_name)]()

    def run_through(self, stage_name: str) -> Stage:
        """Run a stage and its upstream stages, skipping those completed with the same input."""
        if upstream := stages.STAGES[_known(stage_name)]:
            self.run_through(upstream)
        return self._bring_up_to_date(stage_name)

    def run(self) -> DataFrame:
        """Run all incomplete or stale stages, then write and return the single-row report."""
        for stage_name in stages.STAGES:
            self._bring_up_to_date(stage_name)
        completed_stages = self.stages.chain.open(*stages.STAGES)
        preprocessing_dir = completed_stages[stages.PREPROCESSING].folder
        quality_report = (preprocessing_dir / stages.QUALITY_FILE).read_json()
        metrics = (
            completed_stages[stages.EVALUATION].folder / METRICS.name
        ).read_json()
        auc_scores = {
            (row["particao"], row["modelo"]): row["roc_auc"] for row in metrics
        }
        report_path = self._reports.unique_child("relatorio") / REPORT.name
        report_path.write_json(
            {
                "linhas_brutas": quality_report["linhas_brutas"],
                "duplicatas": quality_report["duplicatas_exatas_removidas"],
                "rejeitados": quality_report["registros_rejeitados"],
                **quality_report["divisao"]["linhas"],
                "colunas_matriz": (preprocessing_dir / stages.COLUMNS_FILE).read_json()[
                    "total"
                ],
                "novos_pontuados": completed_stages[stages.SCORING].facts["linhas"],
                "roc_auc_teste": auc_scores[TEST, REGRESSION],
            }
        )
        return report_path.scan_json(REPORT.ddl)

    def _bring_up_to_date(self, stage_name: str) -> Stage:
        completed_stage = self.stages.chain.finished(stage_name)
        if completed_stage and self._has_same_input(stage_name, completed_stage):
            return completed_stage
        return self.run_stage(stage_name)

    def _has_same_input(self, stage_name: str, stage: Stage) -> bool:
        if (input_df := self._inputs.get(stage_name)) is None:
            return True
        if (
            stage_name == stages.INGESTION
            and self._source
            and not stage.was_built_from(self._source)
        ):
            return False
        (checksum,) = input_df.agg(stages.input_checksum(input_df)).first()
        return checksum == stage.facts[stages.INPUT_CHECKSUM]


def _known(stage_name: str) -> str:
    if stage_name not in stages.STAGES:
        raise InvalidArgument(
            f"the stages are {', '.join(stages.STAGES)}; {stage_name!r} is none"
        )
    return stage_name


def _require_input(df: DataFrame | None, input_name: str) -> DataFrame:
    if df is None:
        raise InvalidArgument(f"this stage needs the {input_name}")
    return df
