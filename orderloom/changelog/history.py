"""Load run history and monitoring reports."""

from __future__ import annotations

import time
import uuid
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, desc, expr

from orderloom.changelog.destination import TOTALS
from orderloom.functions.dates import to_utc_date
from orderloom.functions.money import sum_columns
from orderloom.functions.numbers import nan_to_null
from orderloom.operators.dedup import latest_per_key
from orderloom.operators.ordered import rank_top_n
from orderloom.runtime import utc_now
from orderloom.sources.commits import Store, Transaction
from orderloom.sources.tables import RUNS, Table

# Run states in ascending order of precedence, used when a run has several records.
RUNNING, FAILED, SUCCEEDED = STATES = ("executando", "falha", "sucesso")

HISTORY = Table(
    RUNS.name,
    {
        **RUNS.types,
        "eventos_rejeitados": "bigint",
        "pendentes": "bigint",
        **TOTALS.types,
    },
)


@dataclass
class Run:
    """Status and metrics of one load run. ``totals`` holds the destination totals after the run."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    inicio_utc: str = field(default_factory=utc_now)
    fim_utc: str | None = None
    status: str = RUNNING
    tentativas: int = 0
    eventos_lidos: int = 0
    eventos_rejeitados: int = 0
    pedidos_alterados: int = 0
    checkpoint_antes: int | None = None
    duracao_segundos: float | None = None
    erro: str | None = None
    topo: int | None = None
    totals: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._started = time.monotonic()

    @property
    def was_idle(self) -> bool:
        """Whether the run processed no events, valid or invalid."""
        return self.eventos_lidos + self.eventos_rejeitados == 0

    def end(self, status: str, totals: dict[str, int]) -> None:
        """Set the final status, timing and destination totals. Row counts are reset on failure."""
        self.status, self.totals = status, totals
        self.fim_utc, self.duracao_segundos = (
            utc_now(),
            time.monotonic() - self._started,
        )
        if status == FAILED:
            self.eventos_lidos = self.eventos_rejeitados = self.pedidos_alterados = 0

    def as_record(self) -> dict[str, Any]:
        """Return the run as a history row. The backlog is the lag in positions, not an event count."""
        checkpoint = self.totals.get("checkpoint")
        backlog = None if None in (self.topo, checkpoint) else self.topo - checkpoint
        values = (
            asdict(self)
            | self.totals
            | {"checkpoint_depois": checkpoint, "pendentes": backlog}
        )
        return {column: values.get(column) for column in HISTORY.columns}


class RunHistory:
    """Records successes in each run's own commit, and starts and failures in separate JSON files."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._notes = store.root / HISTORY.name

    def record_start(self, run: Run) -> None:
        """Record the start of a run. Its status remains ``executando`` if the process crashes."""
        self._note(run)

    def record_success(self, run: Run, transaction: Transaction) -> None:
        """Add the run record to the transaction so it commits atomically with the loaded data."""
        transaction.entry[HISTORY.name] = run.as_record()

    def record_failure(self, run: Run, error: BaseException) -> None:
        """Record a failed run and write a JSON alert for it under ``alertas``."""
        run.erro = str(error)
        self._note(run)
        alert = {"run_id": run.run_id, "utc": run.fim_utc, "tipo": type(error).__name__}
        (self._store.root / "alertas" / f"{run.run_id}.json").write_json(
            alert | {"erro": run.erro}
        )

    def runs(self) -> DataFrame:
        """Return one row per run, keeping the record with the highest status precedence."""
        records = self._store.entries(HISTORY).unionByName(
            self._notes.scan_json(HISTORY.ddl)
        )
        ranked = records.withColumn(
            "finality", expr(f"array_position(array{STATES}, status)")
        )
        return latest_per_key(ranked, "run_id", "finality").drop("finality")

    def _note(self, run: Run) -> None:
        (self._notes / f"{run.run_id}-{run.status}.json").write_json(run.as_record())


def get_recent_runs(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently started runs, newest first, including unfinished ones."""
    return rank_top_n(runs, limit, desc("inicio_utc"), asc("run_id")).select(
        "run_id",
        "posicao",
        "status",
        "tentativas",
        "eventos_lidos",
        "pedidos_alterados",
        "checkpoint_antes",
        "checkpoint_depois",
    )


def summarize_run_health(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, retried runs, volume and duration by UTC day and status."""
    duration = nan_to_null("duracao_segundos")
    return runs.groupBy(to_utc_date("inicio_utc").alias("dia"), "status").agg(
        count("*").alias("execucoes"),
        count_if(col("tentativas") > 1).alias("com_retentativa"),
        *sum_columns("eventos_lidos", "pedidos_alterados"),
        avg(duration).alias("duracao_media"),
        F.max(duration).alias("duracao_maxima"),
    )
