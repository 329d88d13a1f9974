"""Incremental loads: each run reads the events after the checkpoint and commits atomically."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.changelog.destination import DestinationSnapshot, apply_events
from orderloom.changelog.evidence import RunArtifacts, verify_runs
from orderloom.changelog.extraction import Batch, get_next_batch
from orderloom.changelog.history import FAILED, SUCCEEDED, Run, RunHistory
from orderloom.errors import (
    CommitConflict,
    IntegrityError,
    InvalidArgument,
    OrderloomError,
)
from orderloom.operators.rules import require_valid
from orderloom.runtime import (
    run_concurrently,
    create_literal_df,
    repartition_small_input,
)
from orderloom.sources.commits import Store, Transaction
from orderloom.sources.files import Location

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Extraction, validation and retry options for a load run.

    A run reads at most ``limit`` events, and none past position ``up_to``. ``replay_from`` starts
    reading after that position instead of the checkpoint. With ``strict``, any invalid event fails
    the run; otherwise invalid events are quarantined. Commit conflicts are retried with exponential
    backoff, up to ``attempts`` attempts in total. The ``before_commit`` hook receives the pending
    snapshot and can abort the commit by raising.
    """

    limit: int | None = None
    up_to: int | None = None
    replay_from: int | None = None
    strict: bool = False
    attempts: int = 3
    pause_seconds: float = 1.0
    before_commit: Callable[[DestinationSnapshot], None] | None = None

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 1:
            raise InvalidArgument("a run must be allowed to read at least one event")
        if self.replay_from is not None and self.replay_from < 0:
            raise InvalidArgument("the replay position cannot be negative")
        if self.attempts < 1 or self.pause_seconds < 0:
            raise InvalidArgument(
                "a run needs at least one attempt, and no negative pause"
            )


class Loader:
    """Loads the change log into the destination stored under ``root``."""

    def __init__(self, root: Location) -> None:
        self._store = Store(root)
        self.history = RunHistory(self._store)

    def picture(self) -> DestinationSnapshot:
        """Return the latest committed snapshot of the destination."""
        return DestinationSnapshot(self._store.snapshot())

    def load(self, log: DataFrame, options: LoadOptions = LoadOptions()) -> Run:
        """Run one load. On failure, commit nothing, record the run with an alert, and re-raise."""
        run = Run()
        self._execute(run, log, options)
        return run

    def try_load(self, log: DataFrame, options: LoadOptions = LoadOptions()) -> Run:
        """Like ``load``, but catch ``OrderloomError`` and return the run with status ``falha``."""
        run = Run()
        try:
            self._execute(run, log, options)
        except OrderloomError as error:
            logger.warning("run %s was refused: %s", run.run_id, error)
        return run

    def load_repeatedly(
        self,
        open_log: Callable[[], DataFrame],
        options: LoadOptions,
        repetitions: int,
        interval_seconds: float = 0,
        until_idle: bool = False,
    ) -> list[Run]:
        """Run up to ``repetitions`` loads, stopping on failure or, with ``until_idle``, an idle run.

        The log is reopened for each run to pick up newly appended events.
        """
        if repetitions < 1 or interval_seconds < 0:
            raise InvalidArgument(
                "a schedule needs at least one run, and no negative interval"
            )
        runs: list[Run] = []
        while True:
            run = self.try_load(open_log(), options)
            runs.append(run)
            if (
                len(runs) == repetitions
                or run.status == FAILED
                or (until_idle and run.was_idle)
            ):
                return runs
            time.sleep(interval_seconds)

    def report(self, runs: Sequence[Run]) -> DataFrame:
        """Return the stored history of the given runs, numbered from 1 in ``execucao``."""
        run_numbers = [
            {"run_id": run.run_id, "execucao": n} for n, run in enumerate(runs, start=1)
        ]
        run_numbers_df = create_literal_df(
            self._store.root.spark, "run_id string, execucao int", run_numbers
        )
        return self.history.runs().join(run_numbers_df, "run_id")

    def recheck(self) -> DataFrame:
        """Verify each committed run's files against its manifest and return the results."""
        return verify_runs(self._store)

    def _execute(self, run: Run, log: DataFrame, options: LoadOptions) -> None:
        self.history.record_start(run)
        try:
            self._attempt_until_committed(run, log, options)
        except BaseException as error:
            run.end(FAILED, self.picture().totals)
            self.history.record_failure(run, error)
            raise
        logger.info("committed %s", run.as_record())

    def _attempt_until_committed(
        self, run: Run, log: DataFrame, options: LoadOptions
    ) -> None:
        while True:
            run.tentativas += 1
            try:
                with self._store.transaction() as transaction:
                    self._attempt(transaction, run, log, options)
                return
            except CommitConflict:
                if run.tentativas == options.attempts:
                    raise
                time.sleep(options.pause_seconds * 2 ** (run.tentativas - 1))

    def _attempt(
        self, transaction: Transaction, run: Run, log: DataFrame, options: LoadOptions
    ) -> None:
        run.checkpoint_antes = DestinationSnapshot(transaction.base).checkpoint
        batch = _claim_batch(transaction, log, options)
        run.topo = batch.top
        is_range = run.checkpoint_antes > 0 or batch.last < batch.top
        events = repartition_small_input(batch.events, "event_seq", is_range=is_range)
        artifacts = RunArtifacts.write(transaction, events)
        if options.strict and artifacts.extracted.count:
            require_valid(
                artifacts.extracted.rows, col("regras"), "event_seq", "change log"
            )
        run.eventos_rejeitados = artifacts.rejected
        run.eventos_lidos = artifacts.extracted.count - artifacts.rejected
        run.pedidos_alterados, _ = run_concurrently(
            log.sparkSession,
            lambda: apply_events(transaction, artifacts),
            lambda: artifacts.write_manifest(
                transaction, run.run_id, run.checkpoint_antes
            ),
        )
        pending_snapshot = DestinationSnapshot(transaction.preview())
        if options.before_commit:
            options.before_commit(pending_snapshot)
        run.end(SUCCEEDED, pending_snapshot.totals)
        self.history.record_success(run, transaction)


def _claim_batch(
    transaction: Transaction, log: DataFrame, options: LoadOptions
) -> Batch:
    """Select the run's batch and advance the read position in the transaction state.

    The read position can be ahead of the checkpoint, which only tracks loaded events. Resuming from
    the read position avoids repeatedly scanning a long range of invalid events.
    """
    checkpoint = DestinationSnapshot(transaction.base).checkpoint
    read_position = transaction.state.get("lido_ate", 0)
    if (options.replay_from or 0) > checkpoint:
        raise InvalidArgument(f"a replay cannot start beyond checkpoint {checkpoint}")
    start_position = (
        read_position if options.replay_from is None else options.replay_from
    )
    # Treat 0 as no lower bound, so events with a position below 1 are validated rather than skipped.
    batch = get_next_batch(log, start_position or None, options.limit, options.up_to)
    if read_position and batch.top < read_position:
        raise IntegrityError(
            f"the source ends at {batch.top}, but was once read to {read_position}"
        )
    transaction.state["lido_ate"] = max(read_position, batch.last)
    return batch
