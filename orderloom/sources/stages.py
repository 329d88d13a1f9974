"""Pipeline stage outputs, with lineage to upstream stages and source files tracked in manifests.

Each stage's manifest covers its own files, the upstream manifest it was built from, and any source
files it read. This lets downstream stages detect both corrupt and stale inputs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from orderloom.errors import IntegrityError
from orderloom.runtime import union_all
from orderloom.sources import manifests
from orderloom.sources.commits import Snapshot, Store
from orderloom.sources.files import Location
from orderloom.sources.parquet import write_table
from orderloom.sources.tables import Table

logger = logging.getLogger(__name__)

# The label for source files in manifests and the file report, and the name of their digest table.
SOURCE = "origem"
_SOURCE_DIGESTS = "digestos_da_origem"

FILE_REPORT = Table(
    "arquivos",
    {
        "etapa": "string",
        "etapa_anterior": "string",
        "arquivo": "string",
        "sha256_manifesto": "string",
        "sha256_atual": "string",
        "situacao": "string",
    },
)


@dataclass(frozen=True)
class Stage:
    """A stage's output folder and manifest metadata."""

    folder: Location
    facts: dict[str, Any]

    def record_source(self, source: Location) -> None:
        """Record a source file or folder, so the stage fails verification if the source changes."""
        summary = manifests.write_digests(source, self.folder / _SOURCE_DIGESTS)
        self.facts[SOURCE] = {"caminho": source.qualified(), manifests.FILES: summary}

    def was_built_from(self, source: Location) -> bool:
        """Return whether ``source`` is the stage's recorded source and is unchanged."""
        (summary,) = manifests.summarize_sources(source)
        return self.facts.get(SOURCE) == {
            "caminho": source.qualified(),
            manifests.FILES: summary,
        }


class _TrackedFiles(NamedTuple):
    """A set of files tracked by a stage's manifest: either its output or its source."""

    stage: str
    is_source: bool
    files: Location
    table: Location
    summary: manifests.FileSummary


class StageChain:
    """Stages stored under one root folder; ``dependencies`` maps each to its upstream stage."""

    def __init__(self, root: Location, dependencies: Mapping[str, str | None]) -> None:
        self._store = Store(root)
        self._inputs = dependencies

    @contextmanager
    def build(self, name: str) -> Iterator[tuple[Stage, dict[str, Stage]]]:
        """Verify all upstream stages, then yield a new empty stage and the upstream stages.

        The new output replaces the previous one only if the block succeeds.
        """
        upstream = self._inputs[name]
        with self._store.transaction() as transaction:
            upstream_stages = (
                self._verified(transaction.base, upstream) if upstream else {}
            )
            stage = Stage(transaction.new_folder(name), {})
            yield stage, upstream_stages
            upstream_digest = (
                transaction.state[upstream]["manifest"] if upstream else None
            )
            stage.facts.update(
                manifests.describe(stage.folder, etapa=name, anterior=upstream_digest)
            )
            digest = manifests.write_manifest(stage.folder, stage.facts)
            transaction.state[name] = {"folder": stage.folder.name, "manifest": digest}
        logger.info("stage %s is finished in %s", name, stage.folder.path)

    def open(self, *names: str) -> dict[str, Stage]:
        """Verify and return the named and upstream stages. Errors name the first stage to rerun."""
        return self._verified(self._store.snapshot(), *names)

    def finished(self, name: str) -> Stage | None:
        """Return the stage if up to date with its upstream stages, else None. Reads manifests only."""
        try:
            return dict(self._follow(self._store.snapshot(), name))[name]
        except IntegrityError:
            return None

    def file_report(self, name: str) -> DataFrame:
        """Check every file from a stage back to the source, then write and return the report."""
        stages = dict(self._follow(self._store.snapshot(), name))
        report_dfs = []
        for stage_name, is_source, location, digest_table, _ in _iter_tracked_files(
            stages
        ):
            upstream = self._inputs[stage_name] or (
                SOURCE if SOURCE in stages[stage_name].facts else None
            )
            lineage = (SOURCE, None) if is_source else (stage_name, upstream)
            lineage_cols = dict(zip(FILE_REPORT.columns, map(lit, lineage)))
            report_dfs.append(
                manifests.compare_files(location, digest_table).withColumns(
                    lineage_cols
                )
            )
        folder = (self._store.root / "verificacoes").unique_child(name)
        return write_table(union_all(map(FILE_REPORT.conform, report_dfs)), folder).rows

    def _verified(self, snapshot: Snapshot, *names: str) -> dict[str, Stage]:
        stages: dict[str, Stage] = {}
        try:
            for name in names:
                stages.update(self._follow(snapshot, name))
        finally:
            # A file mismatch upstream of a lineage error is the earlier failure, so report it instead.
            _verify_stage_files(stages)
        return stages

    def _follow(self, snapshot: Snapshot, name: str) -> Iterator[tuple[str, Stage]]:
        """Read the manifests from the first stage through ``name`` and validate their lineage."""
        if upstream := self._inputs[name]:
            yield from self._follow(snapshot, upstream)
        with _stage_error_context(name):
            if name not in snapshot.state:
                raise IntegrityError("there is no output yet")
            folder = snapshot.root / name / snapshot.state[name]["folder"]
            manifest = manifests.read_manifest(folder, snapshot.state[name]["manifest"])
            if (
                upstream
                and manifest["anterior"] != snapshot.state[upstream]["manifest"]
            ):
                raise IntegrityError(
                    f"it was built on an older {upstream}/{manifests.MANIFEST}"
                )
        yield name, Stage(folder, manifest)


def _iter_tracked_files(stages: Mapping[str, Stage]) -> Iterator[_TrackedFiles]:
    for name, stage in stages.items():
        folder, manifest = stage.folder, stage.facts
        if source := manifest.get(SOURCE):
            location = Location(folder.spark, source["caminho"])
            yield _TrackedFiles(
                name, True, location, folder / _SOURCE_DIGESTS, source[manifests.FILES]
            )
        yield _TrackedFiles(
            name,
            False,
            folder,
            folder / manifests.DIGEST_TABLE,
            manifest[manifests.FILES],
        )


def _verify_stage_files(stages: Mapping[str, Stage]) -> None:
    if not (tracked := list(_iter_tracked_files(stages))):
        return
    for expected, actual in zip(
        tracked, manifests.summarize_sources(*[t.files for t in tracked])
    ):
        if actual != expected.summary:
            with _stage_error_context(expected.stage):
                raise manifests.build_mismatch_error(expected.files, expected.table)


@contextmanager
def _stage_error_context(stage_name: str) -> Iterator[None]:
    try:
        yield
    except IntegrityError as error:
        raise IntegrityError(
            f"run stage {stage_name} again: {error}", etapa=stage_name
        ) from error
