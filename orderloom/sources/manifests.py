"""Folder manifests backed by per-file SHA-256 digests, computed and verified on the executors.

The digests are stored in a table alongside the files. The manifest holds only the file count and a
root digest, so it stays small regardless of the number of files. Verification recomputes the root
digest and joins the files to the digest table only when it needs to report which ones differ.
"""

from __future__ import annotations

import hashlib
import json
import platform
from collections.abc import Mapping
from operator import itemgetter
from typing import Any, TypedDict

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, isnull, lit, when

from orderloom import __version__
from orderloom.errors import IntegrityError
from orderloom.runtime import create_literal_df, union_all, utc_now
from orderloom.sources.digests import compute_file_digests
from orderloom.sources.files import Location, to_canonical_json
from orderloom.sources.parquet import write_table

MANIFEST = "manifesto.json"
DIGEST_TABLE = "digestos"
FILES = "arquivos"
INTACT = "OK"

# Reason codes for the ``motivo`` field of an IntegrityError.
MANIFEST_MISMATCH = "manifesto_divergente"
FILE_MISMATCH = "arquivo_alterado"

Manifest = Mapping[str, Any]

_DIGEST_SCHEMA = "arquivo string, sha256 string"


class FileSummary(TypedDict):
    """The file count and the root digest over all file names and digests."""

    total: int
    raiz_sha256: str


def describe(folder: Location, **metadata: Any) -> dict[str, Any]:
    """Write file digests and return a manifest: ``metadata``, timestamp, versions, file summary."""
    versions = {
        "orderloom": __version__,
        "python": platform.python_version(),
        "spark": folder.spark.version,
    }
    summary = write_digests(folder, folder / DIGEST_TABLE)
    return {**metadata, "criada_utc": utc_now(), "software": versions, FILES: summary}


def write_manifest(folder: Location, manifest: Manifest) -> str:
    """Write the manifest to ``folder`` and return its digest, which should be stored separately."""
    content = to_canonical_json(manifest)
    (folder / MANIFEST).write_bytes(content)
    return hashlib.sha256(content).hexdigest()


def read_manifest(folder: Location, digest: str) -> dict[str, Any]:
    """Read a folder's manifest, raising ``IntegrityError`` unless it matches ``digest``."""
    try:
        content = (folder / MANIFEST).read_bytes()
    except Py4JJavaError as error:
        raise IntegrityError(
            f"{MANIFEST} cannot be read", motivo=MANIFEST_MISMATCH
        ) from error
    if hashlib.sha256(content).hexdigest() != digest:
        raise IntegrityError(f"{MANIFEST} was altered", motivo=MANIFEST_MISMATCH)
    return json.loads(content)


def compute_digests(source: Location, skip_unreadable: bool = True) -> DataFrame:
    """Return ``arquivo`` and ``sha256`` for each file, excluding the manifest and digest table."""
    if not source.exists():
        return create_literal_df(source.spark, _DIGEST_SCHEMA)
    files_df = compute_file_digests(source, skip_unreadable)
    relative_path_expr = f"nullif(substring(path, {len(source.qualified()) + 2}), '')"
    name_expr = (
        f"coalesce({relative_path_expr}, substring_index(path, '/', -1)) AS arquivo"
    )
    return files_df.selectExpr(name_expr, "sha256").filter(
        f"arquivo != '{MANIFEST}' AND arquivo NOT LIKE '{DIGEST_TABLE}/%'"
    )


def write_digests(source: Location, digest_table: Location) -> FileSummary:
    """Write the digests of a file or folder to ``digest_table`` and return their summary."""
    branches_df = _compute_branch_digests(
        compute_digests(source, skip_unreadable=False)
    )
    return FileSummary(
        **write_table(branches_df, digest_table, *_summary_aggregates()).metrics
    )


def aggregate_digests(digests: DataFrame, group_col: str) -> DataFrame:
    """Aggregate digests into the ``FileSummary`` columns for each group."""
    return (
        _compute_branch_digests(digests, group_col)
        .groupBy(group_col)
        .agg(*_summary_aggregates())
    )


def summarize_sources(*sources: Location) -> list[FileSummary]:
    """Compute the current summary of each file or folder in a single pass."""
    digests = union_all(
        compute_digests(s).withColumn("source", lit(i)) for i, s in enumerate(sources)
    )
    branches_df = _compute_branch_digests(digests, "source").selectExpr(
        "source", f"size({FILES})", "sha256"
    )
    totals = [0] * len(sources)
    root_hashes = [hashlib.sha256() for _ in sources]
    for source_index, file_count, digest in sorted(
        branches_df.collect(), key=itemgetter(2)
    ):
        totals[source_index] += file_count
        root_hashes[source_index].update(digest.encode())
    return [
        FileSummary(total=n, raiz_sha256=root.hexdigest())
        for n, root in zip(totals, root_hashes)
    ]


def compare_files(source: Location, digest_table: Location) -> DataFrame:
    """Classify files as ``OK``, ``ausente`` (missing or unreadable), ``alterado`` or ``extra``."""
    expected_df = create_literal_df(source.spark, _DIGEST_SCHEMA)
    if digest_table.exists():
        reader = source.spark.read.schema(f"{FILES} array<struct<{_DIGEST_SCHEMA}>>")
        expected_df = reader.load(
            digest_table.path, "parquet", ignoreCorruptFiles=True
        ).select(inline(FILES))
    status = (
        when(isnull("sha256_atual"), "ausente")
        .when(isnull("sha256_manifesto"), "extra")
        .when(col("sha256_atual") != col("sha256_manifesto"), "alterado")
        .otherwise(INTACT)
    )
    return (
        expected_df.toDF("arquivo", "sha256_manifesto")
        .join(
            compute_digests(source).toDF("arquivo", "sha256_atual"), "arquivo", "full"
        )
        .withColumn("situacao", status)
    )


def build_mismatch_error(source: Location, digest_table: Location) -> IntegrityError:
    """Build the error for a file summary mismatch, naming the first file that differs."""
    mismatches_df = compare_files(source, digest_table).filter(
        col("situacao") != INTACT
    )
    first = mismatches_df.orderBy("arquivo").first()
    name, status = (
        (first.arquivo, first.situacao) if first else (digest_table.name, "alterado")
    )
    return IntegrityError(
        f"{name} differs from the manifest ({status})", motivo=FILE_MISMATCH
    )


def verify_files(folder: Location, manifest: Manifest) -> None:
    """Raise on missing or modified files, and on extra ones, as a folder scan would read them."""
    if summarize_sources(folder) != [manifest[FILES]]:
        raise build_mismatch_error(folder, folder / DIGEST_TABLE)


def _compute_branch_digests(digests: DataFrame, *groups: str) -> DataFrame:
    """Bucket files into up to 4,096 branches and hash each: the Merkle tree's middle level."""
    return (
        digests.groupBy(*groups, expr("left(sha2(arquivo, 256), 3) AS ramo"))
        .agg(expr(f"sort_array(collect_list(struct(arquivo, sha256))) AS {FILES}"))
        .selectExpr("*", f"sha2(to_json({FILES}), 256) AS sha256")
    )


def _summary_aggregates() -> list[Column]:
    return [
        expr(f"coalesce(sum(size({FILES})), 0) AS total"),
        expr(
            "sha2(array_join(sort_array(collect_list(sha256)), ''), 256) AS raiz_sha256"
        ),
    ]
