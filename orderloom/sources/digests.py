"""Compute SHA-256 digests of arbitrarily large files on the executors.

Spark's binary file source loads each file into memory and rejects files larger than
``spark.sql.sources.binaryFile.maxLength`` (at most 2 GB). Larger files are streamed through
Arrow's file systems in constant memory instead. Both methods produce the same digest.
"""

from __future__ import annotations

import hashlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, sha2

from orderloom.runtime import estimate_size_bytes
from orderloom.sources.files import Location

BINARY_FILE_MAX_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def compute_file_digests(source: Location, skip_unreadable: bool) -> DataFrame:
    """Return ``path`` and ``sha256`` for a file, or for every file under a folder."""
    files_df = source.spark.read.format("binaryFile").load(
        source.qualified(), recursiveFileLookup=True, ignoreCorruptFiles=skip_unreadable
    )
    in_memory_digest = sha2("content", 256).alias("sha256")
    max_length = int(source.spark.conf.get(BINARY_FILE_MAX_LENGTH_KEY))
    if estimate_size_bytes(files_df) <= max_length:
        return files_df.select("path", in_memory_digest)
    is_oversized = col("length") > max_length
    streamed_df = files_df.filter(is_oversized).select(
        "path", _streamed_digest(col("path"))
    )
    return (
        files_df.filter(~is_oversized)
        .select("path", in_memory_digest)
        .union(streamed_df)
    )


def _streamed_digest(path: Column) -> Column:
    """Stream and hash each file. Fail if one cannot be opened, so it is not reported as missing."""

    def hash_file(hadoop_uri: str) -> str:
        scheme, _, rest = hadoop_uri.partition(":")
        arrow_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        fs, file_path = FileSystem.from_uri(arrow_uri)
        with fs.open_input_stream(file_path, compression=None) as stream:
            return hashlib.file_digest(stream, "sha256").hexdigest()

    def hash_files(paths: pa.Array) -> pa.Array:
        return pa.array(map(hash_file, paths.to_pylist()), pa.string())

    return arrow_udf(hash_files, "string")(path)
