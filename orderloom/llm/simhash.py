"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Two fingerprints within a radius share a variant within half that radius of each. Every distinct
fingerprint emits those variants, and shuffling by variant co-locates the candidate pairs.
Fingerprints are deduplicated first, so no bucket exceeds the number of variants per fingerprint.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, row_number, to_json

from orderloom.errors import InvalidArgument
from orderloom.llm.components import connected_components
from orderloom.llm.rows import with_row_key, row_key, select_texts
from orderloom.llm.words import as_bytes
from orderloom.llm.workers import make_text_udf
from orderloom.operators.skew import lookup_join
from orderloom.runtime import get_parallelism
from orderloom.sources.files import temporary_folder
from orderloom.sources.parquet import materialize, write_table

BITS = 64
SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


@dataclass(frozen=True)
class SimHash:
    """SimHash settings: words per shingle and the maximum Hamming distance for a match.

    A fingerprint emits 65 variants for a radius of 1 or 2, and 2,081 for 3 or 4.
    """

    shingle_words: int = 3
    radius: int = 2

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= 4:
            raise InvalidArgument(
                "a shingle has at least one word, and the radius is 0 to 4"
            )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, a 64-bit ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    ASCII letters are lower-cased. A text shorter than a shingle is one shingle, and a null or blank
    text has fingerprint 0, which is matched like any other. Rows that share an id are grouped by
    their own texts. Other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(documents, config)
    groups = _find_group_representatives(fingerprints, config.radius)
    return lookup_join(fingerprints, groups, ["fingerprint"], "inner", ["key"]).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHash = SimHash()
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Ties are broken by the smaller text hash, then by the other columns.
    """
    groups = _find_group_representatives(
        _materialize_fingerprints(documents, config), config.radius
    )
    representatives = groups.filter("leads").select(col("leader").alias("key"))
    tiebreaker = to_json(col("row").withField("text", isnull("row.text")))
    ranked = with_row_key(documents).withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    )
    return (
        ranked.filter("rank = 1")
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )


def find_hamming_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return distinct, verified edges connecting all fingerprints within ``radius`` of each other.

    Fingerprints that share a variant are linked to the one nearest to it rather than pairwise. If
    the variant lies midway between two of them, both are within the radius of that nearest one.
    """
    masks = [
        np.uint64(sum(1 << bit for bit in bits)).view(np.int64)
        for n_flips in range(math.ceil(radius / 2) + 1)
        for bits in combinations(range(BITS), n_flips)
    ]
    masks_sql = f"array({', '.join(f'{mask}L' for mask in masks)})"
    # Masks are ordered by bit count. A variant and its mask index identify the fingerprint.
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(get_parallelism(fingerprints.sparkSession), "fingerprint")
        .selectExpr("fingerprint", f"posexplode({masks_sql}) AS (flip, mask)")
        .selectExpr("fingerprint ^ mask AS variant", "flip")
    )
    return (
        variants.withColumn(
            "nearest", F.min("flip").over(Window.partitionBy("variant"))
        )
        .filter("flip != nearest")
        .selectExpr(
            f"variant ^ {masks_sql}[flip] AS a", f"variant ^ {masks_sql}[nearest] AS b"
        )
        .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
        .distinct()
        .filter(f"bit_count(low ^ high) <= {radius:d}")
    )


def _materialize_fingerprints(documents: DataFrame, config: SimHash) -> DataFrame:
    batch_fn = partial(_fingerprint_batch, shingle_words=config.shingle_words)
    fingerprint = make_text_udf(documents.sparkSession, batch_fn, "bigint")(col("text"))
    fingerprints = select_texts(documents).select(
        row_key().alias("key"), fingerprint.alias("fingerprint")
    )
    return materialize(fingerprints, "fingerprints")


def _find_group_representatives(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each distinct fingerprint to the row key of its group's representative (``leader``).

    ``leads`` is true for the representative's own fingerprint.
    """
    roots = connected_components(find_hamming_edges(fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    components = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("key").alias("first"))
        .join(roots, "fingerprint", "left")
        .withColumn("root", coalesce("root", "fingerprint"))
    )
    with temporary_folder(fingerprints.sparkSession, "roots") as folder:
        materialized = write_table(components, folder).rows
        representatives = materialized.groupBy("root").agg(
            F.min("first").alias("leader")
        )
        joined = lookup_join(
            materialized, representatives, ["root"], "inner", ["fingerprint"]
        )
        groups = joined.selectExpr("fingerprint", "leader", "first = leader AS leads")
        return materialize(groups, "near-duplicates")


def _fingerprint_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    packed = b"".join(
        _compute_fingerprint(text.lower().split(), shingle_words)
        for text in as_bytes(texts)
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> bytes:
    """Return the bits set in more than half of the shingle hashes, as little-endian bytes."""
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while (batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")).size:
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += batch.size
    return np.packbits(2 * bit_counts > n_shingles).tobytes()
