"""Format-preserving pseudonymisation of PII, using only built-in Spark expressions.

Each distinct entity in the corpus maps to one surrogate derived from a secret key, so mentions stay
consistent within and across documents. A surrogate that collides with another surrogate or with a
real entity in the corpus is regenerated, keeping the mapping one-to-one. Known given names are
permuted among those of the same gender and script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    first,
    isnull,
    lead,
    lit,
    min_by,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from orderloom.functions.crypto import SecretKey
from orderloom.llm import entities, lookalikes
from orderloom.llm.names import GIVEN_NAMES, TITLES, NamePools, flatten_name_pools
from orderloom.llm.rows import row_key, select_texts, join_edits
from orderloom.operators.skew import lookup_join
from orderloom.runtime import union_all, with_columns_evaluated_once
from orderloom.sources.files import Location, temporary_folder
from orderloom.sources.parquet import materialize, write_table

_CANDIDATES_PER_RETRY = 8


def replace_entities(
    documents: DataFrame, key: SecretKey, given_names: NamePools = GIVEN_NAMES
) -> DataFrame:
    """Replace the PII entities in each document with surrogates.

    Returns one row per input row: ``doc_id``, the updated ``text``, ``n_entities`` and ``kinds``.

    Names keep their gender, script and capitalisation, and titles are unchanged. Numbers keep their
    length and separators, phone numbers keep their country code, and cards and IBANs get valid check
    digits. Email addresses keep their format and script, credentials their format, street addresses
    their street type, and IPv6 and MAC addresses their zeros. The result is deterministic for a
    given key and corpus. ``given_names`` lists the given names to detect, by script and gender.

    Null texts and texts without entities are returned unchanged. Ids may be null or duplicated,
    since a row's output depends only on its text. Other columns are ignored. Temporary tables
    containing real entities are deleted before returning.
    """
    known_names = flatten_name_pools(given_names)
    with temporary_folder(documents.sparkSession, "entities") as folder:
        mentions_df = write_table(
            _extract_document_mentions(documents, known_names), folder / "mentions"
        ).rows
        surrogates_df = assign_surrogates(mentions_df, key, folder, given_names)
        joined_df = lookup_join(
            mentions_df, surrogates_df, ["kind", "identity"], "inner", ["key", "number"]
        )
        formatted = lookalikes.match_mention_format(
            *map(col, ("mention", "kind", "identity", "surrogate"))
        )
        edits = sort_array(
            collect_set(struct("number", "kind", formatted.alias("spelled")))
        )
        edits_df = materialize(
            joined_df.groupBy("key").agg(edits.alias("edits")), "surrogates"
        )

    text = col("row.text")
    segments = split(
        text, entities.build_mention_pattern(entities.extract_names(text, known_names))
    )
    parts = zip_with(
        segments,
        "edits.spelled",
        lambda segment, surrogate: concat_ws("", segment, surrogate),
    )
    return join_edits(documents.select("doc_id", "text"), edits_df).select(
        "row.doc_id",
        when(isnull("edits"), text).otherwise(array_join(parts, "")).alias("text"),
        coalesce(array_size("edits"), lit(0)).cast("long").alias("n_entities"),
        concat_ws(",", sort_array(array_distinct("edits.kind"))).alias("kinds"),
    )


def assign_surrogates(
    mentions_df: DataFrame,
    key: SecretKey,
    folder: Location,
    given_names: NamePools = GIVEN_NAMES,
) -> DataFrame:
    """Assign a unique ``surrogate`` per ``kind`` and ``identity``, writing tables under ``folder``."""
    entities_df = write_table(
        mentions_df.select("kind", "identity").distinct(), folder / "real"
    ).rows
    assigned_dfs = [_permute_given_names(mentions_df.sparkSession, key, given_names)]
    pending_df = entities_df.filter(col("kind") != entities.GIVEN_NAME)
    attempts = range(1)
    while True:
        reserved_dfs = [entities_df.selectExpr("identity AS surrogate")]
        reserved_dfs += [df.select("surrogate") for df in assigned_dfs]
        candidates_df = _first_unused_candidate(
            pending_df, attempts, union_all(reserved_dfs), key
        )
        deduped_df = candidates_df.groupBy("surrogate").agg(
            F.min(struct("kind", "identity")).alias("who")
        )
        result_df = pending_df.join(
            deduped_df.select("who.*", "surrogate"), ["kind", "identity"], "left"
        )
        unassigned_count = count_if(isnull("surrogate")).alias("unsettled")
        write_result = write_table(
            result_df, folder / f"draws-{attempts.start}", unassigned_count
        )
        assigned_dfs.append(write_result.rows.filter("surrogate IS NOT NULL"))
        if not write_result.metrics["unsettled"]:
            return union_all(assigned_dfs)
        pending_df = write_result.rows.filter("surrogate IS NULL").drop("surrogate")
        attempts = range(attempts.stop, attempts.stop + _CANDIDATES_PER_RETRY)


def _extract_document_mentions(
    documents: DataFrame, known_names: list[str]
) -> DataFrame:
    text, mention = col("text"), col("mention")
    document_columns = {
        "key": row_key(),
        "names": entities.extract_names(text, known_names),
    }
    with_names_df = with_columns_evaluated_once(
        select_texts(documents), document_columns
    )
    exploded_mentions = posexplode(entities.extract_mentions(text, col("names"))).alias(
        "number", "mention"
    )
    kind = entities.classify_mention(mention, known_names)
    classified_df = with_columns_evaluated_once(
        with_names_df.select("key", exploded_mentions), {"kind": kind}
    )
    return classified_df.withColumn(
        "identity", entities.normalize_mention(mention, col("kind"))
    )


def _first_unused_candidate(
    pending_df: DataFrame, attempts: range, reserved_df: DataFrame, key: SecretKey
) -> DataFrame:
    kind, identity, attempt = map(col, ("kind", "identity", "draw"))
    seeded_df = with_columns_evaluated_once(
        pending_df.withColumn("draw", explode(lit(list(attempts)))),
        {
            "seed": _keyed_hash(key, kind, lookalikes.stem(kind, identity), attempt),
            "model": lookalikes.model(kind, identity, attempt),
        },
    )
    candidates_df = with_columns_evaluated_once(
        seeded_df,
        {"surrogate": lookalikes.generate_surrogate(kind, col("model"), col("seed"))},
    )
    return (
        candidates_df.filter(~col("surrogate").isin(TITLES))
        .join(reserved_df, "surrogate", "left_anti")
        .groupBy("kind", "identity")
        .agg(min_by("surrogate", "draw").alias("surrogate"))
    )


def _permute_given_names(
    spark: SparkSession, key: SecretKey, given_names: NamePools
) -> DataFrame:
    """Map each name cyclically to the next in its pool by HMAC order, so none maps to itself."""
    pools = lit([" ".join(names) for names in given_names.values()])
    names_df = spark.range(1, numPartitions=1).select(
        posexplode(pools).alias("pool", "names")
    )
    names_df = names_df.select("pool", explode(split("names", " ")).alias("identity"))
    window = Window.partitionBy("pool").orderBy("rank")
    next_name = coalesce(lead("identity").over(window), first("identity").over(window))
    return names_df.withColumn("rank", _keyed_hash(key, col("identity"))).select(
        lit(entities.GIVEN_NAME).alias("kind"), "identity", next_name.alias("surrogate")
    )


def _keyed_hash(key: SecretKey, *parts: Column) -> Column:
    return key.hmac(concat_ws("\n", *parts))
