"""Request audit log stored as signed hash chains, one per workspace.

Each signature depends on the previous one, so a chain must be signed sequentially. Separate
chains, payload construction and verification all run in parallel. The signing task streams its
rows, so memory usage is independent of chain length.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    overlay,
    regexp_replace,
    struct,
    zeroifnull,
)

from orderloom.errors import IntegrityError
from orderloom.functions.crypto import SecretKey
from orderloom.functions.dates import format_utc_timestamp
from orderloom.functions.documents import row_to_json
from orderloom.governance import access
from orderloom.governance.audit import GENESIS_SIGNATURE, get_chain_heads
from orderloom.operators.dedup import filter_new_keys
from orderloom.operators.skew import lookup_join
from orderloom.runtime import create_literal_df
from orderloom.sources.commits import Snapshot, Store, StoredTable
from orderloom.sources.files import Location, temporary_folder
from orderloom.sources.parquet import write_table

CHAINS = StoredTable(
    "cadeias",
    {
        "pasta_id": "bigint",
        "seq": "bigint",
        "solicitacao_id": "bigint",
        "payload": "string",
        "anterior": "string",
        "assinatura": "string",
    },
)
_CHAIN_HEADS = CHAINS.without("solicitacao_id", "payload", "anterior")


class RequestAudit:
    """An append-only table of signed audit chains."""

    def __init__(self, root: Location, key: SecretKey) -> None:
        self._store = Store(root)
        self._key = key

    def append(self, requests: DataFrame) -> int:
        """Append a record for each new request, including denied ones, and return the count.

        Each chain resumes from its last record, so appending consecutive batches produces the
        same records as a single append. Records are committed atomically, and nothing is appended
        if a stored chain fails verification.
        """
        with (
            temporary_folder(requests.sparkSession, "chain-heads") as scratch,
            self._store.transaction() as transaction,
        ):
            heads = self._verified_heads(transaction.base, scratch)
            unsigned = _build_unsigned_records(
                requests, transaction.base.read(CHAINS), heads
            )
            return transaction.append(CHAINS, _sign(unsigned, self._key)).count

    def records(self) -> DataFrame:
        """Return the audit records from all chains."""
        return self._store.snapshot().read(CHAINS)

    def _verified_heads(self, snapshot: Snapshot, folder: Location) -> DataFrame:
        if not snapshot.number:
            return create_literal_df(folder.spark, _CHAIN_HEADS.ddl)
        integrity_results = get_chain_heads(
            snapshot.read(CHAINS), self._key, ["pasta_id"]
        )
        heads = write_table(
            integrity_results, folder, expr("count_if(NOT intacta) AS broken")
        )
        if broken_count := heads.metrics["broken"]:
            raise IntegrityError(
                f"{broken_count} audit chains fail verification", cadeias=broken_count
            )
        return heads.rows.select(_CHAIN_HEADS.columns)


def _build_unsigned_records(
    requests: DataFrame, existing_records: DataFrame, heads: DataFrame
) -> DataFrame:
    """Join new requests to their chain heads and add the JSON prefix and suffix around ``seq``."""
    new_requests = filter_new_keys(
        access.authorize_requests(requests.drop("versao")),
        existing_records,
        "solicitacao_id",
    )
    joined = lookup_join(
        new_requests, heads, ["pasta_id"], "left", ["solicitacao_id"], requests
    )
    enriched = joined.withColumns(
        {"detalhes": struct(), "utc": format_utc_timestamp("enviada_utc")}
    )
    prefix_json = row_to_json(["acao", "detalhes", "perfil"])
    suffix_json = row_to_json(["status", "utc"])
    return enriched.withColumns(
        {
            "seq": zeroifnull("seq"),
            "assinatura": coalesce("assinatura", lit(GENESIS_SIGNATURE)),
            "opening": regexp_replace(prefix_json, r"\}\z", ',"seq":'),
            "closing": overlay(suffix_json, lit(","), 1),
        }
    )


def _sign(unsigned: DataFrame, key: SecretKey) -> DataFrame:
    """Assign sequence numbers and chained signatures. Each input row must include its chain head.

    Each task streams its sorted partition, retaining only the previous signature.
    """
    secret, columns = key.material, CHAINS.columns

    def sign_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain_id = None
        for batch in batches:
            records = []
            for row in batch.itertuples():
                if row.pasta_id != chain_id:
                    chain_id = row.pasta_id
                    seq = row.seq
                    prev_signature = row.assinatura
                seq += 1
                payload = f"{row.opening}{seq}{row.closing}"
                signature = hmac.digest(
                    secret, (prev_signature + payload).encode(), "sha256"
                ).hex()
                records.append(
                    (
                        chain_id,
                        seq,
                        row.solicitacao_id,
                        payload,
                        prev_signature,
                        signature,
                    )
                )
                prev_signature = signature
            yield pd.DataFrame(records, columns=columns)

    return (
        unsigned.select(
            "pasta_id", "solicitacao_id", "opening", "closing", "seq", "assinatura"
        )
        .repartition("pasta_id")
        .sortWithinPartitions("pasta_id", "solicitacao_id")
        .mapInPandas(sign_partition, CHAINS.ddl)
    )
