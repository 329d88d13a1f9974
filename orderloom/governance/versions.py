"""Published dataset versions, each stored in an immutable folder with a signed manifest."""

from __future__ import annotations

import hmac
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, lit

from orderloom.errors import IntegrityError
from orderloom.functions.crypto import SecretKey
from orderloom.functions.documents import row_to_json
from orderloom.functions.money import AMOUNTS, sum_columns
from orderloom.governance.keys import Keys
from orderloom.governance.privacy import PUBLISHED, build_published_rows
from orderloom.governance.rules import order_rule_violations, filter_valid_orders
from orderloom.operators.compare import (
    summarize_diff,
    compute_table_hex_sums,
    lane_totals,
)
from orderloom.operators.rules import require_valid
from orderloom.period import Period
from orderloom.sources import manifests
from orderloom.sources.files import Location, to_canonical_json
from orderloom.sources.parquet import read_table, write_table
from orderloom.sources.sealed import BLOCKS, can_decrypt, encrypt_rows, decrypt_blocks
from orderloom.sources.tables import ORDERS, Table

NAME_PATTERN = "v[0-9]{4}"
SCHEMA_VERSION = "1.0"

# A version's metadata files, and the policy field that holds the volume alert threshold.
SCHEMA_FILE = "esquema.json"
CATALOG_FILE = "catalogo.json"
POLICY_FILE = "politicas.json"
QUERY_FILE = "consulta.sql"
ALERT_FIELD = "alerta_variacao_volume_percentual"

SOURCE_COPY = Table("origem_cifrada", BLOCKS.types)

# Version-specific verification failure reasons, in addition to the generic manifest ones.
COPY_UNREADABLE = "copia_indecifravel"
SOURCE_MISMATCH = "origem_divergente"

_KEY_CHECK = b"encryption key check"


@dataclass(frozen=True)
class DatasetMetadata:
    """Catalog and policy metadata for the published dataset."""

    name: str = "faturamento_pedidos"
    owner: str = "comercial"
    classification: str = "interno"
    alert_percent: float = 30

    def documents(self) -> dict[str, dict[str, Any]]:
        """Return the schema, catalog and policy documents, keyed by file name."""
        return {
            SCHEMA_FILE: {
                "versao": SCHEMA_VERSION,
                "chave": "pedido_id",
                "colunas_origem": ORDERS.columns,
                "colunas_publicadas": PUBLISHED.columns,
            },
            CATALOG_FILE: {
                "dataset": self.name,
                "dono_do_dado": self.owner,
                "classificacao_publicacao": self.classification,
            },
            POLICY_FILE: {ALERT_FIELD: self.alert_percent},
        }


@dataclass(frozen=True)
class OrderSelection:
    """Criteria for selecting the orders to publish. Without a period, all dates are included.

    An invalid order of any status fails the publication unless ``skip_invalid`` is set. A
    duplicate ID always fails it.
    """

    period: Period | None = None
    skip_invalid: bool = False

    def extract(self, orders: DataFrame, has_unique_ids: bool = False) -> DataFrame:
        """Filter and validate the orders. Dates are compared as strings to catch malformed ones.

        Set ``has_unique_ids`` if the orders are known to have no duplicate IDs. Combined with
        ``skip_invalid``, this leaves no check that could fail, so the orders are scanned only once.
        """
        ORDERS.require_columns(orders.columns)
        if self.period:
            orders = orders.filter(
                col("data_venda").between(*self.period.as_text().values())
            )
        if not (self.skip_invalid and has_unique_ids):
            blocking_violations = (
                lit("") if self.skip_invalid else order_rule_violations()
            )
            require_valid(orders, blocking_violations, "pedido_id", "publication")
        return filter_valid_orders(orders) if self.skip_invalid else orders

    def as_query(self) -> str:
        """Return the source extraction as a SQL query, for auditing a version."""
        query = f"SELECT {', '.join(ORDERS.columns)} FROM {ORDERS.name}"
        if self.period:
            query += f" WHERE data_venda BETWEEN '{self.period.start}' AND '{self.period.end}'"
        return query

    def as_facts(self) -> dict[str, Any]:
        """Return the selection criteria as manifest fields."""
        bounds = self.period.as_text() if self.period else {"inicio": None, "fim": None}
        return {**bounds, "invalidos_omitidos": self.skip_invalid}


@dataclass(frozen=True)
class Version:
    """A fully written version: its folder, manifest content and manifest digest."""

    folder: Location
    facts: dict[str, Any]
    manifest_digest: str

    @classmethod
    def write(
        cls,
        folder: Location,
        source: DataFrame,
        selection: OrderSelection,
        dataset: DatasetMetadata,
        keys: Keys,
        has_unique_ids: bool = False,
        **manifest_fields: Any,
    ) -> Version:
        """Write the published rows, an encrypted copy of the selection, metadata and the manifest.

        The published rows are derived from the encrypted copy. Decrypting it is cheaper than merging
        and validating the source again, and guarantees that both are based on the same orders.
        """
        orders = selection.extract(source, has_unique_ids)
        mac_observation = Observation()
        encrypted_df = encrypt_rows(orders, keys.encryption, _row_mac(keys))
        blocks_df = encrypted_df.observe(
            mac_observation, lane_totals("somas").alias("sum")
        ).drop("somas")
        source_copy = write_table(
            blocks_df, folder / SOURCE_COPY.name, *sum_columns("linhas")
        )
        decrypted_df = decrypt_blocks(
            source_copy.rows, keys.encryption, Table(ORDERS.name, dict(orders.dtypes))
        )
        published_df = build_published_rows(decrypted_df, keys.pseudonym)
        published_table = write_table(
            published_df, folder / PUBLISHED.name, *indicators()
        )
        (folder / QUERY_FILE).write_bytes(selection.as_query().encode())
        for file_name, document in dataset.documents().items():
            (folder / file_name).write_json(document)
        content = manifests.describe(
            folder,
            **manifest_fields,
            **selection.as_facts(),
            versao_esquema=SCHEMA_VERSION,
            linhas_origem=source_copy.metrics["linhas"],
            impressao_origem=_source_digest(mac_observation.get["sum"], keys),
            linhas_publicadas=published_table.count,
            indicadores=published_table.metrics,
            controle_da_chave=keys.encryption.sign(_KEY_CHECK),
        )
        return cls(
            folder,
            content,
            manifests.write_manifest(folder, sign_manifest(content, keys.signing)),
        )

    @classmethod
    def open(
        cls, folder: Location, name: str, manifest_digest: str, keys: Keys
    ) -> Version:
        """Load a version after verifying its manifest, signature, encryption key and files."""
        manifest = manifests.read_manifest(folder, manifest_digest)
        content = manifest["conteudo"]
        error_details = {"motivo": manifests.MANIFEST_MISMATCH}
        if not hmac.compare_digest(
            manifest["hmac_sha256"], keys.signing.sign(to_canonical_json(content))
        ):
            raise IntegrityError(
                f"the manifest of {name} was not signed with this key", **error_details
            )
        if content["versao"] != name:
            raise IntegrityError(
                f"the manifest of {name} belongs to {content['versao']}",
                **error_details,
            )
        manifests.verify_files(folder, content)
        if content["controle_da_chave"] != keys.encryption.sign(_KEY_CHECK):
            raise IntegrityError(
                f"{name} was encrypted with another key", motivo=COPY_UNREADABLE
            )
        return cls(folder, content, manifest_digest)

    @property
    def name(self) -> str:
        """The version's name, such as ``v0001``."""
        return self.facts["versao"]

    def rows(self) -> DataFrame:
        """Read the published rows."""
        return read_table(self.folder, PUBLISHED)

    def source_orders(self, keys: Keys) -> DataFrame:
        """Read and decrypt the version's source orders. They contain restricted values."""
        return decrypt_blocks(
            read_table(self.folder, SOURCE_COPY), keys.encryption, ORDERS
        )

    def require_source(self, keys: Keys) -> None:
        """Raise unless the full source copy decrypts and matches its signed digest. Writes nothing."""
        if not can_decrypt(read_table(self.folder, SOURCE_COPY), keys.encryption):
            raise IntegrityError(
                f"the copy in {self.name} is unreadable", motivo=COPY_UNREADABLE
            )
        mac_sum = compute_table_hex_sums(self.source_orders(keys), _row_mac(keys))
        if _source_digest(mac_sum, keys) != self.facts["impressao_origem"]:
            raise IntegrityError(
                f"the copy in {self.name} holds other rows", motivo=SOURCE_MISMATCH
            )

    def reconcile(self, keys: Keys) -> DataFrame:
        """Compare the published rows with rows recomputed from the source copy."""
        expected_df = build_published_rows(self.source_orders(keys), keys.pseudonym)
        return summarize_diff(self.name, expected_df, self.rows(), ["pedido_id"])

    def alert_percent(self) -> float:
        """Return the volume alert threshold from the policy stored with this version."""
        return (self.folder / POLICY_FILE).read_json()[ALERT_FIELD]


def sign_manifest(content: dict[str, Any], key: SecretKey) -> dict[str, Any]:
    """Return the manifest content together with its HMAC signature."""
    return {"conteudo": content, "hmac_sha256": key.sign(to_canonical_json(content))}


def indicators() -> list[Column]:
    """Return aggregate expressions for the published order count and the three amount totals."""
    return [count("pedido_id").alias("pedidos_concluidos"), *sum_columns(*AMOUNTS)]


def _row_mac(keys: Keys) -> Column:
    return keys.encryption.hmac(row_to_json(ORDERS.columns))


def _source_digest(mac_sum: str, keys: Keys) -> str:
    """Return an order-independent digest of the plaintext rows, keyed to prevent guessing attacks."""
    return keys.signing.sign(mac_sum.encode())
