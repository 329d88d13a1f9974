"""Input table schemas. Monetary ``*_centavos`` columns hold integer cents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import SchemaMismatch


@dataclass(frozen=True)
class Table:
    """A table name and an ordered mapping of column names to Spark types."""

    name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The column names in order."""
        return list(self.types)

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def without(self, *columns: str) -> Table:
        """Return a copy of the table definition without the given columns."""
        return Table(
            self.name, {c: dtype for c, dtype in self.types.items() if c not in columns}
        )

    def require_columns(self, actual: Sequence[str]) -> None:
        """Raise ``SchemaMismatch`` unless the column names and their order match the schema."""
        if list(actual) != self.columns:
            raise SchemaMismatch(
                f"{self.name} must have columns {self.columns}, not {list(actual)}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to the declared types."""
        return df.selectExpr(
            [f"CAST({c} AS {dtype}) AS {c}" for c, dtype in self.types.items()]
        )

    def path_in(self, data_dir: str) -> str:
        """Return this table's Parquet path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this table from its Parquet path under ``data_dir``."""
        return self.read_path(spark, self.path_in(data_dir))

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or folder, validate its columns and cast to the declared types."""
        df = spark.read.parquet(path)
        self.require_columns(df.columns)
        return df if dict(df.dtypes) == self.types else self.conform(df)


# The product catalog.
PRODUCTS = Table(
    "produtos", {"produto_id": "bigint", "produto": "string", "categoria": "string"}
)

# Stored sales, with one product per sale.
SALES = Table(
    "vendas",
    {
        "venda_id": "bigint",
        "data_venda": "date",
        "produto_id": "bigint",
        "quantidade": "bigint",
        "preco_centavos": "bigint",
        "custo_centavos": "bigint",
        "desconto_centavos": "bigint",
        "status": "string",
    },
)

# Rows from delivered sales files, with their arrival sequence number and file name.
DELIVERED_SALES = Table(
    "vendas_recebidas", {"linha": "bigint", "arquivo": "string", **SALES.types}
)

# Order history as unvalidated strings. The label ``atrasou`` indicates a late delivery.
RAW_ORDERS = Table(
    "pedidos_brutos",
    {
        "pedido_id": "string",
        "data_pedido": "string",
        "valor_pedido": "string",
        "quantidade": "string",
        "distancia_km": "string",
        "canal": "string",
        "regiao": "string",
        "dias_entrega_real": "string",
        "atrasou": "string",
    },
)

# Unlabeled orders, whose outcome is not yet known.
NEW_ORDERS = Table(
    "pedidos_novos",
    {
        "pedido_id": "string",
        "data_pedido": "date",
        "valor_pedido": "double",
        "quantidade": "bigint",
        "distancia_km": "double",
        "canal": "string",
        "regiao": "string",
    },
)

# The append-only change log, with a full row image of an order for each ``event_seq``.
EVENTS = Table(
    "eventos",
    {
        "event_seq": "bigint",
        "pedido_id": "bigint",
        "data_venda": "string",
        "categoria": "string",
        "quantidade": "bigint",
        "preco_centavos": "bigint",
        "custo_centavos": "bigint",
        "desconto_centavos": "bigint",
        "status": "string",
        "alterado_em": "string",
    },
)

# The history of load runs.
RUNS = Table(
    "execucoes",
    {
        "run_id": "string",
        "inicio_utc": "timestamp",
        "fim_utc": "timestamp",
        "status": "string",
        "tentativas": "bigint",
        "eventos_lidos": "bigint",
        "pedidos_alterados": "bigint",
        "checkpoint_antes": "bigint",
        "checkpoint_depois": "bigint",
        "duracao_segundos": "double",
        "erro": "string",
    },
)

# Source orders for publishing. The customer and contact columns are restricted.
ORDERS = Table(
    "pedidos",
    {
        "pedido_id": "bigint",
        "data_venda": "string",
        "cliente_simulado": "string",
        "contato_simulado": "string",
        "categoria": "string",
        "quantidade": "bigint",
        "preco_centavos": "bigint",
        "custo_unitario_centavos": "bigint",
        "desconto_centavos": "bigint",
        "status": "string",
    },
)

# New and updated orders, with their arrival sequence number, delivery number and batch name.
ORDER_BATCHES = Table(
    "pedidos_lotes",
    {
        "linha": "bigint",
        "entrega": "bigint",
        "lote": "string",
        **ORDERS.types,
        "alterado_em": "string",
    },
)

# Files of archived versions: workspace, version, file name and full content.
ARCHIVED_FILES = Table(
    "arquivos_versao",
    {"pasta_id": "bigint", "versao": "string", "nome": "string", "conteudo": "string"},
)

# Workspace requests in arrival order. A null version means the active version.
REQUESTS = Table(
    "solicitacoes",
    {
        "solicitacao_id": "bigint",
        "pasta_id": "bigint",
        "enviada_utc": "timestamp",
        "perfil": "string",
        "acao": "string",
        "versao": "string",
    },
)

# A signature-chained audit log. ``anterior`` holds the previous record's signature.
AUDIT_RECORDS = Table(
    "auditoria",
    {
        "seq": "bigint",
        "payload": "string",
        "anterior": "string",
        "assinatura": "string",
    },
)
