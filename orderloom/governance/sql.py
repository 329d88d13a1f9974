"""Reference DuckDB SQL queries that tests use to validate the governance jobs' output."""

from orderloom.functions.sql import (
    build_reconciliation_sql,
    hmac,
    is_date,
    trim_whitespace,
)

# Public dummy keys used by these queries. The jobs never read them.
SAMPLE_KEYS = {
    "signing": "test-signing-key",
    "pseudonym": "test-pseudonym-key",
    "next_pseudonym": "test-pseudonym-key-2",
}

_ORDER_COLUMNS = [
    "pedido_id",
    "data_venda",
    "cliente_simulado",
    "contato_simulado",
    "categoria",
    "quantidade",
    "preco_centavos",
    "custo_unitario_centavos",
    "desconto_centavos",
    "status",
]

_CLIENT_PATTERN = "DEMO_ENTIDADE_[0-9]{3,}"
_CONTACT_PATTERN = r"demo_[0-9]{3,}@example\.invalid"
_FILES = [
    "dados.csv",
    "origem.csv.enc",
    "esquema.json",
    "catalogo.json",
    "politicas.json",
    "consulta.sql",
]

_RULES = f"""
    concat_ws(';',
        CASE WHEN {" OR ".join(f"{c} IS NULL" for c in _ORDER_COLUMNS)} THEN 'valor_ausente' END,
        CASE WHEN pedido_id <= 0 THEN 'chave_invalida' END,
        CASE WHEN quantidade < 1 OR quantidade > 100000 THEN 'quantidade_invalida' END,
        CASE WHEN least(preco_centavos, custo_unitario_centavos, desconto_centavos) < 0
               OR greatest(preco_centavos, custo_unitario_centavos, desconto_centavos) > 1e9
             THEN 'valor_fora_da_faixa' END,
        CASE WHEN desconto_centavos > quantidade::hugeint * preco_centavos
             THEN 'desconto_invalido' END,
        CASE WHEN data_venda IS NOT NULL AND NOT {is_date("data_venda")} THEN 'data_invalida' END,
        CASE WHEN status NOT IN ('concluido', 'pendente', 'cancelado') THEN 'status_invalido' END,
        CASE WHEN {trim_whitespace("categoria")} = '' THEN 'categoria_vazia' END,
        CASE WHEN NOT regexp_full_match(cliente_simulado, '{_CLIENT_PATTERN}') THEN 'cliente_invalido' END,
        CASE WHEN NOT regexp_full_match(contato_simulado, '{_CONTACT_PATTERN}') THEN 'contato_invalido' END)
"""

_AMOUNT_SUMS = """
    coalesce(sum(faturamento_centavos), 0)::bigint AS faturamento_centavos,
    coalesce(sum(custo_total_centavos), 0)::bigint AS custo_total_centavos,
    coalesce(sum(lucro_bruto_centavos), 0)::bigint AS lucro_bruto_centavos
"""


def _published_rows_sql(orders_table: str) -> str:
    return f"""
        SELECT pedido_id, try_cast(data_venda AS date) AS data_venda,
            {hmac("cliente_simulado", SAMPLE_KEYS["pseudonym"])} AS cliente_pseudo,
            lower({trim_whitespace("categoria")}) AS categoria, quantidade,
            quantidade * preco_centavos - desconto_centavos AS faturamento_centavos,
            quantidade * custo_unitario_centavos AS custo_total_centavos,
            faturamento_centavos - custo_total_centavos AS lucro_bruto_centavos
        FROM {orders_table} WHERE status = 'concluido' AND {_RULES} = ''
    """


def _json_object_sql(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


def _json_string_sql(document: str, path: str) -> str:
    return f"if(json_type({document}, '$.{path}') = 'VARCHAR', {document} ->> '$.{path}', NULL)"


def _change_aggregates_sql(threshold: str) -> str:
    """Build the change aggregates for two versions, aliased ``a`` and ``b`` and joined on order ID."""
    return f"""
        count(b.pedido_id) FILTER (a.pedido_id IS NULL) AS adicionados,
        count(a.pedido_id) FILTER (b.pedido_id IS NULL) AS removidos,
        count(*) FILTER (a.pedido_id = b.pedido_id AND a != b) AS alterados,
        sum(coalesce(b.faturamento_centavos, 0) - coalesce(a.faturamento_centavos, 0))::bigint
            AS delta_faturamento_centavos,
        100 * (adicionados - removidos) / nullif(count(a.pedido_id), 0)
            AS variacao_linhas_percentual,
        coalesce(abs(variacao_linhas_percentual) > {threshold}, false) AS alerta_volume
    """


INVALID_ORDERS = f"SELECT pedido_id, {_RULES} AS regras FROM pedidos WHERE regras != ''"

_JANUARY = f"""
    january AS (FROM pedidos WHERE data_venda BETWEEN '2026-01-01' AND '2026-01-31'),
    verdict AS (SELECT count(*) = 0 AS accepted FROM january WHERE {_RULES} != '')
"""

PUBLISHED_JANUARY = f"""
    WITH {_JANUARY}
    SELECT pedido_id, 'v0001' AS versao, * EXCLUDE (pedido_id)
    FROM ({_published_rows_sql("january")}) WHERE (SELECT accepted FROM verdict)
"""

VERSION_RECONCILIATION = f"""
    WITH {_JANUARY} {build_reconciliation_sql("v0001", _published_rows_sql("january"))} HAVING (SELECT accepted FROM verdict)
"""

PUBLICATION_TRAIL = f"""
    WITH {_JANUARY},
    totals AS (
        SELECT count(*) AS pedidos_concluidos, {_AMOUNT_SUMS} FROM ({_published_rows_sql("january")})
    ),
    calls AS (
        SELECT seq::bigint AS seq, perfil, acao, CASE WHEN seq = 5 THEN 'negado'
            WHEN seq = 1 OR (SELECT accepted FROM verdict) THEN 'sucesso' ELSE 'falha' END AS status
        FROM (
            VALUES (1, 'bootstrap', 'inicializar'), (2, 'admin', 'publicar'),
                (3, 'admin', 'verificar'), (4, 'admin', 'consultar'),
                (5, 'analista', 'publicar'), (6, 'analista', 'consultar')
        ) AS made(seq, perfil, acao)
    )
    SELECT calls.*, if(seq > 1 AND status = 'sucesso', 'v0001', NULL) AS versao, totals.*
    FROM calls LEFT JOIN totals ON acao = 'consultar' AND status = 'sucesso'
"""

MONTHLY_PUBLICATIONS = f"""
    WITH months AS (
        SELECT first_day::date AS first_day
        FROM generate_series(DATE '2025-10-01', DATE '2026-04-01', INTERVAL 1 MONTH) t(first_day)
    ),
    counted AS (
        SELECT strftime(first_day, '%Y-%m') AS mes, count(pedido_id) AS linhas_origem,
            count(pedido_id) FILTER ({_RULES} != '') AS invalidas, invalidas = 0 AS sound,
            count(*) FILTER (status = 'concluido') AS completed,
            sum(quantidade::hugeint * preco_centavos - desconto_centavos)
                FILTER (status = 'concluido') AS revenue
        FROM months LEFT JOIN pedidos
            ON data_venda BETWEEN first_day::varchar AND last_day(first_day)::varchar
        GROUP BY 1
    )
    SELECT mes, linhas_origem, invalidas,
        if(sound, printf('v%04d', count(*) FILTER (sound) OVER (ORDER BY mes)), NULL) AS versao,
        if(sound, completed, NULL) AS linhas_publicadas,
        if(sound, coalesce(revenue, 0), NULL)::bigint AS faturamento_centavos
    FROM counted
"""

ORDERS_AFTER_BATCHES = f"""
    SELECT {", ".join(_ORDER_COLUMNS)}, lote
    FROM (
        FROM pedidos UNION ALL BY NAME
        (FROM pedidos_lotes QUALIFY entrega = min(entrega) OVER (PARTITION BY lote))
    )
    QUALIFY row_number() OVER (PARTITION BY pedido_id ORDER BY linha DESC NULLS LAST) = 1
"""

_TWO_VERSIONS = f"""
    changed_orders AS ({ORDERS_AFTER_BATCHES}),
    earlier AS MATERIALIZED ({_published_rows_sql("pedidos")}),
    later AS MATERIALIZED ({_published_rows_sql("changed_orders")})
"""

CHANGED_ORDERS = f"""
    WITH {_TWO_VERSIONS}
    SELECT pedido_id, CASE WHEN a.pedido_id IS NULL THEN 'adicionado'
            WHEN b.pedido_id IS NULL THEN 'removido' WHEN a != b THEN 'alterado' END AS mudanca,
        a.faturamento_centavos AS faturamento_antes, b.faturamento_centavos AS faturamento_depois
    FROM earlier a FULL JOIN later b USING (pedido_id) WHERE mudanca IS NOT NULL
"""

CHANGES_BY_MONTH = f"""
    WITH {_TWO_VERSIONS},
    a AS (SELECT *, unnest(['total', strftime(data_venda, '%Y-%m')]) AS periodo FROM earlier),
    b AS (SELECT *, unnest(['total', strftime(data_venda, '%Y-%m')]) AS periodo FROM later)
    SELECT periodo, count(a.pedido_id) AS linhas_de, count(b.pedido_id) AS linhas_para,
        {_change_aggregates_sql("30")}
    FROM a FULL JOIN b USING (periodo, pedido_id)
    FULL JOIN (SELECT 'total' AS periodo) USING (periodo)
    GROUP BY periodo
"""

RESTORE_STEPS = f"""
    WITH {_TWO_VERSIONS},
    contents AS (
        SELECT true AS is_first, count(*) AS linhas, {_AMOUNT_SUMS} FROM earlier
        UNION ALL SELECT false, count(*), {_AMOUNT_SUMS} FROM later
    )
    SELECT passo, if(passo = 5, 'falha', 'sucesso') AS status, ativa, versoes,
        if(passo = 1, (SELECT count(*) FROM pedidos), (SELECT count(*) FROM changed_orders))
            AS pedidos_origem,
        linhas, faturamento_centavos
    FROM (
        VALUES (1, 'v0001', 1), (2, 'v0001', 1), (3, 'v0002', 2), (4, 'v0001', 2), (5, 'v0001', 2),
            (6, 'v0003', 3)
    ) AS steps(passo, ativa, versoes)
    JOIN contents ON is_first = (ativa = 'v0001')
"""

CLIENT_TOTALS = f"""
    SELECT {hmac("cliente_simulado", SAMPLE_KEYS["pseudonym"])} AS cliente_pseudo,
        {hmac("cliente_simulado", SAMPLE_KEYS["next_pseudonym"])} AS pseudo_outra_chave,
        count(*) AS pedidos,
        sum(quantidade * preco_centavos - desconto_centavos)::bigint AS faturamento_centavos
    FROM pedidos WHERE status = 'concluido' AND {_RULES} = '' GROUP BY cliente_simulado
"""

LEAKS = f"""
    SELECT origem, caminho, len(regexp_extract_all(conteudo, '{_CLIENT_PATTERN}')) AS identificadores,
        len(regexp_extract_all(conteudo, '{_CONTACT_PATTERN}')) AS contatos
    FROM (
        SELECT 'arquivo' AS origem, concat_ws('/', pasta_id, versao, nome) AS caminho, conteudo
        FROM arquivos_versao
        UNION ALL SELECT 'auditoria', seq::varchar, payload FROM auditoria
    )
    WHERE identificadores + contatos > 0
"""

_DOCUMENTS = f"""
    texts AS (
        SELECT pasta_id, versao, map(list(nome), list(sha256(conteudo))) AS digests,
            max(conteudo) FILTER (nome = 'manifesto.json') AS manifest_text,
            max(conteudo) FILTER (nome = 'catalogo.json') AS catalog_text,
            max(conteudo) FILTER (nome = 'esquema.json') AS schema_text,
            max(conteudo) FILTER (nome = 'politicas.json') AS policy_text,
            max(conteudo) FILTER (nome = 'dados.csv') AS data_text
        FROM arquivos_versao GROUP BY 1, 2
    ),
    documents AS MATERIALIZED (
        SELECT *, {_json_object_sql("manifest_text")} AS manifest, {_json_object_sql("catalog_text")} AS catalogo,
            {_json_object_sql("schema_text")} AS esquema,
            try_cast((({_json_object_sql("policy_text")}) -> 'alerta_variacao_volume_percentual')::varchar
                AS double) AS limite_alerta
        FROM texts
    )
"""


def _sorted_json_sql(document: str, key: str, value: str) -> str:
    fields = f"[to_json({key}) || ':' || {value} FOR {key} IN list_sort(json_keys({document}))]"
    return f"('{{' || array_to_string({fields}, ',') || '}}')"


_FIELD = "json_extract(manifest, '/conteudo/' || field)"
_SORTED_FIELD = _sorted_json_sql(
    _FIELD, "entry", f"json_extract({_FIELD}, '/' || entry)"
)
_SIGNED_TEXT = _sorted_json_sql(
    "json_extract(manifest, '/conteudo')",
    "field",
    f"if(json_type({_FIELD}) = 'OBJECT', {_SORTED_FIELD}, {_FIELD}::varchar)",
)

_VERIFICATION_CTES = f"""
    {_DOCUMENTS},
    examined AS (
        SELECT *, CASE
                WHEN manifest_text IS NULL THEN 'sem_manifesto'
                WHEN NOT coalesce(json_keys(manifest) @> ['conteudo', 'hmac_sha256'], false)
                    THEN 'manifesto_ilegivel'
                WHEN {hmac(_SIGNED_TEXT, SAMPLE_KEYS["signing"])}
                    IS DISTINCT FROM {_json_string_sql("manifest", "hmac_sha256")} THEN 'hmac_invalido'
                WHEN {_json_string_sql("manifest", "conteudo.versao")} IS DISTINCT FROM versao
                  OR list_sort(json_keys(manifest, '$.conteudo.arquivos_sha256'))
                    IS DISTINCT FROM list_sort({_FILES}) THEN 'contrato_invalido' END AS fault,
            len([f FOR f IN {_FILES} IF digests[f] IS NULL]) AS missing,
            len([f FOR f IN {_FILES}
                IF digests[f] != json_extract_string(manifest, '/conteudo/arquivos_sha256/' || f)])
                AS altered,
            len([f FOR f IN map_keys(digests) IF f != 'manifesto.json' AND f NOT IN {_FILES}])
                AS unnamed
        FROM documents
    ),
    verdicts AS MATERIALIZED (
        SELECT *, coalesce(fault, CASE WHEN missing > 0 THEN 'arquivo_ausente'
            WHEN altered > 0 THEN 'arquivo_alterado' ELSE 'OK' END) AS situacao
        FROM examined
    )
"""

_ARCHIVED_ORDERS = rf"""
    {_VERIFICATION_CTES},
    lines AS MATERIALIZED (
        SELECT pasta_id, versao, string_split(line, ',') AS fields
        FROM (
            SELECT pasta_id, versao, unnest(regexp_split_to_array(data_text, '\r?\n')[2:]) AS line
            FROM verdicts WHERE situacao = 'OK'
        )
        WHERE line != ''
    ),
    archived AS (
        SELECT *, fields[1]::bigint AS pedido_id, fields[-3]::bigint AS faturamento_centavos,
            fields[-2]::bigint AS custo_total_centavos, fields[-1]::bigint AS lucro_bruto_centavos
        FROM lines
    ),
    figures AS (
        SELECT pasta_id, versao, count(pedido_id) AS pedidos_concluidos, {_AMOUNT_SUMS}
        FROM verdicts LEFT JOIN archived USING (pasta_id, versao)
        WHERE situacao = 'OK' GROUP BY 1, 2
    )
"""

VERSION_VERIFICATION = f"""
    WITH {_VERIFICATION_CTES}
    SELECT pasta_id, versao, situacao, if(fault IS NULL, missing, NULL)::int AS ausentes,
        if(fault IS NULL, altered, NULL)::int AS alterados,
        if(fault IS NULL, unnamed, NULL)::int AS extras
    FROM verdicts
"""

VERSION_INDICATORS = f"WITH {_ARCHIVED_ORDERS} FROM figures"

VERSION_CATALOG = f"""
    WITH {_DOCUMENTS}
    SELECT pasta_id, versao, {_json_string_sql("catalogo", "dataset")} AS dataset,
        {_json_string_sql("catalogo", "dono_do_dado")} AS dono_do_dado,
        {_json_string_sql("catalogo", "classificacao_publicacao")} AS classificacao_publicacao,
        {_json_string_sql("esquema", "versao")} AS versao_esquema, {_json_string_sql("esquema", "chave")} AS chave,
        if(json_type(esquema, '$.colunas_publicadas') = 'ARRAY',
            json_array_length(esquema, '$.colunas_publicadas'), NULL)::int AS colunas_publicadas,
        limite_alerta
    FROM documents
"""

CONSECUTIVE_VERSION_CHANGES = f"""
    WITH {_ARCHIVED_ORDERS},
    neighbours AS (
        SELECT pasta_id, versao AS para, limite_alerta,
            lag(versao) OVER (PARTITION BY pasta_id ORDER BY versao) AS de
        FROM verdicts WHERE situacao = 'OK' QUALIFY de IS NOT NULL
    ),
    a AS (
        SELECT para, o.* EXCLUDE (versao)
        FROM neighbours n JOIN archived o ON (o.pasta_id = n.pasta_id AND versao = de)
    ),
    b AS (SELECT versao AS para, * EXCLUDE (versao) FROM archived)
    SELECT pasta_id, para, de, {_change_aggregates_sql("limite_alerta")}
    FROM a FULL JOIN b USING (pasta_id, para, pedido_id)
    RIGHT JOIN neighbours USING (pasta_id, para)
    GROUP BY pasta_id, para, de, limite_alerta
"""

REQUESTS_WITH_DECISIONS = """
    SELECT DISTINCT solicitacao_id, pasta_id, enviada_utc, versao, acao,
        if(r.perfil IN ('admin', 'engenheiro', 'analista', 'auditor'), r.perfil, 'nao_autenticado')
            AS perfil,
        if(CASE WHEN acao IN ('listar', 'verificar', 'catalogo')
                    THEN r.perfil IN ('admin', 'engenheiro', 'analista', 'auditor')
                WHEN acao = 'consultar' THEN r.perfil IN ('admin', 'engenheiro', 'analista')
                WHEN acao = 'comparar' THEN r.perfil IN ('admin', 'engenheiro', 'auditor')
                WHEN acao = 'auditoria' THEN r.perfil IN ('admin', 'auditor')
                WHEN acao IN ('publicar', 'simular-lote') THEN r.perfil IN ('admin', 'engenheiro')
                WHEN acao = 'restaurar' THEN r.perfil = 'admin' END, 'sucesso', 'negado') AS status
    FROM solicitacoes r
"""

ACCESS_DECISIONS = (
    f"SELECT solicitacao_id, perfil, acao, status FROM ({REQUESTS_WITH_DECISIONS})"
)

_RESTORES = f"""
    decided AS ({REQUESTS_WITH_DECISIONS}),
    restores AS (
        SELECT pasta_id, solicitacao_id, versao FROM decided JOIN verdicts USING (pasta_id, versao)
        WHERE acao = 'restaurar' AND status = 'sucesso' AND situacao = 'OK'
            AND regexp_full_match(versao, 'v[0-9]{{4}}')
    )
"""

REQUEST_RESPONSES = f"""
    WITH {_VERIFICATION_CTES}, {_RESTORES},
    aimed AS (
        SELECT d.*, if(acao = 'restaurar', d.versao, coalesce(d.versao, r.versao, newest)) AS target
        FROM decided d
        ASOF LEFT JOIN restores r ON d.pasta_id = r.pasta_id AND d.solicitacao_id > r.solicitacao_id
        LEFT JOIN (SELECT pasta_id, max(versao) AS newest FROM verdicts GROUP BY 1) n
            ON n.pasta_id = d.pasta_id
        WHERE acao IN ('consultar', 'verificar', 'restaurar')
    ),
    judged AS (
        SELECT a.*, CASE WHEN status = 'negado' THEN NULL
            WHEN target IS NULL OR NOT regexp_full_match(target, 'v[0-9]{{4}}')
                THEN 'versao_invalida'
            WHEN situacao IS NULL THEN 'versao_inexistente'
            WHEN situacao != 'OK' THEN 'integridade' END AS motivo
        FROM aimed a LEFT JOIN verdicts v ON v.pasta_id = a.pasta_id AND v.versao = target
    )
    SELECT solicitacao_id, pasta_id, acao, if(motivo IS NULL, status, 'falha') AS status, motivo,
        if(motivo IS NULL AND judged.status = 'sucesso', target, NULL) AS versao_usada
    FROM judged
"""

VERSION_LIST = f"""
    WITH {_ARCHIVED_ORDERS}, {_RESTORES},
    last_restores AS (
        SELECT pasta_id, arg_max(versao, solicitacao_id) AS restored FROM restores GROUP BY 1
    )
    SELECT pasta_id, versao,
        versao = coalesce(restored, max(versao) OVER (PARTITION BY pasta_id)) AS ativa,
        situacao = 'OK' AS integra,
        if(situacao = 'OK', {_json_string_sql("manifest", "conteudo.criada_utc")}, NULL) AS criada_utc,
        pedidos_concluidos AS linhas, faturamento_centavos
    FROM verdicts LEFT JOIN figures USING (pasta_id, versao)
    LEFT JOIN last_restores USING (pasta_id)
"""

_RECORDS = f"records AS MATERIALIZED (SELECT *, {_json_object_sql('payload')} AS document FROM auditoria)"

CHAIN_VIOLATIONS = f"""
    WITH {_RECORDS}
    SELECT seq, seq != lag(seq, 1, 0) OVER chain + 1 AS seq_quebrada,
        anterior != lag(assinatura, 1, repeat('0', 64)) OVER chain AS elo_quebrado,
        assinatura != {hmac("anterior || payload", SAMPLE_KEYS["signing"])} AS assinatura_invalida,
        try_cast((document -> 'seq')::varchar AS double) IS DISTINCT FROM seq AS seq_interna_errada
    FROM records WINDOW chain AS (ORDER BY seq)
    QUALIFY seq_quebrada OR elo_quebrado OR assinatura_invalida OR seq_interna_errada
"""

TRUSTED_RECORDS = f"""
    WITH {_RECORDS}
    SELECT seq, {_json_string_sql("document", "utc")} AS utc, {_json_string_sql("document", "perfil")} AS perfil,
        {_json_string_sql("document", "acao")} AS acao, {_json_string_sql("document", "status")} AS status,
        {_json_string_sql("document", "detalhes.versao")} AS versao,
        coalesce(seq < (SELECT min(seq) FROM ({CHAIN_VIOLATIONS})), true) AS confiavel
    FROM records
"""

AUDIT_OUTCOMES = f"""
    WITH {_RECORDS}
    SELECT coalesce({_json_string_sql("document", "perfil")}, 'ilegivel') AS perfil,
        coalesce({_json_string_sql("document", "acao")}, 'ilegivel') AS acao,
        coalesce({_json_string_sql("document", "status")}, 'ilegivel') AS status,
        count(*) AS registros, min(seq) AS primeira_seq, max(seq) AS ultima_seq
    FROM records GROUP BY 1, 2, 3
"""
