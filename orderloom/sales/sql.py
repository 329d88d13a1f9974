"""DuckDB reference queries that the tests use to verify the output of the sales jobs."""

from orderloom.functions.sql import build_reconciliation_sql

_INVALID_AMOUNTS = """
    quantidade <= 0 OR preco_centavos < 0 OR custo_centavos < 0 OR desconto_centavos < 0
    OR desconto_centavos > quantidade::hugeint * preco_centavos
"""

_REVENUE = "quantidade * preco_centavos - desconto_centavos"

AMOUNT_SUMS = f"""
    coalesce(sum({_REVENUE}), 0)::bigint AS faturamento_centavos,
    coalesce(sum(quantidade * custo_centavos), 0)::bigint AS custo_total_centavos,
    coalesce(sum({_REVENUE} - quantidade * custo_centavos), 0)::bigint AS lucro_bruto_centavos
"""

_METRICS = f"count(*) AS vendas, coalesce(sum(quantidade), 0)::bigint AS unidades, {AMOUNT_SUMS}"

_QUARTER_JOIN_FILTER = """
    JOIN produtos USING (produto_id)
    WHERE status = 'concluida' AND data_venda BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
"""

_VALIDATED_LINES_CTE = """
    checked AS (
        SELECT *, concat_ws(';',
            CASE WHEN venda_id IS NULL OR data_venda IS NULL OR produto_id IS NULL
                   OR quantidade IS NULL OR preco_centavos IS NULL OR custo_centavos IS NULL
                   OR desconto_centavos IS NULL OR status IS NULL THEN 'valor_ausente' END,
            CASE WHEN produto_id IS NOT NULL AND produto_id NOT IN (SELECT produto_id FROM produtos)
                 THEN 'produto_inexistente' END,
            CASE WHEN quantidade <= 0 THEN 'quantidade_invalida' END,
            CASE WHEN preco_centavos < 0 THEN 'preco_negativo' END,
            CASE WHEN custo_centavos < 0 THEN 'custo_negativo' END,
            CASE WHEN desconto_centavos < 0 THEN 'desconto_negativo' END,
            CASE WHEN desconto_centavos > quantidade::hugeint * preco_centavos
                 THEN 'desconto_excessivo' END,
            CASE WHEN status NOT IN ('concluida', 'cancelada', 'pendente')
                 THEN 'status_invalido' END) AS regras
        FROM vendas_recebidas
    )
"""

LOAD_CTES = f"""
    {_VALIDATED_LINES_CTE},
    judged AS (
        SELECT *, bool_and(regras = '') OVER (PARTITION BY arquivo) AS aceito,
            venda_id IN (SELECT venda_id FROM vendas) AS known
        FROM checked
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY aceito, venda_id ORDER BY linha) AS place
        FROM judged
    ),
    loaded AS (
        SELECT *, NULL::varchar AS arquivo FROM vendas
        UNION ALL
        SELECT venda_id, data_venda, produto_id, quantidade, preco_centavos, custo_centavos,
            desconto_centavos, status, arquivo
        FROM ranked WHERE aceito AND NOT known AND place = 1
    )
"""

PERIOD_EXTRACT = f"""
    WITH chosen AS (SELECT * FROM vendas {_QUARTER_JOIN_FILTER})
    SELECT venda_id, data_venda, produto, categoria, quantidade, preco_centavos, custo_centavos,
        desconto_centavos
    FROM chosen WHERE NOT EXISTS (SELECT 1 FROM chosen WHERE {_INVALID_AMOUNTS})
"""

EXTRACT_INDICATORS = f"""
    WITH totals AS (
        SELECT {_METRICS} FROM vendas {_QUARTER_JOIN_FILTER} HAVING count(*) FILTER ({_INVALID_AMOUNTS}) = 0
    )
    SELECT *,
        round_even(faturamento_centavos / nullif(vendas, 0), 0) / 100 AS ticket_medio_reais,
        round_even(1e4 * lucro_bruto_centavos / nullif(faturamento_centavos, 0), 0) / 100
            AS margem_bruta_percentual
    FROM totals
"""

REPORT_LEVELS = f"""
    WITH {LOAD_CTES},
    chosen AS (SELECT * FROM loaded {_QUARTER_JOIN_FILTER}),
    levels AS (
        SELECT 'total' AS nivel, 'total' AS grupo, {_METRICS} FROM chosen
        UNION ALL SELECT 'categoria', categoria, {_METRICS} FROM chosen GROUP BY 2
        UNION ALL SELECT 'mes', strftime(data_venda, '%Y-%m'), {_METRICS} FROM chosen GROUP BY 2
    )
    SELECT * FROM levels WHERE NOT EXISTS (SELECT 1 FROM chosen WHERE {_INVALID_AMOUNTS})
"""

CATEGORY_SUMMARY = f"""
    SELECT *, 1e2 * lucro_bruto_centavos / nullif(faturamento_centavos, 0)
        AS margem_bruta_percentual
    FROM (SELECT categoria, {AMOUNT_SUMS} FROM vendas {_QUARTER_JOIN_FILTER} GROUP BY 1)
"""

MONTH_SUMMARY = f"""
    SELECT *, (faturamento_centavos::decimal(20, 0) * 0.01)::decimal(20, 2) AS faturamento_reais
    FROM (
        SELECT strftime(data_venda, '%Y-%m') AS mes, {AMOUNT_SUMS}
        FROM vendas {_QUARTER_JOIN_FILTER} GROUP BY 1
    )
"""

RECONCILIATION_REPORT = f"""
    FROM (
        {build_reconciliation_sql("vendas_extraidas", PERIOD_EXTRACT)}
        UNION ALL {build_reconciliation_sql("resumo_categoria", CATEGORY_SUMMARY)}
        UNION ALL {build_reconciliation_sql("resumo_mensal", MONTH_SUMMARY)}
    )
    WHERE NOT EXISTS (SELECT 1 FROM vendas {_QUARTER_JOIN_FILTER} AND ({_INVALID_AMOUNTS}))
"""

PERIOD_METRICS = f"""
    WITH periods(inicio, fim) AS (
        VALUES (DATE '2026-01-01', DATE '2026-03-31'), (DATE '2026-01-01', DATE '2026-01-31'),
            (DATE '2026-02-01', DATE '2026-02-28'), (DATE '2026-01-05', DATE '2026-01-15'),
            (DATE '2027-01-01', DATE '2027-01-31'), (DATE '2026-03-31', DATE '2026-01-01')
    ),
    completed AS (SELECT * FROM vendas JOIN produtos USING (produto_id) WHERE status = 'concluida')
    SELECT inicio, fim, inicio <= fim AS aceito,
        if(inicio <= fim, count(venda_id), NULL) AS vendas,
        if(inicio <= fim, coalesce(sum(quantidade), 0), NULL)::bigint AS unidades,
        if(inicio <= fim, coalesce(sum({_REVENUE}), 0), NULL)::bigint AS faturamento_centavos,
        sum({_REVENUE}) / count(venda_id) / 100 AS ticket_medio_reais
    FROM periods LEFT JOIN completed ON data_venda BETWEEN inicio AND fim
    GROUP BY inicio, fim
"""

KEY_BATCHES = f"""
    SELECT (place + 3) // 4 AS lote, count(*) AS vendas, max(place) AS acumulado,
        min(venda_id) AS primeiro_id, max(venda_id) AS ultimo_id
    FROM (SELECT venda_id, row_number() OVER (ORDER BY venda_id) AS place FROM vendas {_QUARTER_JOIN_FILTER})
    GROUP BY 1
"""

MONTH_FINGERPRINTS = """
    SELECT strftime(data_venda, '%Y-%m') AS mes, count(*) AS linhas,
        sum(('0x' || sha256(concat_ws(',', venda_id, data_venda, produto_id, quantidade,
            preco_centavos, custo_centavos, desconto_centavos, status))[:15])::bigint)::varchar
            AS impressao
    FROM vendas GROUP BY 1
"""

DELIVERY_REPORT = f"""
    WITH {LOAD_CTES}
    SELECT arquivo, count(*) AS linhas, count(*) FILTER (regras != '') AS invalidas, aceito,
        count(*) FILTER (aceito AND NOT known AND place = 1) AS inseridas,
        count(*) FILTER (aceito AND known) AS ja_armazenadas,
        count(*) FILTER (aceito AND NOT known AND place > 1) AS repetidas
    FROM ranked GROUP BY arquivo, aceito
"""

INVALID_LINES = f"""
    WITH {_VALIDATED_LINES_CTE} SELECT linha, arquivo, venda_id, regras FROM checked WHERE regras != ''
"""

CONSTRAINT_VIOLATIONS = f"""
    WITH {_VALIDATED_LINES_CTE},
    violations AS (
        SELECT linha, arquivo, unnest(string_split(regras, ';')) AS restricao FROM checked
        UNION ALL
        SELECT linha, arquivo, 'venda_repetida' FROM checked WHERE venda_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY venda_id ORDER BY linha) > 1
    ),
    listed AS (
        SELECT unnest(['valor_ausente', 'venda_repetida', 'produto_inexistente',
            'quantidade_invalida', 'preco_negativo', 'custo_negativo', 'desconto_negativo',
            'desconto_excessivo', 'status_invalido']) AS restricao
    )
    SELECT restricao, count(linha) AS violacoes, count(DISTINCT arquivo) AS arquivos,
        min(linha) AS primeira_linha
    FROM listed LEFT JOIN violations USING (restricao) GROUP BY restricao
"""

ORPHAN_LINES = """
    SELECT linha, arquivo, venda_id, produto_id
    FROM vendas_recebidas ANTI JOIN produtos USING (produto_id) WHERE produto_id IS NOT NULL
"""

DUPLICATE_LINES = """
    WITH keyed AS (
        SELECT linha, venda_id, (data_venda, produto_id, quantidade, preco_centavos,
            custo_centavos, desconto_centavos, status) AS content
        FROM vendas_recebidas WHERE venda_id IS NOT NULL
    )
    SELECT linha, venda_id, row_number() OVER sale AS ocorrencia,
        first_value(linha) OVER sale AS primeira_linha,
        content IS NOT DISTINCT FROM first_value(content) OVER sale AS identica
    FROM keyed WINDOW sale AS (PARTITION BY venda_id ORDER BY linha) QUALIFY ocorrencia > 1
"""

ARRIVAL_ORDER = """
    WITH steps AS (
        SELECT *, lag(venda_id) OVER (PARTITION BY arquivo, venda_id IS NULL ORDER BY linha) AS was
        FROM vendas_recebidas
    )
    SELECT arquivo, count(venda_id) AS linhas, count(*) FILTER (venda_id < was) AS fora_de_ordem,
        count(*) FILTER (venda_id = was) AS iguais,
        min(linha) FILTER (venda_id <= was) AS primeira_falha,
        count(*) FILTER (venda_id <= was) = 0 AS crescente
    FROM steps GROUP BY arquivo
"""

_COMPARED_COLUMNS = [
    "data_venda",
    "produto_id",
    "quantidade",
    "preco_centavos",
    "custo_centavos",
    "desconto_centavos",
    "status",
]
_FINDING_CONDITIONS = {
    "so_armazenada": "d.venda_id IS NULL",
    "so_recebida": "s.venda_id IS NULL",
    "igual": " AND ".join(
        f"s.{c} IS NOT DISTINCT FROM d.{c}" for c in ["venda_id", *_COMPARED_COLUMNS]
    ),
    **{
        c: f"s.venda_id = d.venda_id AND s.{c} IS DISTINCT FROM d.{c}"
        for c in _COMPARED_COLUMNS
    },
}

STORED_SALES_RECONCILIATION = """
    WITH delivered AS (
        SELECT * FROM vendas_recebidas WHERE venda_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY venda_id ORDER BY linha) = 1
    )
""" + " UNION ALL ".join(
    f"""
    SELECT '{finding}' AS achado, count(*) AS vendas,
        min(coalesce(s.venda_id, d.venda_id)) AS primeiro_id
    FROM vendas s FULL JOIN delivered d ON s.venda_id = d.venda_id WHERE {condition}
    """ for finding, condition in _FINDING_CONDITIONS.items()
)
