"""Reference DuckDB SQL for the learning jobs, used by the tests to compute expected results."""

from orderloom.functions.sql import is_date, trim_whitespace

_NUMERIC_COLUMNS = ["valor_pedido", "quantidade", "distancia_km", "atrasou"]
_NUMERIC_FEATURES = [
    "valor_pedido",
    "quantidade",
    "distancia_km",
    "valor_por_item",
    "dia_semana",
]

# DuckDB has no Unicode compatibility decomposition (NFKD). Only full-width letters need it here.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_FULLWIDTH_LETTERS = "".join(chr(ord(letter) + 0xFEE0) for letter in _LETTERS)


def _normalize_text(text: str) -> str:
    halfwidth = f"translate({text}, '{_FULLWIDTH_LETTERS}', '{_LETTERS}')"
    normalized = rf"regexp_replace(strip_accents({halfwidth}), '\p{{Zs}}', ' ', 'g')"
    return f"nullif(lower({trim_whitespace(normalized)}), '')"


def _parse_number(text: str) -> str:
    pattern = r"(?i) *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *"
    return (
        f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS double), NULL)"
    )


def _numeric_rejection_reasons(column: str) -> str:
    return f"""
        if(n_{column} IS NULL AND lower(trim({column}, ' ')) NOT IN ('', 'nan'),
            '{column}_nao_numerico;', ''),
        if(isinf(n_{column}), '{column}_nao_finito;', '')
    """


_CLEANING_CTES = f"""
    parsed AS (
        SELECT *, count(*) OVER (PARTITION BY pedido_id) AS versions,
            {", ".join(f"{_parse_number(column)} AS n_{column}" for column in _NUMERIC_COLUMNS)}
        FROM (SELECT DISTINCT * FROM pedidos_brutos)
    ),
    screened AS MATERIALIZED (
        SELECT *, concat(
            if(versions > 1, 'id_conflitante;', ''),
            if(regexp_full_match(pedido_id, 'PED[0-9]+'), '', 'id_invalido;'),
            if({is_date("data_pedido")}, '', 'data_invalida;'),
            {", ".join(map(_numeric_rejection_reasons, _NUMERIC_COLUMNS))},
            if(n_quantidade >= 1 AND n_quantidade < 2 ** 63 AND n_quantidade = floor(n_quantidade),
                '', 'quantidade_invalida;'),
            if(n_valor_pedido <= 0, 'valor_invalido;', ''),
            if(n_distancia_km < 0, 'distancia_invalida;', ''),
            if(n_atrasou IN (0, 1), '', 'alvo_invalido;')) AS motivo
        FROM parsed
    ),
    clean AS MATERIALIZED (
        SELECT pedido_id, data_pedido::date AS data_pedido, n_valor_pedido AS valor_pedido,
            n_quantidade::bigint AS quantidade, n_distancia_km AS distancia_km,
            {_normalize_text("canal")} AS canal, {_normalize_text("regiao")} AS regiao, dias_entrega_real,
            n_atrasou::int AS atrasou
        FROM screened WHERE motivo = ''
    ),
    featured AS (
        SELECT *, valor_pedido / quantidade AS valor_por_item,
            (isodow(data_pedido) - 1)::int AS dia_semana
        FROM clean
    )
"""

_UNPIVOT_FEATURES = f"""
    unnest({_NUMERIC_FEATURES}) AS atributo,
    unnest([{", ".join(_NUMERIC_FEATURES)}]::double[]) AS valor
"""

_SPLIT_CTES = f"""
    {_CLEANING_CTES},
    cuts AS (
        SELECT list(DISTINCT data_pedido ORDER BY data_pedido) AS days,
            days[len(days) * 6 // 10 + 1] AS validation_cut,
            days[len(days) * 8 // 10 + 1] AS test_cut
        FROM clean
    ),
    dated AS (
        SELECT *, data_pedido + 7 AS rotulo_disponivel,
            (SELECT validation_cut FROM cuts) AS corte_validacao,
            (SELECT test_cut FROM cuts) AS corte_teste
        FROM featured
    ),
    assigned AS MATERIALIZED (
        SELECT *, CASE
            WHEN rotulo_disponivel < corte_validacao THEN 'treino'
            WHEN data_pedido >= corte_validacao AND rotulo_disponivel < corte_teste THEN 'validacao'
            WHEN data_pedido >= corte_teste THEN 'teste' ELSE 'embargo' END AS particao
        FROM dated
    ),
    split AS (
        FROM assigned WHERE (
            SELECT count(DISTINCT data_pedido) >= 60
                AND count(DISTINCT particao) FILTER (particao != 'embargo') = 3
                AND count(DISTINCT atrasou) FILTER (particao = 'treino') = 2
            FROM assigned
        )
    ),
    long_form AS (SELECT pedido_id, particao, {_UNPIVOT_FEATURES} FROM split WHERE particao != 'embargo')
"""

_FIT_CTES = f"""
    {_SPLIT_CTES},
    bounds AS (
        SELECT atributo, quantile_cont(valor, 0.01::double) AS limite_inferior,
            quantile_cont(valor, 0.99::double) AS limite_superior
        FROM long_form WHERE particao = 'treino' GROUP BY 1
        QUALIFY count(limite_inferior) OVER () = 5
    ),
    clipped AS (
        SELECT *, if(valor IS NULL, NULL, least(greatest(valor, limite_inferior), limite_superior))
            AS bounded
        FROM long_form JOIN bounds USING (atributo)
    ),
    medians AS (
        SELECT atributo, median(bounded) AS mediana
        FROM clipped WHERE particao = 'treino' GROUP BY 1
    ),
    treated AS (SELECT *, coalesce(bounded, mediana) AS filled FROM clipped NATURAL JOIN medians),
    scales AS (
        SELECT atributo, count(*) - count(valor) AS ausentes, limite_inferior, limite_superior,
            mediana, avg(filled) AS media, stddev_pop(filled) AS desvio,
            avg((valor IS NULL)::int) AS gap_mean, stddev_pop((valor IS NULL)::int) AS gap_spread
        FROM treated WHERE particao = 'treino' GROUP BY ALL
    )
"""

CLEAN_ORDERS = f"WITH {_CLEANING_CTES} FROM clean"

QUARANTINE = f"""
    WITH {_CLEANING_CTES}
    SELECT pedido_id, data_pedido, valor_pedido, quantidade, distancia_km, canal, regiao,
        dias_entrega_real, atrasou, motivo
    FROM screened WHERE motivo != ''
"""

QUALITY_REPORT = f"""
    WITH {_CLEANING_CTES}
    SELECT (SELECT count(*) FROM pedidos_brutos) AS linhas_brutas,
        (SELECT count(*) FROM pedidos_brutos) - (SELECT count(*) FROM screened)
            AS duplicatas_exatas_removidas,
        (SELECT count(*) FROM screened WHERE motivo != '') AS registros_rejeitados,
        count(*) AS linhas_validas,
        count(*) - count(valor_pedido) AS ausentes_valor_pedido,
        count(*) - count(quantidade) AS ausentes_quantidade,
        count(*) - count(distancia_km) AS ausentes_distancia_km,
        count(*) - count(canal) AS ausentes_canal,
        count(*) - count(regiao) AS ausentes_regiao
    FROM clean
"""

REASON_COUNTS = f"""
    WITH {_CLEANING_CTES}
    SELECT reason AS motivo, count(*) AS linhas,
        count(*) FILTER (reasons = reason || ';') AS unico_motivo
    FROM (SELECT motivo AS reasons, unnest(string_split(motivo, ';')) AS reason FROM screened)
    WHERE reason != '' GROUP BY reason
"""

DUPLICATE_IDS = """
    SELECT pedido_id, count(*) AS linhas, count(DISTINCT raw) AS versoes,
        linhas - versoes AS copias_exatas, versoes > 1 AS conflitante
    FROM pedidos_brutos raw WHERE pedido_id IS NOT NULL GROUP BY 1 HAVING linhas > 1
"""

CATEGORY_SPELLINGS = f"""
    WITH spellings AS (
        SELECT unnest(['canal', 'regiao']) AS coluna, unnest([canal, regiao]) AS grafia, is_new
        FROM (
            SELECT canal, regiao, false AS is_new FROM pedidos_brutos
            UNION ALL SELECT canal, regiao, true FROM pedidos_novos
        )
    )
    SELECT coluna, grafia, {_normalize_text("grafia")} AS categoria,
        count(*) FILTER (NOT is_new) AS linhas_historico, count(*) FILTER (is_new) AS linhas_novos
    FROM spellings WHERE grafia IS NOT NULL GROUP BY coluna, grafia
"""

FEATURES = f"""
    WITH {_CLEANING_CTES} SELECT pedido_id, {", ".join(_NUMERIC_FEATURES)}, canal, regiao FROM featured
"""

LATEST_ORDERS = f"""
    WITH {_CLEANING_CTES}
    SELECT pedido_id,
        (row_number() OVER (ORDER BY data_pedido DESC, pedido_id DESC))::int AS posicao,
        data_pedido, valor_pedido, quantidade, distancia_km, canal, regiao
    FROM clean QUALIFY posicao <= 5
"""

TEMPORAL_SPLIT = f"""
    WITH {_SPLIT_CTES} SELECT pedido_id, data_pedido, rotulo_disponivel, particao FROM split
"""

SPLIT_REPORT = f"""
    WITH {_SPLIT_CTES}
    SELECT particao, count(*) AS linhas, count(DISTINCT data_pedido) AS dias,
        sum(atrasou)::bigint AS atrasados, min(data_pedido) AS inicio, max(data_pedido) AS fim,
        corte_validacao, corte_teste
    FROM split GROUP BY ALL
"""

TRAIN_VALUES = f"""
    WITH {_SPLIT_CTES}
    SELECT atributo, list(valor ORDER BY valor) AS valores
    FROM long_form WHERE particao = 'treino' AND valor IS NOT NULL GROUP BY 1
"""

NUMERIC_SCALES = f"WITH {_FIT_CTES} SELECT * EXCLUDE (gap_mean, gap_spread) FROM scales"

CLIP_REPORT = f"""
    WITH {_FIT_CTES}
    SELECT particao, atributo, count(*) AS linhas, count(*) - count(valor) AS imputados,
        count(*) FILTER (valor < limite_inferior - 1e-9) AS abaixo,
        count(*) FILTER (valor > limite_superior + 1e-9) AS acima, avg(filled) AS media_tratada
    FROM treated GROUP BY 1, 2
"""

CATEGORY_VOCABULARY = f"""
    WITH {_SPLIT_CTES},
    counted AS (
        SELECT coluna, coalesce(found, 'desconhecido') AS categoria,
            count(*) FILTER (particao = 'treino') AS linhas_treino,
            count(*) FILTER (particao = 'validacao') AS linhas_validacao,
            count(*) FILTER (particao = 'teste') AS linhas_teste
        FROM (
            SELECT particao, unnest(['canal', 'regiao']) AS coluna, unnest([canal, regiao]) AS found
            FROM split WHERE particao != 'embargo'
        )
        GROUP BY 1, 2
    )
    SELECT coluna, categoria, if(linhas_treino > 0,
            row_number() OVER (PARTITION BY coluna, linhas_treino > 0 ORDER BY categoria) - 1,
            NULL)::int AS posicao,
        linhas_treino, linhas_validacao, linhas_teste
    FROM counted
"""

BASELINE_ACCURACY = f"""
    WITH {_SPLIT_CTES},
    guessed AS (
        SELECT *, avg(atrasou) FILTER (particao = 'treino') OVER () AS probabilidade,
            (probabilidade >= 0.5)::int AS previsao
        FROM split WHERE particao != 'embargo'
    )
    SELECT particao, probabilidade, previsao, count(*) AS linhas,
        sum(atrasou)::bigint AS atrasados_reais, avg((atrasou = previsao)::int) AS acuracia
    FROM guessed GROUP BY ALL
"""

FEATURE_ROC_AUC = f"""
    WITH {_CLEANING_CTES},
    ranked AS (
        SELECT atributo, if(valor IS NULL, NULL, atrasou) AS label,
            rank() OVER (PARTITION BY atributo ORDER BY valor NULLS LAST)
                + (count(*) OVER (PARTITION BY atributo, valor) - 1) / 2 AS midrank
        FROM (SELECT atrasou, {_UNPIVOT_FEATURES} FROM featured)
    )
    SELECT atributo, count(*) FILTER (label = 1) AS positivos,
        count(*) FILTER (label = 0) AS negativos,
        (sum(midrank) FILTER (label = 1) - positivos * (positivos + 1) / 2)
            / nullif(positivos * negativos, 0) AS roc_auc
    FROM (SELECT unnest({_NUMERIC_FEATURES}) AS atributo) LEFT JOIN ranked USING (atributo)
    GROUP BY 1
"""


def _pivot_feature(value: str, feature: str) -> str:
    return f"max({value}) FILTER (atributo = '{feature}')"


def _one_hot(column: str) -> str:
    category = f"coalesce({column}, 'desconhecido')"
    return (
        f"[(seen = {category})::int FOR seen IN {column}_vocabulary] AS {column}_onehot"
    )


def _vocabulary(column: str) -> str:
    category = f"coalesce({column}, 'desconhecido')"
    return f"""
        (SELECT list_sort(list(DISTINCT {category})) FROM split WHERE particao = 'treino')
            AS {column}_vocabulary
    """


FEATURE_MATRIX = f"""
    WITH {_FIT_CTES},
    scaled AS (
        SELECT pedido_id, atributo, (filled - media) / if(desvio = 0, 1, desvio) AS z,
            ((valor IS NULL)::int - gap_mean) / nullif(gap_spread, 0) AS gap
        FROM treated JOIN scales USING (atributo)
    ),
    numbers AS (
        SELECT pedido_id, {", ".join(f"{_pivot_feature('z', f)} AS {f}" for f in _NUMERIC_FEATURES)},
            {_pivot_feature("gap", "valor_pedido")} AS falta_valor_pedido,
            {_pivot_feature("gap", "distancia_km")} AS falta_distancia_km,
            {_pivot_feature("gap", "valor_por_item")} AS falta_valor_por_item
        FROM scaled GROUP BY pedido_id
    )
    SELECT pedido_id, particao, numbers.* EXCLUDE (pedido_id),
        {_one_hot("canal")}, {_one_hot("regiao")}, atrasou
    FROM numbers
    JOIN (SELECT *, {_vocabulary("canal")}, {_vocabulary("regiao")} FROM split) USING (pedido_id)
"""
