"""DuckDB reference queries that the tests use to verify the change log jobs."""

from orderloom.functions.sql import build_reconciliation_sql, is_date, trim_whitespace

_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"

_RULES = rf"""
    concat_ws(';',
        CASE WHEN event_seq <= 0 OR pedido_id <= 0 THEN 'id_invalido' END,
        CASE WHEN quantidade <= 0 THEN 'quantidade_invalida' END,
        CASE WHEN least(preco_centavos, custo_centavos, desconto_centavos) < 0
             THEN 'valor_negativo' END,
        CASE WHEN greatest(quantidade, preco_centavos, custo_centavos, desconto_centavos) > 1e9
               OR least(quantidade, preco_centavos, custo_centavos, desconto_centavos) < -1e9
             THEN 'limite_excedido' END,
        CASE WHEN desconto_centavos > quantidade::hugeint * preco_centavos
             THEN 'desconto_excessivo' END,
        CASE WHEN quantidade::hugeint * preco_centavos > 1000000000000
               OR quantidade::hugeint * custo_centavos > 1000000000000 THEN 'total_excessivo' END,
        CASE WHEN status NOT IN ('concluido', 'pendente', 'cancelado') THEN 'status_invalido' END,
        CASE WHEN {trim_whitespace("categoria")} = '' THEN 'categoria_vazia' END,
        CASE WHEN NOT {is_date("data_venda")} THEN 'data_invalida' END,
        CASE WHEN NOT ({is_date("alterado_em[:10]")} AND regexp_full_match(
                alterado_em[11:], '[T ]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](\.[0-9]+)?(Z|[+-]{_HOUR_MINUTE_PATTERN})'))
             THEN 'horario_invalido' END)
"""


def build_validated_log_ctes(table_name: str = "eventos") -> str:
    """Build the CTEs ``judged`` (all events) and ``valid`` (valid events as fact rows).

    ``place`` is the row number within each CTE. ``replaced_at`` is the ``event_seq`` that
    supersedes a fact row, or NULL if the row is current.
    """
    return f"""
        judged AS MATERIALIZED (
            SELECT *, {_RULES} AS regras, row_number() OVER (ORDER BY event_seq) AS place FROM {table_name}
        ),
        valid AS MATERIALIZED (
            SELECT pedido_id, event_seq, data_venda::date AS data_venda,
                lower({trim_whitespace("categoria")}) AS categoria, quantidade, preco_centavos,
                custo_centavos, desconto_centavos, status, alterado_em,
                quantidade * preco_centavos - desconto_centavos AS faturamento_centavos,
                quantidade * custo_centavos AS custo_total_centavos,
                faturamento_centavos - custo_total_centavos AS lucro_bruto_centavos,
                row_number() OVER (ORDER BY event_seq) AS place, count(*) OVER () AS n,
                lead(event_seq) OVER (PARTITION BY pedido_id ORDER BY event_seq) AS replaced_at
            FROM judged WHERE regras = ''
        )
    """


def build_run_outcomes_sql(select_list: str) -> str:
    """Build a query that selects the given per-run metrics from the ``runs`` CTE.

    The CTE must provide ``execucao``, ``status``, the loaded event range from ``read_after``
    (exclusive) to ``read_to`` (inclusive), and the checkpoints ``before_run`` and ``after_run``.
    """
    was_read = "event_seq > read_after AND event_seq <= read_to"
    is_current = (
        "event_seq <= after_run AND (replaced_at IS NULL OR replaced_at > after_run)"
    )
    is_current_completed = f"{is_current} AND valid.status = 'concluido'"
    return f"""
        SELECT {select_list} FROM (
            SELECT execucao::int AS execucao, runs.status, after_run::bigint AS "checkpoint",
                count(*) FILTER ({was_read}) AS eventos_lidos,
                count(DISTINCT pedido_id) FILTER ({was_read} AND event_seq > before_run)
                    AS pedidos_alterados,
                (SELECT coalesce(max(event_seq), 0) FROM judged) - after_run AS pendentes,
                count(*) FILTER ({is_current}) AS pedidos_no_destino,
                count(*) FILTER ({is_current_completed}) AS pedidos_concluidos,
                coalesce(sum(faturamento_centavos) FILTER ({is_current_completed}), 0)::bigint
                    AS faturamento_centavos
            FROM runs LEFT JOIN valid ON event_seq <= greatest(read_to, after_run)
            GROUP BY execucao, runs.status, after_run
        )
    """


MIDPOINT_POSITION = (
    "(SELECT coalesce(max(event_seq), 0) FROM valid WHERE place <= ceil(n / 2))"
)

_SUMMARY_SELECT_LIST = """
    data_venda, categoria, count(*) AS pedidos,
    sum(faturamento_centavos)::bigint AS faturamento_centavos,
    sum(custo_total_centavos)::bigint AS custo_total_centavos,
    sum(lucro_bruto_centavos)::bigint AS lucro_bruto_centavos
"""

_CURRENT_AT_MIDPOINT = f"event_seq <= {MIDPOINT_POSITION} AND (replaced_at IS NULL OR replaced_at > {MIDPOINT_POSITION})"

INVALID_EVENTS = f"""
    SELECT event_seq, pedido_id, {_RULES} AS regras FROM eventos WHERE regras != ''
"""

NEXT_BATCH = """
    WITH batch AS (
        SELECT * FROM eventos
        WHERE event_seq > (SELECT (min(event_seq) + max(event_seq)) >> 1 FROM eventos)
        ORDER BY event_seq LIMIT 100
    )
    SELECT *, (SELECT max(event_seq) FROM eventos) AS topo,
        max(event_seq) OVER () AS checkpoint_novo,
        (SELECT max(event_seq) FROM eventos) - max(event_seq) OVER () AS pendentes
    FROM batch
"""

BATCH_PLAN = f"""
    WITH {build_validated_log_ctes()}
    SELECT (place - 1) // 100 + 1 AS lote, count(*) AS eventos_lidos,
        count(DISTINCT pedido_id) AS pedidos,
        lag(max(event_seq), 1, 0) OVER (ORDER BY lote) AS checkpoint_antes,
        max(event_seq) AS checkpoint_depois,
        max(max(event_seq)) OVER () - max(event_seq) AS pendentes,
        count(*) FILTER (regras != '') AS invalidos, invalidos = 0 AS aceito
    FROM judged GROUP BY lote
"""

CURRENT_FACTS = f"""
    WITH {build_validated_log_ctes()}
    SELECT * EXCLUDE (place, n, replaced_at) FROM valid WHERE replaced_at IS NULL
"""

DAILY_SUMMARY = f"""
    WITH {build_validated_log_ctes()}
    SELECT {_SUMMARY_SELECT_LIST} FROM valid WHERE replaced_at IS NULL AND status = 'concluido' GROUP BY 1, 2
"""

DESTINATION_RECONCILIATION = f"""
    {build_reconciliation_sql("pedidos_analiticos", CURRENT_FACTS)}
    UNION ALL {build_reconciliation_sql("resumo_diario", DAILY_SUMMARY)}
"""

DESTINATION_INDICATORS = f"""
    WITH {build_validated_log_ctes()},
    facts AS (SELECT *, (status = 'concluido')::int AS counts FROM valid WHERE replaced_at IS NULL)
    SELECT count(*) AS pedidos_no_destino, count(*) FILTER (counts = 1) AS pedidos_concluidos,
        coalesce(sum(counts * faturamento_centavos), 0)::bigint AS faturamento_centavos,
        coalesce(sum(counts * custo_total_centavos), 0)::bigint AS custo_total_centavos,
        coalesce(sum(counts * lucro_bruto_centavos), 0)::bigint AS lucro_bruto_centavos,
        coalesce(max(event_seq), 0) AS ultimo_evento
    FROM facts
"""

STRICT_SCHEDULE = f"""
    WITH {build_validated_log_ctes()},
    batches AS (
        SELECT (place - 1) // (SELECT ceil(count(*) / 5)::bigint FROM judged) + 1 AS execucao,
            max(event_seq) AS last_read, bool_and(regras = '') AS sound
        FROM judged GROUP BY 1
    ),
    attempts AS (
        SELECT *, lag(last_read, 1, 0) OVER (ORDER BY execucao) AS before_run
        FROM (
            FROM batches
            UNION ALL SELECT count(*) + 1, coalesce(max(last_read), 0), true FROM batches
        )
    ),
    runs AS (
        SELECT execucao, if(sound, 'sucesso', 'falha') AS status, before_run,
            before_run AS read_after, if(sound, last_read, before_run) AS read_to,
            read_to AS after_run
        FROM attempts
        WHERE execucao <= ALL (SELECT execucao FROM batches WHERE NOT sound)
    )
""" + build_run_outcomes_sql(
    """
    execucao, status, eventos_lidos, pedidos_alterados, "checkpoint", pendentes,
    pedidos_no_destino, faturamento_centavos
"""
)

RESTARTED_RUNS = f"""
    WITH {build_validated_log_ctes()},
    marks AS (SELECT {MIDPOINT_POSITION} AS half, coalesce(max(event_seq), 0) AS whole FROM valid),
    runs AS (
        SELECT *, before_run AS read_after, after_run AS read_to
        FROM (
            SELECT unnest([1, 2, 3, 4]) AS execucao,
                unnest(['sucesso', 'falha', 'sucesso', 'sucesso']) AS status,
                unnest([0, half, half, whole]) AS before_run,
                unnest([half, half, whole, whole]) AS after_run
            FROM marks
        )
    )
""" + build_run_outcomes_sql(
    """
    execucao, status, pedidos_alterados, "checkpoint", pedidos_no_destino, pedidos_concluidos,
    faturamento_centavos
"""
)

INGESTED_EVENTS = """
    SELECT (SELECT coalesce(max(event_seq), 0) FROM eventos) + row_number() OVER (ORDER BY linha)
        AS event_seq, * EXCLUDE (linha)
    FROM (
        SELECT linha, lote, pedido_id, data_venda, categoria, quantidade, preco_centavos,
            custo_unitario_centavos AS custo_centavos, desconto_centavos, status, alterado_em
        FROM pedidos_lotes QUALIFY entrega = min(entrega) OVER (PARTITION BY lote)
    )
    WHERE COLUMNS(*) IS NOT NULL
"""

INGEST_AND_LOAD_RUNS = f"""
    WITH extended AS (FROM eventos UNION ALL SELECT * EXCLUDE (lote) FROM ({INGESTED_EVENTS})),
    {build_validated_log_ctes("extended")},
    marks AS (
        SELECT coalesce(max(event_seq) FILTER (event_seq IN (SELECT event_seq FROM eventos)), 0)
            AS opening, coalesce(max(event_seq), 0) AS fed
        FROM valid
    ),
    runs AS (
        SELECT *, 'sucesso' AS status, before_run AS read_after, after_run AS read_to
        FROM (
            SELECT unnest([1, 2, 3]) AS execucao, unnest([0, opening, fed]) AS before_run,
                unnest([opening, fed, fed]) AS after_run
            FROM marks
        )
    )
""" + build_run_outcomes_sql(
    """
    execucao, eventos_lidos, pedidos_alterados, "checkpoint", pedidos_no_destino,
    pedidos_concluidos, faturamento_centavos
"""
)

UPSERT_CHANGES = f"""
    WITH {build_validated_log_ctes()},
    stored AS (FROM valid WHERE {_CURRENT_AT_MIDPOINT}),
    delta AS (
        SELECT *, count(*) OVER (PARTITION BY pedido_id) AS eventos
        FROM valid WHERE event_seq > {MIDPOINT_POSITION} QUALIFY replaced_at IS NULL
    )
    SELECT pedido_id, if(s.event_seq IS NULL, 'inserido', 'atualizado') AS operacao, eventos,
        s.event_seq AS seq_antes, s.status AS status_antes,
        d.event_seq AS seq_depois, d.status AS status_depois,
        if(d.status = 'concluido', d.faturamento_centavos, 0)
            - if(s.status = 'concluido', s.faturamento_centavos, 0) AS delta_faturamento_centavos
    FROM delta d LEFT JOIN stored s USING (pedido_id)
"""

SUMMARY_CHANGES = f"""
    WITH {build_validated_log_ctes()},
    completed AS (FROM valid WHERE status = 'concluido'),
    a AS (SELECT {_SUMMARY_SELECT_LIST} FROM completed WHERE {_CURRENT_AT_MIDPOINT} GROUP BY 1, 2),
    b AS (SELECT {_SUMMARY_SELECT_LIST} FROM completed WHERE replaced_at IS NULL GROUP BY 1, 2)
    SELECT data_venda, categoria,
        CASE WHEN a.pedidos IS NULL THEN 'adicionado' WHEN b.pedidos IS NULL THEN 'removido'
             ELSE 'alterado' END AS mudanca,
        coalesce(a.pedidos, 0) AS pedidos_antes, coalesce(b.pedidos, 0) AS pedidos_depois,
        coalesce(b.faturamento_centavos, 0) - coalesce(a.faturamento_centavos, 0)
            AS delta_faturamento_centavos,
        coalesce(b.custo_total_centavos, 0) - coalesce(a.custo_total_centavos, 0)
            AS delta_custo_total_centavos,
        coalesce(b.lucro_bruto_centavos, 0) - coalesce(a.lucro_bruto_centavos, 0)
            AS delta_lucro_bruto_centavos
    FROM a FULL JOIN b USING (data_venda, categoria)
    WHERE pedidos_antes != pedidos_depois
        OR delta_faturamento_centavos != 0 OR delta_custo_total_centavos != 0
"""

LATE_ORDERS = f"""
    WITH {build_validated_log_ctes()}
    SELECT pedido_id, event_seq, data_venda,
        max(data_venda) OVER (ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS data_alcancada,
        (data_alcancada - data_venda)::int AS dias_atraso
    FROM valid QUALIFY event_seq = min(event_seq) OVER (PARTITION BY pedido_id) AND dias_atraso > 0
"""

OUT_OF_ORDER_TIMESTAMPS = f"""
    WITH {build_validated_log_ctes()},
    timed AS (
        SELECT pedido_id, event_seq, epoch_us(alterado_em::timestamptz) AS instant,
            lag(instant) OVER (PARTITION BY pedido_id ORDER BY event_seq) AS was
        FROM valid
    )
    SELECT pedido_id, count(*) AS eventos, count(*) FILTER (instant < was) AS recuos,
        max(event_seq) AS seq_vigente,
        last(event_seq ORDER BY instant, event_seq) AS seq_pelo_relogio
    FROM timed GROUP BY pedido_id HAVING recuos > 0
"""

EXACT_DISTINCT_ORDERS = f"""
    WITH {build_validated_log_ctes()}
    SELECT coalesce(strftime(data_venda, '%Y-%m'), 'total') AS periodo, count(*) AS eventos,
        count(DISTINCT pedido_id) AS pedidos
    FROM valid GROUP BY ROLLUP (strftime(data_venda, '%Y-%m'))
"""

RECENT_RUNS = """
    SELECT run_id, (row_number() OVER (ORDER BY inicio_utc DESC, run_id))::int AS posicao, status,
        tentativas, eventos_lidos, pedidos_alterados, checkpoint_antes, checkpoint_depois
    FROM execucoes QUALIFY posicao <= 20
"""

RUN_HEALTH = """
    SELECT make_timestamp(epoch_us(inicio_utc))::date AS dia, status, count(*) AS execucoes,
        count(*) FILTER (tentativas > 1) AS com_retentativa,
        sum(eventos_lidos)::bigint AS eventos_lidos,
        sum(pedidos_alterados)::bigint AS pedidos_alterados,
        avg(duracao_segundos) FILTER (NOT isnan(duracao_segundos)) AS duracao_media,
        max(duracao_segundos) FILTER (NOT isnan(duracao_segundos)) AS duracao_maxima
    FROM execucoes GROUP BY 1, 2
"""
