"""DuckDB SQL equivalents of the model explanation jobs."""

from riskloom.plans.shared_sql import (
    CHAMPION,
    VALID_PROFILES,
    VALID_RECORDS,
    VALID_REQUESTS,
    with_derived_features,
    with_model_scores,
    tree_nodes,
)


def _shap_values_sql(profiles: str, id_column: str, model: str) -> str:
    """Build a subquery with the SHAP value ``phi``, margin and base value per profile and feature.

    Explained and background rows traverse every tree path, tracking in a bitmask the features that
    fail the path's split conditions.
    """
    return f"""(
    WITH RECURSIVE model AS MATERIALIZED (FROM {model}),
    explained AS MATERIALIZED (
        SELECT {id_column} AS id, x, margin, probability FROM {with_model_scores(with_derived_features(profiles), "model")}),
    players AS (
        SELECT generate_subscripts(inputs, 1) - 1 AS input_no, unnest(inputs, recursive := true)
        FROM model),
    usual AS MATERIALIZED (
        SELECT generate_subscripts(background, 1) AS id, unnest(background) AS x,
            1 / len(background) AS share
        FROM model),
    entries AS MATERIALIZED (
        SELECT own, id, generate_subscripts(x, 1) - 1 AS input_no, unnest(x) AS entry
        FROM (SELECT true AS own, id, x FROM explained UNION ALL SELECT false, id, x FROM usual)),
    forks AS MATERIALIZED (FROM {tree_nodes("model")}),
    paths AS (
        SELECT own, id, tree_no, node_no, 0::BIGINT AS misses
        FROM (SELECT DISTINCT own, id FROM entries), forks WHERE node_no = 0
        UNION ALL
        SELECT own, id, tree_no, CASE WHEN low THEN below ELSE above END,
            misses | (((entry < threshold) <> low)::BIGINT << input_no)
        FROM paths JOIN forks USING (tree_no, node_no) JOIN entries USING (own, id, input_no),
            (VALUES (true), (false)) sides (low)
        WHERE leaf_value IS NULL),
    ends AS MATERIALIZED (
        SELECT paths.*, leaf_value FROM paths JOIN forks USING (tree_no, node_no)
        WHERE leaf_value IS NOT NULL),
    theirs AS (
        SELECT tree_no, node_no, misses AS needed, sum(share * leaf_value) AS worth
        FROM ends JOIN usual USING (id) WHERE NOT own GROUP BY ALL),
    games AS (
        SELECT *, bit_count(needed)::INT AS a, bit_count(misses)::INT AS b
        FROM (SELECT DISTINCT tree_no, node_no, misses FROM ends WHERE own)
        JOIN theirs USING (tree_no, node_no) WHERE misses & needed = 0),
    payouts AS (
        SELECT tree_no, node_no, misses, input_no,
            sum(worth * factorial(a) * factorial(b) / factorial(a + b)
                / CASE WHEN (needed >> input_no) & 1 = 1 THEN a ELSE -b END) AS payout
        FROM games, players WHERE ((needed | misses) >> input_no) & 1 = 1 GROUP BY ALL),
    from_trees AS (
        SELECT id, input_no, sum(payout) AS payout
        FROM ends JOIN payouts USING (tree_no, node_no, misses) WHERE own GROUP BY ALL),
    centres AS (SELECT input_no, avg(entry) AS centre FROM entries WHERE NOT own GROUP BY ALL),
    base AS (
        SELECT intercept + (SELECT coalesce(sum(worth), 0) FROM theirs WHERE needed = 0)
            + (SELECT sum(weight * centre) FROM players JOIN centres USING (input_no)) AS base_value
        FROM model)
    SELECT id AS {id_column}, input_no, feature, margin, probability, base_value,
        x[input_no + 1] AS input_value, mean, scale,
        weight * (x[input_no + 1] - centre) + coalesce(payout, 0) AS phi
    FROM explained CROSS JOIN base CROSS JOIN players JOIN centres USING (input_no)
    LEFT JOIN from_trees USING (id, input_no))"""


EXPLAIN_CHAMPION_GLOBAL = f"""
SELECT feature, round(avg(abs(phi)), 9) AS mean_abs_attribution,
    row_number() OVER (ORDER BY mean_abs_attribution DESC, input_no)::INT AS importance_rank,
    importance_rank <= 15 AS in_summary
FROM {_shap_values_sql(VALID_RECORDS, "record_id", CHAMPION)} GROUP BY feature, input_no
"""

ATTRIBUTION_BY_VALUE = f"""
SELECT feature, mean + scale * floor(2 * input_value) / 2 AS band_start, count(*) AS records,
    avg(phi) AS mean_attribution, min(phi) AS min_attribution, max(phi) AS max_attribution
FROM {_shap_values_sql(VALID_RECORDS, "record_id", CHAMPION)} GROUP BY ALL
"""

EXPLAIN_REQUESTS = f"""
SELECT request_id, feature, round(phi, 4) AS attribution,
    CASE WHEN attribution > 0 THEN 'increases_risk' ELSE 'decreases_risk' END AS direction,
    row_number() OVER (PARTITION BY request_id ORDER BY abs(attribution) DESC, input_no)::INT
        AS importance_rank,
    attribution <> 0 AND 5 >= row_number() OVER (
        PARTITION BY request_id, sign(attribution) ORDER BY abs(attribution) DESC, input_no
    ) AS top_factor,
    base_value, margin AS predicted_margin, probability AS predicted_probability,
    probability >= 0.5 AS elevated
FROM {_shap_values_sql(VALID_REQUESTS, "request_id", CHAMPION)}
"""

_LATEST_LINEAR_MODEL = """(
    FROM model_versions WHERE len(inputs) > 0 AND len(nodes) = 0
    ORDER BY registered_at DESC, model_version DESC LIMIT 1)"""

LINEAR_TOP_FACTORS = f"""
SELECT record_id, base_value, margin,
    coalesce((list(feature ORDER BY shown DESC, input_no) FILTER (shown > 0))[1:5], [])
        AS top_increasing,
    coalesce((list(feature ORDER BY shown, input_no) FILTER (shown < 0))[1:5], []) AS top_decreasing,
    sum(greatest(phi, 0)) AS increasing_total, sum(least(phi, 0)) AS decreasing_total
FROM (SELECT *, round(phi, 9) AS shown FROM {_shap_values_sql(VALID_PROFILES, "record_id", _LATEST_LINEAR_MODEL)})
GROUP BY ALL
"""
