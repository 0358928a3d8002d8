"""DuckDB SQL equivalents of the training run history jobs."""

from riskloom.plans.shared_sql import union_all

_REPORTS = """(
    SELECT run_id,
        CASE WHEN json_valid(comparison_report) THEN comparison_report::JSON END AS comparison,
        CASE WHEN json_valid(gate_report) THEN gate_report::JSON END AS gate
    FROM run_reports)"""


def _extract_json_number(document: str, path: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract({document}, '$.{path}')::DOUBLE END"""


def _extract_summary_metrics(document: str, path: str) -> str:
    metric_names = ("pr_auc", "recall", "brier_score")
    return f"[{', '.join(_extract_json_number(document, f'{path}.{name}') for name in metric_names)}]"


_LEADERBOARD_ENTRIES = f"""(
    SELECT *, entry ->> 'model_name' AS model_name
    FROM (SELECT run_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS entry
          FROM (SELECT run_id, comparison -> '$.leaderboard[*]' AS entries FROM {_REPORTS})))"""

MODEL_INFO_SUMMARY = f"""
WITH baselines AS (
    SELECT run_id, {_extract_json_number("entry", "test_metrics.pr_auc")} AS baseline FROM {_LEADERBOARD_ENTRIES}
    WHERE model_name = 'logistic_regression'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entry_no) = 1),
sourced AS (
    SELECT *, {_extract_summary_metrics("gate", "candidate_metrics")} AS gated,
        {_extract_summary_metrics("comparison", "champion.test_metrics")} AS compared,
        CASE WHEN list_count(gated) > 0 THEN 'gate'
             WHEN list_count(compared) > 0 THEN 'comparison' ELSE 'none' END AS metrics_source,
        CASE WHEN metrics_source = 'gate' THEN gated ELSE compared END AS shown
    FROM {_REPORTS})
SELECT run_id, coalesce((gate ->> 'overall_decision') = 'PASSED', false) AS promoted, metrics_source,
    shown[1] AS pr_auc, shown[2] AS recall, shown[3] AS brier_score,
    comparison ->> '$.champion.model_name' AS champion_model,
    coalesce(baseline, 0.8124) AS baseline_pr_auc
FROM sourced LEFT JOIN baselines USING (run_id)
"""

_METRIC_PATHS = (
    "pr_auc",
    "roc_auc",
    "recall",
    "precision",
    "f1",
    "balanced_accuracy",
    "brier_score",
    *(f"confusion_matrix.{count}" for count in ("tn", "fp", "fn", "tp")),
)
_UNPIVOTED_METRICS = union_all(
    f"""SELECT run_id, entry_no, model_name, '{split}_{path.split(".")[-1]}' AS metric_name,
        {_extract_json_number("entry", f"{split}_metrics.{path}")} AS metric_value FROM entries"""
    for split in ("val", "test")
    for path in _METRIC_PATHS
)

RUN_METRICS_LONG = f"""
WITH entries AS MATERIALIZED (FROM {_LEADERBOARD_ENTRIES})
FROM ({_UNPIVOTED_METRICS}) WHERE metric_value IS NOT NULL
"""
