"""Jobs that summarize reports from past training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, isnotnull, posexplode

from riskloom.functions.scalars import first_match, struct_of
from riskloom.operators.gate import PASSED
from riskloom.sources.run_reports import (
    CONFUSION_COUNTS,
    HEADLINE_METRICS,
    METRICS,
    baseline_pr_auc,
    with_comparison,
    with_gate,
)
from riskloom.sources.tables import read_table


def model_info_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the promotion status and model metrics of each past training run.

    Returns one row per run. Metrics come from the gate report, falling back to the comparison report
    if it has none. Malformed reports are treated as missing and do not fail the job.
    """

    def has_any_metric(metrics: Column) -> Column:
        return coalesce(*(metrics[name] for name in HEADLINE_METRICS)).isNotNull()

    sources = {
        "gate": col("gate.candidate_metrics"),
        "comparison": col("comparison.champion.test_metrics"),
    }
    source = first_match(
        ((has_any_metric(metrics), name) for name, metrics in sources.items()), "none"
    )
    return with_gate(
        with_comparison(read_table(spark, data_dir, "run_reports"))
    ).select(
        "run_id",
        col("gate.overall_decision").eqNullSafe(PASSED).alias("promoted"),
        source.alias("metrics_source"),
        *(
            first_match(
                (has_any_metric(metrics), metrics[name]) for metrics in sources.values()
            ).alias(name)
            for name in HEADLINE_METRICS
        ),
        col("comparison.champion.model_name").alias("champion_model"),
        baseline_pr_auc().alias("baseline_pr_auc"),
    )


def run_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the leaderboards of past runs into long format for charting metrics over time.

    Returns one row per run, leaderboard entry and non-null metric. Malformed reports produce no rows.
    """
    runs = with_comparison(read_table(spark, data_dir, "run_reports"))
    entries = runs.select(
        "run_id", posexplode("comparison.leaderboard").alias("place", "entry")
    )
    metric_paths = {
        **{name: name for name in METRICS},
        **{n: f"confusion_matrix.{n}" for n in CONFUSION_COUNTS},
    }
    metric_structs = (
        struct_of(
            metric_name=f"{split}_{name}",
            metric_value=col(f"entry.{split}_metrics.{path}"),
        )
        for split in ("val", "test")
        for name, path in metric_paths.items()
    )
    unpivoted = entries.select(
        "run_id",
        (col("place") + 1).alias("entry_no"),
        "entry.model_name",
        inline(array(*metric_structs)),
    )
    return unpivoted.filter(isnotnull("metric_value"))
