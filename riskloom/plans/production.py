"""Jobs that evaluate production predictions against delayed ground truth labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    unix_micros,
    when,
)

from riskloom.domain import DECISION_THRESHOLD
from riskloom.functions.periods import DAY, utc_week
from riskloom.functions.scalars import first_match, struct_of
from riskloom.operators import fairness
from riskloom.operators.history import labelled_assessments
from riskloom.operators.metrics import (
    compute_classifier_metrics,
    count_by_score,
    fill_undefined_rates,
)
from riskloom.operators.quantiles import exact_median
from riskloom.sources.json_documents import with_valid_profile
from riskloom.sources.tables import read_table, create_small_dataframe
from riskloom.staging import checkpoint_and_count

WELL_CALIBRATED_BRIER = 0.15


def production_performance(
    spark: SparkSession,
    data_dir: str,
    model_version: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute classification metrics for production predictions with ground truth labels.

    Returns one row per model version plus an overall row; groups without labels have the status
    ``insufficient_data``. ``model_version`` limits the job to one version. Probabilities at or above
    ``threshold`` count as positive predictions.
    """
    if not 0 <= threshold <= 1:
        raise ValueError(f"The threshold must lie in 0..1, got {threshold}")
    history = read_table(spark, data_dir, "assessment_history")
    overall_group = {"is_total": True, "model_version": "all"}
    required_groups = [overall_group]
    if model_version is not None:
        history = history.filter(col("model_version") == model_version)
        required_groups.append({"is_total": False, "model_version": model_version})

    keys = list(overall_group)
    version_group = struct_of(is_total=False, model_version=col("model_version"))
    groups = history.select(inline(array(version_group))).unionByName(
        create_small_dataframe(
            spark, required_groups, "is_total boolean, model_version string"
        )
    )
    labelled = _join_labels(spark, data_dir, history)
    predictions = labelled.select(
        "score", "label", inline(array(version_group, struct_of(**overall_group)))
    )
    metrics = fill_undefined_rates(
        compute_classifier_metrics(count_by_score(predictions, keys), keys, threshold)
    )

    is_calibrated = F.round("brier_score", 4) <= WELL_CALIBRATED_BRIER
    calibration = first_match(
        [(is_calibrated, "well_calibrated"), (~is_calibrated, "poorly_calibrated")]
    )
    count_aliases = {
        "support": "total_evaluated",
        "positives": "positive_cases",
        "negatives": "negative_cases",
    }
    return (
        groups.distinct()
        .join(metrics, keys, "left")
        .select(
            *keys,
            when(isnull("support"), "insufficient_data")
            .otherwise("evaluated")
            .alias("status"),
            *(
                coalesce(column, lit(0)).alias(alias)
                for column, alias in count_aliases.items()
            ),
            "pr_auc",
            "roc_auc",
            "precision",
            "recall",
            col("f1").alias("f1_score"),
            "brier_score",
            calibration.alias("calibration_status"),
        )
    )


def weekly_production_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly production metrics along with label coverage and delay.

    Returns one row per week and model version. Labels arrive late, so ``coverage`` and
    ``median_delay_days`` indicate how reliable the metrics for recent weeks are.
    """
    keys = ["week_start", "model_version"]
    history = read_table(spark, data_dir, "assessment_history")
    history = history.withColumn("week_start", utc_week("created_at"))
    delay_days = ((unix_micros("verified_at") - unix_micros("created_at")) / DAY).alias(
        "delay"
    )
    labelled = checkpoint_and_count(
        _join_labels(spark, data_dir, history).select(
            *keys, "score", "label", delay_days
        )
    )

    metrics = compute_classifier_metrics(
        labelled.derive(count_by_score(labelled.rows, keys)), keys
    )
    metrics_with_delay = fill_undefined_rates(metrics).join(
        exact_median(labelled, keys, "delay"), keys
    )
    assessment_counts = history.groupBy(*keys).agg(count("*").alias("assessments"))
    support = coalesce("support", lit(0))
    return assessment_counts.join(metrics_with_delay, keys, "left").select(
        *keys,
        "assessments",
        support.alias("labelled"),
        (support / col("assessments")).alias("coverage"),
        col("median").alias("median_delay_days"),
        "precision",
        "recall",
        "brier_score",
        "pr_auc",
    )


def production_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recall disparity in production predictions across genders and age groups.

    Returns one row per model version, attribute and value, using labelled assessments only.
    ``recall_gap`` compares the attribute's slices that have at least 30 rows.
    """
    labelled = _join_labels(
        spark, data_dir, read_table(spark, data_dir, "assessment_history")
    )
    sliced = fairness.into_slices(
        with_valid_profile(labelled, "input_features"),
        fairness.attribute_values(fairness.DEFAULT_ATTRIBUTES),
    )
    keys = ["model_version", *fairness.SLICE]
    disparities = fairness.disparity_measures(
        Window.partitionBy("model_version", "attribute")
    )
    return fairness.slice_metrics(
        count_by_score(sliced, keys), ["model_version"]
    ).select(
        *keys,
        "support",
        "positives",
        "small_sample",
        "recall",
        "false_positive_rate",
        "pr_auc",
        disparities["recall_diff"].alias("recall_gap"),
    )


def _join_labels(spark: SparkSession, data_dir: str, history: DataFrame) -> DataFrame:
    return labelled_assessments(
        history, read_table(spark, data_dir, "ground_truth_labels")
    )
