"""Data preparation jobs that build features, splits and samples from the raw cohort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from riskloom.domain import CATEGORIES, OUTCOME, PROFILE_FIELDS, RECORD_FIELDS
from riskloom.functions.scalars import all_of
from riskloom.functions.validity import (
    error_list,
    field_errors,
    in_domain,
    invalid_record,
    valid_record,
)
from riskloom.models.preprocessor import (
    fit_preprocessor,
    input_array,
    save_preprocessor,
    unseen_field_count,
)
from riskloom.models.registry import load_champion
from riskloom.models.scoring import with_features
from riskloom.models.splits import Splits
from riskloom.operators.sampling import (
    sample_with_replacement,
    sample_without_replacement,
)
from riskloom.operators.splitting import (
    DEFAULT_RATIOS,
    DEFAULT_SEED,
    check_ratios,
    deduplicate,
    split_distinct_records,
)
from riskloom.sources.files import resolve_output_dir
from riskloom.sources.outputs import Table
from riskloom.sources.tables import (
    read_validated_table,
    read_table,
    read_valid_profiles,
    read_valid_records,
    create_small_dataframe,
)
from riskloom.staging import run_concurrently, count_table


def prepare_training_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: Sequence[float] = DEFAULT_RATIOS,
    seed: int = DEFAULT_SEED,
    keep_copies: bool = False,
) -> DataFrame:
    """Build the model-ready train, validation and test sets shared by all candidate models.

    Valid records are deduplicated, split with stratification by outcome, and encoded by a preprocessor
    fitted only on the train split to prevent data leakage. Returns each retained record's split and
    features. ``keep_copies`` skips deduplication, to measure how much duplicates inflate metrics.

    Writes ``splits``, ``preprocessor`` and ``invalid_records`` (with their validation errors).
    """
    check_ratios(ratios)
    output_path = resolve_output_dir(spark, output_dir)
    cohort = read_validated_table(spark, data_dir, "cohort")
    invalid = cohort.filter(invalid_record()).withColumn(
        "errors", error_list(field_errors(RECORD_FIELDS))
    )
    splits, _ = run_concurrently(
        spark,
        lambda: Splits.prepare(
            cohort.filter(valid_record()), output_path, ratios, seed, keep_copies
        ),
        lambda: Table(output_path / "invalid_records").replace(invalid),
    )
    return splits.rows.select(
        "record_id", OUTCOME, "split", splits.features().alias("features")
    )


def stratified_split_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ratios: Sequence[float] = DEFAULT_RATIOS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create stratified splits of the distinct valid records and report their sizes and positive rates.

    Writes the records to ``split_records``, partitioned by split. The summary has one row per split
    and is computed from the written files, so it reflects the persisted data.
    """
    table = Table(
        resolve_output_dir(spark, output_dir) / "split_records", partition_by=["split"]
    )
    table.replace(
        split_distinct_records(read_valid_records(spark, data_dir), ratios, seed)
    )
    return (
        table.read()
        .groupBy("split")
        .agg(
            count("*").alias("records"),
            F.sum(OUTCOME).alias("positives"),
            avg(OUTCOME).alias("positive_rate"),
        )
    )


def dedup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cohort on all nine fields to prevent train/test leakage.

    Returns one row per distinct record, valid or not, with the lowest ``record_id`` and the occurrence
    count in ``copies``.
    """
    return deduplicate(read_table(spark, data_dir, "cohort"))


def reference_sample(
    spark: SparkSession, data_dir: str, size: int = 3000, seed: int = 42
) -> DataFrame:
    """Sample ``size`` valid records without replacement as a compact reference set for the cohort.

    The sample is deterministic for a given seed, regardless of partitioning. Rows are numbered in
    random order, so any prefix is also an unbiased sample.
    """
    return sample_without_replacement(
        count_table(read_valid_records(spark, data_dir)), size, seed
    )


def bootstrap_batch(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 123
) -> DataFrame:
    """Sample valid records with replacement to produce a batch known to have no drift.

    Returns ``size`` draws, one per row, capped at the number of records. The sample is deterministic
    for a given seed, regardless of partitioning.
    """
    return sample_with_replacement(
        count_table(read_valid_records(spark, data_dir)), size, seed
    )


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the five derived model features to every valid profile.

    These are age group, BMI category, cardiovascular condition count, and the glucose-HbA1c and
    age-BMI interaction terms.
    """
    return with_features(read_valid_profiles(spark, data_dir))


def preprocessor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the scaling and encoding preprocessor on all valid records and save it.

    Returns one row per model input, in design matrix order, with its source field, category, mean and
    scale. These are saved as ``preprocessor`` so that new data can be encoded identically.
    """
    inputs = fit_preprocessor(with_features(read_valid_records(spark, data_dir)))
    save_preprocessor(inputs, resolve_output_dir(spark, output_dir))
    return create_small_dataframe(
        spark,
        (
            {"input_no": index, **model_input._asdict()}
            for index, model_input in enumerate(inputs)
        ),
        "feature string, input_no int, source_field string, category string, "
        "mean double, scale double",
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode cohort records with the champion model's preprocessor, without refitting it.

    Returns one feature vector per record with valid numeric fields. An unseen category is one-hot
    encoded as all zeros, and ``unseen_fields`` counts the affected fields.
    """
    inputs = load_champion(spark, data_dir).inputs
    numeric_fields_valid = all_of(
        in_domain(field) for field in PROFILE_FIELDS if field not in CATEGORIES
    )
    return with_features(
        read_table(spark, data_dir, "cohort").filter(numeric_fields_valid)
    ).select(
        "record_id",
        input_array(inputs).alias("features"),
        unseen_field_count(inputs).alias("unseen_fields"),
    )
