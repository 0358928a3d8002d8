"""Tests for the cohort audit's shuffle volume and edge-case counts. All patient data is synthetic."""

import random

import pytest

from riskloom.plans.audit import audit_cohort_report
from riskloom.plans.audit_sql import AUDIT_COHORT_REPORT
from tests.comparison import assert_matches_sql, assert_table, count_shuffled_rows
from tests.tables import NAN, make_record, write_tables


def test_negative_records_are_shuffled_once(spark, tmp_path):
    cohort = [make_record(i, int(i < 200), bmi=20 + i / 100) for i in range(2000)]
    assert (
        2000
        <= count_shuffled_rows(
            audit_cohort_report, spark, write_tables(tmp_path, cohort=cohort)
        )
        < 2300
    )


def test_duplicate_profiles_are_aggregated_before_shuffle(spark, tmp_path):
    cohort = [make_record(i, i % 3) for i in range(5000)]
    assert (
        count_shuffled_rows(
            audit_cohort_report, spark, write_tables(tmp_path, cohort=cohort)
        )
        < 20
    )


def test_counts_with_missing_values_duplicate_ids_and_invalid_outcomes(spark, tmp_path):
    outcomes_by_age = {
        20.0: [0, 0, None, None],
        30.0: [0, 1, 1, None],
        40.0: [2, 3, 3],
        50.0: [-1, 0],
        60.0: [1, None],
    }
    cohort = [
        *(
            make_record(1, outcome, age=age)
            for age, outcomes in outcomes_by_age.items()
            for outcome in outcomes
        ),
        make_record(None, 0, bmi=None),
        make_record(None, 0, bmi=NAN),
        make_record(2, 1, bmi=NAN),
        make_record(3, 0, gender=None),
        make_record(4, 1, gender=None),
        make_record(5, 0, age=0.0),
        make_record(6, 1, age=-0.0),
    ]
    assert_table(
        audit_cohort_report(spark, write_tables(tmp_path, cohort=cohort)),
        "total_records invalid_records duplicate_records conflict_groups conflict_rows negatives positives",
        (22, 13, 5, 4, 11, 8, 6),
    )


@pytest.mark.parametrize("outcomes", [[0], [1], [None], [1, 2], [0, 0, 1, None, 2, -1]])
def test_audit_matches_sql_across_outcome_distributions(spark, tmp_path, outcomes):
    choice = random.Random(0).choice
    cohort = [
        make_record(
            i,
            choice(outcomes),
            age=i % 20 / 2,
            bmi=choice([24.0, 24.0, 5.0, None, NAN]),
            gender=gender,
        )
        for i, gender in enumerate(["Female", "Other", None] * 100)
    ]
    data_dir = write_tables(tmp_path, cohort=cohort)
    assert_matches_sql(
        audit_cohort_report(spark, data_dir), data_dir, AUDIT_COHORT_REPORT
    )
