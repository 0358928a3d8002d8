import numpy as np
import pytest

from riskloom.catalog import JOBS
from riskloom.sources.files import Location
from tests.comparison import collect_by_key
from tests.tables import make_record, write_tables


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    return Location(spark, tmp_path_factory.mktemp("training"))


@pytest.mark.parametrize(
    ("name", "recall"),
    [
        ("logistic_regression", 0.7),
        ("random_forest", 0.75),
        ("boosted_trees", 0.75),
        ("naive_bayes", 0.5),
    ],
)
def test_training_job_scores_all_records_and_meets_validation_thresholds(
    spark, tmp_path, name, recall
):
    rng = np.random.default_rng(1)
    measurements = rng.uniform([4, 80, 18], [9, 250, 45], (2_000, 3)).round(1).tolist()
    cohort = [
        make_record(
            i,
            int(hba1c + glucose / 100 + rng.normal(0, 0.2) > 9.5),
            hba1c_level=hba1c,
            bmi=bmi,
        )
        | {"blood_glucose_level": glucose}
        for i, (hba1c, glucose, bmi) in enumerate(measurements)
    ]
    rows = collect_by_key(
        JOBS[f"train_{name}"](spark, write_tables(tmp_path, cohort=cohort)), "record_id"
    ).values()
    assert len(rows) == len(cohort) and all(
        row["prediction"] == (row["probability"] >= 0.5) for row in rows
    )
    held_out = np.array(
        [(row["diabetes"], row["prediction"]) for row in rows if row["split"] == "val"]
    )
    assert held_out[held_out[:, 0] == 1, 1].mean() > recall
    assert held_out[held_out[:, 0] == 0, 1].mean() < 0.2
