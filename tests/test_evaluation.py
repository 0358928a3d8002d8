import numpy as np
import pytest
from riskloom.operators.metrics import count_by_score_bin, select_valid_scores
from riskloom.plans import candidates
from riskloom.plans.candidates_sql import MODEL_METRICS
from riskloom.sources.tables import read_table
from tests.comparison import collect_by_key, run_sql
from tests.tables import NAN, make_record, scores, write_tables

SEPARABLE_COHORT = [
    make_record(2 * i + outcome, outcome, gender=gender, hba1c_level=5.0 + 3 * outcome)
    for i, gender in enumerate(["Male", "Female"])
    for outcome in (0, 1)
]


def make_noisy_scores(size: int) -> tuple[list[int], np.ndarray]:
    rng = np.random.default_rng(0)
    probabilities = rng.random(size)
    return (rng.random(size) < probabilities**3).astype(int).tolist(), probabilities


def test_metrics_match_hand_computed_values(spark, tmp_path):
    pairs = [(1, 0.9), (0, 0.8), (1, 0.8), (1, 0.4), (0, 0.1), (1, NAN)]
    data_dir = write_tables(tmp_path, scored_rows=scores("m", "val", pairs))
    (row,) = candidates.model_metrics(spark, data_dir).collect()
    assert [row[column] for column in ("tn", "fp", "fn", "tp")] == [1, 1, 1, 2]
    assert row["pr_auc"] == pytest.approx((1 + 2 / 3 + 3 / 4) / 3)
    assert row["roc_auc"] == pytest.approx(4.5 / 6)


def test_approx_metrics_stay_within_error_bounds_for_skewed_scores(spark, tmp_path):
    outcomes, probabilities = make_noisy_scores(20_000)
    distributions = {
        "spread": probabilities,
        "near zero": probabilities * 1e-300,
        "near one": 1 - (1 - probabilities) * 1e-12,
        "in one bin": 0.5 + probabilities * 1e-9,
        "half in one bin": np.where(
            probabilities > 0.5, 0.5 + probabilities * 1e-9, probabilities
        ),
        "tied": probabilities.round(1),
    }
    rows = [
        row
        for name, y_prob in distributions.items()
        for row in scores(name, "val", list(zip(outcomes, y_prob)))
    ]
    rows += scores("one class", "val", [(1, 0.5), (1, 0.50001)])
    data_dir = write_tables(tmp_path, scored_rows=rows)
    estimates = collect_by_key(
        candidates.approx_ranking_metrics(spark, data_dir), "model_name"
    )
    for exact in run_sql(data_dir, MODEL_METRICS):
        estimate = estimates[exact["model_name"]]
        assert (estimate["n_rows"], estimate["positives"]) == (
            exact["n_rows"],
            exact["tp"] + exact["fn"],
        )
        assert estimate["roc_auc"] == pytest.approx(exact["roc_auc"], abs=0.002)
        assert estimate["pr_auc"] == pytest.approx(exact["pr_auc"], abs=0.01)

    uniform_scores_df = select_valid_scores(
        read_table(spark, data_dir, "scored_rows")
    ).filter("model_name = 'spread'")
    assert (
        count_by_score_bin(uniform_scores_df, ["model_name"], 0.002, 0.01).size < 5000
    )


def test_sigmoid_fit_has_zero_gradient_and_ignores_test_split(spark, tmp_path):
    outcomes, probabilities = make_noisy_scores(500)
    val_pairs_by_model = {
        "noisy": list(zip(outcomes, probabilities)),
        "crowded": list(zip(outcomes, 0.7 + probabilities * 1e-5)),
        "separable": [(0, 0.0)] * 300 + [(1, 1.0)] * 2,
        "reversed": [(1, 0.1), (1, 0.2), (0, 0.9)],
        "constant": [(1, 0.3), (0, 0.3), (0, 0.3)],
        "one class": [(0, 0.1), (0, 0.6)],
    }
    val_rows = [
        row
        for name, pairs in val_pairs_by_model.items()
        for row in scores(name, "val", pairs)
    ]
    test_rows = [
        *scores("constant", "test", [(1, 0.9), (0, NAN)]),
        *scores("untrained", "test", [(1, 0.5)]),
    ]
    data_dir = write_tables(tmp_path, scored_rows=val_rows + test_rows)
    fits = collect_by_key(
        candidates.fit_sigmoid_calibration(spark, data_dir), "model_name"
    )

    assert fits.keys() == val_pairs_by_model.keys()
    for name, pairs in val_pairs_by_model.items():
        y, p = np.array(pairs).T
        x = np.log(p.clip(1e-6, 1 - 1e-6) / (1 - p.clip(1e-6, 1 - 1e-6)))
        targets = np.where(
            y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2)
        )
        residuals = (
            1 / (1 + np.exp(-fits[name]["slope"] * x - fits[name]["intercept"]))
            - targets
        )
        assert residuals.mean() == pytest.approx(0, abs=1e-9), name
        assert np.mean(residuals * (x - x[0])) / (np.ptp(x) or 1) == pytest.approx(
            0, abs=1e-9
        ), name
    constant_fit = fits["constant"]
    assert (
        constant_fit["slope"],
        constant_fit["val_rows"],
        constant_fit["test_rows"],
    ) == (0, 3, 1)
    assert (constant_fit["brier_before"], constant_fit["brier_after"]) == pytest.approx(
        (0.01, (1 - 7 / 18) ** 2)
    )
    assert (fits["noisy"]["test_rows"], fits["noisy"]["brier_after"]) == (0, None)


def test_calibrates_all_models_when_broadcast_limit_is_exceeded(
    spark, tmp_path, small_tasks
):
    pairs = [(0, 0.2), (1, 0.2), (0, 0.2), (1, 0.8), (1, 0.8), (0, 0.8)]
    rows = [row for i in range(1200) for row in scores(f"model {i}", "val", pairs)]
    fits = candidates.fit_sigmoid_calibration(
        spark, write_tables(tmp_path, scored_rows=rows)
    ).collect()
    assert [row["slope"] for row in fits] == pytest.approx(
        [np.log(0.6 / 0.4) / np.log(4)] * 1200
    )


def test_fairness_slices_accepts_custom_attributes_and_rejects_unknown(spark, tiny_dir):
    slices_df = candidates.fairness_slices(
        spark, tiny_dir, ["hypertension", "bmi_category"]
    )
    slice_keys = {
        tuple(row) for row in slices_df.select("attribute", "slice_value").collect()
    }
    assert slice_keys >= {("hypertension", "1"), ("bmi_category", "Obese")}
    with pytest.raises(ValueError, match="shoe_size"):
        candidates.fairness_slices(spark, tiny_dir, ["shoe_size"])
