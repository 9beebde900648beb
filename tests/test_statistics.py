"""Check significance tests, estimates and confidence intervals against NumPy references."""

import math

import numpy as np
import pandas as pd

from tests.builders import make_df
from tests.compare import to_pandas, assert_rows_equal, collect_rows, select
from tests.textbook import exact_binomial_tail
from truthlag.functions.distributions import binomial_tail
from truthlag.plans import metrics


def test_binomial_tail_from_one_trial_to_billions(spark):
    cases = {
        (
            min(trials, max(0, round(trials * rate + z * math.sqrt(variance)))),
            trials,
            rate,
        )
        for trials in (1, 7, 150, 420, 5000, 10**6, 3 * 10**9)
        for rate in (1e-7, 0.006, 0.2, 0.5, 0.97, 1 - 1e-8, 1.0)
        for variance in [trials * rate * (1 - rate) + 1]
        for z in (-40, -2.5, -1, 0, 0.5, 2, 40)
    }
    df = make_df(spark, "successes bigint, trials bigint, rate double", cases)
    result = df.selectExpr("*", binomial_tail(*df.columns))
    assert_rows_equal(
        result, [(*case, exact_binomial_tail(*case)) for case in cases], tolerance=1e-4
    )


def test_accuracy_significance_per_finalised_matrix(spark, odd_dir):
    matrices = select(
        odd_dir,
        """SELECT message_id, max(total)::BIGINT n, sum(tp)::BIGINT correct, max(tp + fn) / n rate
           FROM rollup_classes WHERE total > 0 GROUP BY message_id""",
    )
    expected = [
        (*row, exact_binomial_tail(row.correct, row.n, row.rate))
        for row in matrices.itertuples(index=False)
    ]
    assert_rows_equal(
        metrics.accuracy_significance(spark, odd_dir), expected, tolerance=1e-4
    )


def reference_aickin_alpha(outcomes):
    marginals = outcomes[["predicted", "actual"]].apply(
        pd.Series.value_counts, normalize=True
    )
    predicted, actual = u, v = marginals.fillna(0).to_numpy().T
    accuracy = (outcomes.actual == outcomes.predicted).mean()
    for _ in range(100):
        if (chance_agreement := u @ v) == 1:
            return None
        alpha = (accuracy - chance_agreement) / (1 - chance_agreement)
        if not 0 < alpha < 1:
            break
        u = predicted / (1 - alpha + alpha * v / chance_agreement)
        v = actual / (1 - alpha + alpha * u / chance_agreement)
    return alpha


def test_aickin_alpha_per_producer(spark, odd_dir):
    outcomes = select(odd_dir, "SELECT * FROM counted_outcomes")
    expected = [
        (
            None if pd.isna(producer) else int(producer),
            len(group),
            reference_aickin_alpha(group),
        )
        for producer, group in outcomes.groupby("producer_id", dropna=False)
    ]
    assert_rows_equal(metrics.aickin_alpha(spark, odd_dir), expected)


def macro_f1(actual, predicted):
    class_totals = np.bincount(np.append(actual, predicted))
    tp = np.bincount(actual[actual == predicted], minlength=len(class_totals))
    return (2 * tp[class_totals > 0] / class_totals[class_totals > 0]).mean()


def test_bootstrap_interval_matches_numpy_resampling(spark, supplied_dir):
    outcomes = select(supplied_dir, "SELECT * FROM counted_outcomes")
    result = metrics.bootstrap_macro_f1(spark, supplied_dir)
    assert_rows_equal(
        metrics.bootstrap_macro_f1(spark, supplied_dir),
        collect_rows(result),
        tolerance=0,
    )
    intervals = to_pandas(result).set_index("window_start")
    rng = np.random.default_rng(1)
    windows = outcomes.groupby(outcomes.time_stamp.dt.floor("15min"))
    assert len(intervals) == len(windows)
    for start, window in windows:
        codes = pd.factorize(pd.concat([window.actual, window.predicted]))[0].reshape(
            2, -1
        )
        draws = rng.integers(len(window), size=(3000, len(window)))
        bounds = np.quantile(
            [macro_f1(*codes[:, d]) for d in draws], [0.003, 0.08, 0.92, 0.997]
        )
        row = intervals.loc[start]
        assert row.n == len(window) and math.isclose(row.macro_f1, macro_f1(*codes))
        assert (
            bounds[0] <= row.f1_low <= bounds[1]
            and bounds[2] <= row.f1_high <= bounds[3]
        )
