import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import timestamp_at, make_df
from tests.compare import assert_rows_equal, collect_rows
from truthlag.operators.scans import (
    assign_range_blocks,
    with_running_aggregate,
    with_running_window_sum,
)
from truthlag.operators.sketches import weighted_quantiles
from truthlag.session import settings


@pytest.fixture(autouse=True)
def many_blocks(spark):
    """Disable AQE partition coalescing, which would merge the small test blocks into one."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.mark.parametrize(("aggregate", "plain"), [(F.sum, sum), (F.max, max)])
def test_running_aggregate_matches_brute_force_with_ties(spark, aggregate, plain):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(60), rng.randrange(-99, 99))
        for _ in range(300)
    ]
    expected = [
        (
            key,
            position,
            value,
            plain(v for k, p, v in rows if k == key and p <= position),
        )
        for key, position, value in rows
    ]
    df = make_df(spark, "key string, place bigint, value bigint", rows)
    result = with_running_aggregate(
        df, "running", aggregate, "value", ["place"], ["key"]
    )
    assert_rows_equal(result.drop("block"), expected)


def test_running_sum_accumulates_across_days(spark):
    windows = make_df(
        spark,
        "window_start timestamp",
        ([timestamp_at(30_000 * step)] for step in range(12)),
    )
    result = with_running_window_sum(windows, "number", "1").drop("block")
    assert_rows_equal(
        result, [(timestamp_at(30_000 * step), step + 1) for step in range(12)]
    )


def test_range_blocks_stay_balanced_with_skewed_sort_key(spark):
    df = spark.range(8000).selectExpr("if(id % 2 = 0, 7, id) as time", "id")
    block_sizes = collect_rows(
        assign_range_blocks(df, ["time", "id"]).groupBy("block").count()
    )
    assert max(size for _, size in block_sizes) < 1500


def test_weighted_quantiles_match_quantiles_of_repeated_values(spark):
    rng = np.random.default_rng(1)
    values = rng.exponential(size=20_000)
    weights = rng.choice([1, 1, 2, 40], 20_000)
    weights[0] = 30_000
    rows = zip(["k"] * len(values), values, weights)
    df = make_df(spark, "key string, value double, weight bigint", rows)
    quantiles = {"low": 0.1, "middle": 0.5, "high": 0.99}
    result = weighted_quantiles(df, ["key"], "value", "weight", quantiles).first()
    repeated = np.repeat(values, weights)
    assert (result.n, result.max_value) == (len(repeated), values.max())
    for name, quantile in quantiles.items():
        assert (repeated < result[name]).mean() <= quantile + 0.002
        assert (repeated <= result[name]).mean() >= quantile - 0.002
