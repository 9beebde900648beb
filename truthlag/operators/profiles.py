"""Traffic profiling that needs no labels: id statistics and feature distributions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.functions.times import enclosing_windows, width_minutes, window_start
from truthlag.operators.scans import assign_range_blocks, with_running_aggregate
from truthlag.operators.sketches import (
    QUANTILE_SKETCH_SIZE,
    merged_quantiles_sql,
    partial_sketches,
)
from truthlag.schemas import FEATURES

# 2^13 hashes per sketch: exact up to 8,192 ids, with a standard error of 1.1% above that.
_DISTINCT_SKETCH_BITS = 13
_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Sentinel window start for baseline rows; it cannot collide with a real window.
_BASELINE_SENTINEL = -(2**63)


def distinct_ids(records: DataFrame, widths: Sequence[timedelta]) -> DataFrame:
    """Count ``samples`` exactly and estimate ``distinct_ids`` per window of each width.

    Sketches are built once for the shortest windows and rolled up to the longer ones. A merged
    theta sketch depends only on the set of ids, not on their order or on duplicates.
    """
    sketches = partial_sketches(
        records.select(window_start("time_stamp", widths[0]), "id"),
        ["window_start"],
        "count(*) as samples",
        f"theta_sketch_agg(xxhash64(id), {_DISTINCT_SKETCH_BITS}) as ids",
    )
    exploded = sketches.select(
        enclosing_windows("window_start", widths), "samples", "ids"
    )
    estimate = F.theta_sketch_estimate(F.theta_union_agg("ids", _DISTINCT_SKETCH_BITS))
    return exploded.groupBy(width_minutes(), "window_start").agg(
        F.sum("samples").alias("samples"), estimate.alias("distinct_ids")
    )


def frequent_ids(
    records: DataFrame, by: str, one_in_n: int = 1000, min_count: int = 5
) -> DataFrame:
    """Find ids in at least ``1 / one_in_n`` of their group's records, shuffling only sketches.

    The frequent-items sketch never underestimates, so there are no false negatives. It
    overestimates by at most about a third of the threshold.
    """
    max_items = 10 * one_in_n
    partials = partial_sketches(
        records,
        [by],
        "count(*) as records",
        f"approx_top_k_accumulate(id, {max_items}) as sketch",
    )
    merged = partials.groupBy(by).agg(
        F.sum("records").alias("records"),
        F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"),
    )
    items = merged.selectExpr(
        by, "records", f"inline(approx_top_k_estimate(sketch, {max_items}))"
    )
    count = F.col("count")
    frequent = items.filter(
        (count >= min_count) & (count * one_in_n >= F.col("records"))
    )
    return frequent.select(
        by, F.col("item").alias("id"), count.alias("occurrences"), "records"
    )


def feature_quantiles(
    samples: DataFrame, width: timedelta, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute exact count, min and max, and approximate percentiles per window and feature."""
    indices = range(len(features))
    partial_aggs = (f"""struct(
            min(features[{i}]) as least,
            kll_sketch_agg_double(features[{i}], {QUANTILE_SKETCH_SIZE}) as sketch,
            max(features[{i}]) as most) as f{i}""" for i in indices)
    final_aggs = (f"""struct(
            min(f{i}.least) as min_value,
            {merged_quantiles_sql(f"f{i}.sketch", list(_PERCENTILES.values()))} as p,
            max(f{i}.most) as max_value)""" for i in indices)
    windowed = samples.select(window_start("time_stamp", width), "features")
    window_stats = (
        partial_sketches(windowed, ["window_start"], "count(*) as n", *partial_aggs)
        .groupBy("window_start")
        .agg(
            F.expr("sum(n) as n"), F.expr(f"array({', '.join(final_aggs)}) as profiles")
        )
    )
    feature_stats = window_stats.selectExpr(
        "*", "posexplode(profiles) as (position, profile)"
    )
    return feature_stats.select("*", feature_name(features)).selectExpr(
        "window_start",
        "feature",
        "n",
        "profile.min_value",
        *(f"profile.p[{i}] as {name}" for i, name in enumerate(_PERCENTILES)),
        "profile.max_value",
    )


def drift_from_baseline(
    samples: DataFrame,
    baseline: DataFrame,
    width: timedelta,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute means and the exact Kolmogorov-Smirnov distance to a baseline per window and feature.

    The largest CDF difference occurs at or just below one of the window's values. A single shared
    sort ranks those values in both distributions, so the baseline is not replicated per window.
    """
    windowed = samples.select(
        F.unix_micros(window_start("time_stamp", width)).alias("set"), "features"
    )
    combined = windowed.union(baseline.select(F.lit(_BASELINE_SENTINEL), "features"))
    counts = (
        combined.select("set", _feature_values())
        .groupBy("position", "value", "set")
        .count()
    )
    counts = assign_range_blocks(counts, ["position", "value"])
    is_baseline = F.col("set") == _BASELINE_SENTINEL
    stats = counts.groupBy("position", "set").agg(
        F.sum("count").alias("n"),
        F.expr("sum(value * count) / sum(count)").alias("mean_value"),
    )
    baseline_stats = stats.filter(is_baseline).select(
        "position",
        F.col("n").alias("baseline_n"),
        F.col("mean_value").alias("baseline_mean"),
    )

    baseline_count = f"if(set = {_BASELINE_SENTINEL}, count, 0)"
    block = F.col("block")
    baseline_ties = F.sum(F.expr(baseline_count)).over(
        Window.partitionBy("position", "block", "value")
    )
    ranked = with_running_aggregate(
        counts, "baseline_rank", F.sum, baseline_count, ["value"], ["position"], block
    )
    window_counts = ranked.withColumn("tied", baseline_ties).filter(~is_baseline)
    joined = (
        with_running_aggregate(
            window_counts, "rank", F.sum, "count", ["value"], ["position", "set"], block
        )
        .join(stats, ["position", "set"])
        .join(F.broadcast(baseline_stats), "position", "left")
    )
    cdf_diff = F.greatest(
        F.expr("abs(rank / n - baseline_rank / baseline_n)"),
        F.expr("abs((rank - count) / n - (baseline_rank - tied) / baseline_n)"),
    )
    window = F.timestamp_micros("set").alias("window_start")
    return joined.groupBy(window, feature_name(features)).agg(
        *(F.max(name).alias(name) for name in ("n", "mean_value", "baseline_mean")),
        F.max(cdf_diff).alias("ks"),
    )


def feature_means(df: DataFrame, features: Sequence[str] = FEATURES) -> list[float]:
    """Return the mean of each feature, or 0 if there are no rows."""
    means = df.selectExpr(
        *(f"avg(features[{i}])" for i in range(len(features)))
    ).first()
    return [mean or 0.0 for mean in means]


def feature_name(features: Sequence[str]) -> Column:
    """Return the name of the feature at ``position``."""
    return F.lit(list(features))[F.col("position")].alias("feature")


def _feature_values() -> Column:
    return F.posexplode("features").alias("position", "value")
