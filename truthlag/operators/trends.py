"""Model performance trends across windows. All input cells must have the same window width."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.functions.counting import sum_where
from truthlag.functions.times import check_widths, to_micros
from truthlag.operators.matrices import CELL_KEYS, WINDOW_KEYS
from truthlag.operators.metrics import class_counts
from truthlag.operators.scans import with_running_window_sum
from truthlag.session import materialize


def cumulative_counts(cells: DataFrame) -> DataFrame:
    """Compute each class's cumulative totals, recall and precision at every window.

    Totals are forward-filled through windows in which a class is absent. Windows are numbered, and
    each running total is repeated until the class's next appearance, which avoids a cross join.
    """
    counts = class_counts(cells, ["window_start"])
    counts = materialize(counts.select("window_start", "class_key", "tp", "fp", "fn"))
    windows = materialize(
        with_running_window_sum(counts.select("window_start").distinct(), "number", "1")
    )
    by_class = Window.partitionBy("class_key").orderBy("number")
    next_appearance = F.lead("number", 1, windows.count() + 1).over(by_class)
    totals = counts.join(windows, "window_start").select(
        "class_key",
        F.expr("sum(tp + fn)").over(by_class).alias("actual_total"),
        F.expr("sum(tp + fp)").over(by_class).alias("predicted_total"),
        F.sum("tp").over(by_class).alias("tp"),
        F.sequence("number", next_appearance - 1).alias("held"),
    )
    forward_filled = totals.withColumn("number", F.explode("held")).join(
        windows, "number"
    )
    return forward_filled.select(
        "window_start",
        "class_key",
        "actual_total",
        "predicted_total",
        "tp",
        F.try_divide("tp", "actual_total").alias("tpr"),
        F.try_divide("tp", "predicted_total").alias("ppv"),
    )


def find_incidents(
    cells: DataFrame, min_outcomes: int = 5, threshold_pct: int = 70
) -> DataFrame:
    """Find runs of consecutive windows with enough outcomes and accuracy below the threshold.

    ``worst_class`` is the actual class with the most misclassifications during the run.
    """
    class_totals = cells.groupBy(*WINDOW_KEYS, "actual").agg(
        F.sum("n").alias("n"),
        sum_where(F.expr("actual != predicted"), "n").alias("wrong"),
    )
    windows = class_totals.groupBy(*WINDOW_KEYS).agg(
        F.sum("n").alias("outcomes"),
        F.expr("sum(n - wrong)").alias("correct"),
        F.collect_list(F.struct("actual", "n", "wrong")).alias("classes"),
    )
    low_accuracy = windows.filter(
        f"outcomes >= {min_outcomes} and correct * 100 < outcomes * {threshold_pct}"
    )

    # Gaps and islands: window end minus cumulative low-accuracy time is constant within a run.
    duration_sql = "unix_micros(window_end) - unix_micros(window_start)"
    cumulative = with_running_window_sum(
        materialize(low_accuracy), "time_low", duration_sql
    )
    run_id = (F.unix_micros("window_end") - F.col("time_low")).alias("run")
    by_run = Window.partitionBy("run")
    return (
        cumulative.select(
            run_id, *WINDOW_KEYS, F.posexplode("classes").alias("place", "class")
        )
        .select("run", *WINDOW_KEYS, "place", "class.*")
        .withColumn("low_windows", F.count_if(F.col("place") == 0).over(by_run))
        .groupBy("run", "low_windows", "actual")
        .agg(
            F.min("window_start").alias("start"),
            F.max("window_end").alias("end"),
            F.sum("n").alias("n"),
            F.sum("wrong").alias("wrong"),
        )
        .groupBy("run")
        .agg(
            F.min("start").alias("incident_start"),
            F.max("end").alias("incident_end"),
            F.max("low_windows").alias("low_windows"),
            F.sum("n").alias("n"),
            F.expr("sum(n - wrong) / sum(n)").alias("accuracy"),
            F.min_by("actual", F.struct(-F.col("wrong"), "actual")).alias(
                "worst_class"
            ),
        )
        .drop("run")
    )


def class_mix_divergence(
    cells: DataFrame, width: timedelta, baseline: timedelta
) -> DataFrame:
    """Measure the drift of each window's class distribution from the preceding baseline period.

    Returns the Jensen-Shannon divergence in bits, with one row per window and ``side`` (actual or
    predicted). Each count is replicated to the few later windows whose baseline includes it, which
    avoids a range join.
    """
    check_widths(sorted({width, baseline}))
    unpivoted = cells.unpivot(
        ["window_start", "n"], list(CELL_KEYS), "side", "class_key"
    )
    replicated = unpivoted.selectExpr(
        "*", f"explode(sequence(0L, {baseline // width})) as ahead"
    )
    target = F.expr(
        f"timestamp_micros(unix_micros(window_start) + ahead * {to_micros(width)})"
    )
    counts = replicated.groupBy(target.alias("window_start"), "side", "class_key").agg(
        F.expr("sum(if(ahead = 0, n, 0)) as now"),
        F.expr("sum(if(ahead > 0, n, 0)) as earlier"),
    )
    by_window_and_side = Window.partitionBy("window_start", "side")
    distributions = counts.withColumns(
        {
            "p": F.try_divide("now", F.sum("now").over(by_window_and_side)),
            "q": F.try_divide("earlier", F.sum("earlier").over(by_window_and_side)),
        }
    )
    p, q = F.col("p"), F.col("q")

    def kl_term(prob: Column) -> Column:
        return F.when(prob == 0, 0.0).otherwise(prob * F.log2(2 * prob / (p + q)))

    drift = distributions.groupBy("window_start", "side").agg(
        F.sum("now").alias("n"),
        F.sum("earlier").alias("baseline_n"),
        F.sum((kl_term(p) + kl_term(q)) / 2).alias("divergence"),
        F.expr("count_if(now > 0 and earlier = 0)").alias("new_classes"),
    )
    return drift.filter("n > 0")
