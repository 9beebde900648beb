"""Finding the nearest record of the same id in time, however crowded the id is."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.functions.times import SECOND, to_micros


def asof_join(
    probes: DataFrame, marks: DataFrame, combine: Callable[[str], Column] = F.sum
) -> DataFrame:
    """An as-of join in both directions, by ``id`` and the time ``at`` in microseconds.

    There is one row per id and time with a probe, holding the ``combine``d values of ``probe``.
    ``before`` is the id's last ``mark`` at or before that time and ``after`` its first at or after
    it, however far away. Of marks with equal times the greatest counts.

    Each second of an id is searched on its own. What lies beyond it comes from a summary with one
    row per second. Equal times collapse first, so however many records an id has, no task sees more
    of it than a second's million microseconds, or one row per second.
    """
    timeline = (
        probes.unionByName(marks, allowMissingColumns=True)
        .groupBy("id", "at")
        .agg(combine("probe").alias("probe"), F.max("mark").alias("mark"))
        .withColumn("slot", F.expr(f"at div {to_micros(SECOND)}"))
        .repartition("id", "slot")
    )
    # Both readers of the timeline use all of its columns, which lets them share one shuffle.
    slots = timeline.groupBy("id", "slot").agg(
        F.expr("count(probe) as probes"),
        F.expr("min_by(mark, at) filter (where mark is not null) as first"),
        F.expr("max_by(mark, at) filter (where mark is not null) as last"),
    )
    across_slots = "ignore nulls over (partition by id order by slot)"
    beyond = slots.selectExpr(
        "id",
        "slot",
        "probes",
        f"lag(last) {across_slots} as earlier",
        f"lead(first) {across_slots} as later",
    ).filter("probes > 0 and coalesce(earlier, later) is not null")

    within_slot = "ignore nulls over (partition by id, slot order by at)"
    nearby = timeline.selectExpr(
        "*", f"lag(mark) {within_slot} as previous", f"lead(mark) {within_slot} as next"
    ).filter("probe is not null")
    return nearby.join(beyond, ["id", "slot"], "left").selectExpr(
        "id",
        "at",
        "probe",
        "coalesce(mark, previous, earlier) as before",
        "coalesce(mark, next, later) as after",
    )
