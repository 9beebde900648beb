"""Join keys for samples and labels: time slots and salts.

Ids get reused and devices get stuck on one id, so records are partitioned by id and a short time
slot, never by id alone. Ids that cause skew even within a single slot are also salted.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from truthlag.config import JoinRule
from truthlag.functions.times import SECOND, to_micros

# Wider slots replicate fewer labels into a second slot; narrower ones split a hot id more finely.
_BOUNDS_PER_SLOT = 3

# An id is hot if its records in one slot reach a quarter of an average task's load. The minimum
# count avoids false positives on small inputs.
_HOT_KEYS_PER_TASK = 4
_MIN_HOT_KEY_COUNT = 20

# The sketch tracks far more keys than can be hot, so its counts are nearly exact.
_SKETCH_ENTRIES_PER_HOT_KEY = 16
_MAX_SKETCH_ENTRIES = 1_000_000

_DUPLICATE_SALTS = 4096


def slot(micros_sql: str, bound: timedelta) -> str:
    """Return SQL for the time slot of ``micros_sql``, a SQL expression in microseconds."""
    return f"({micros_sql}) div {to_micros(max(bound, SECOND)) * _BOUNDS_PER_SLOT}"


def label_slots_sql(micros_sql: str, bound: timedelta) -> str:
    """Return SQL for the array of one or two slots that can contain a label's matching samples."""
    earliest = f"{micros_sql} - {to_micros(bound)}"
    return f"sequence({slot(earliest, bound)}, {slot(micros_sql, bound)})"


def assign_salt(hot_ids: Sequence[str], num_salts: int, *key_cols: str) -> Column:
    """Return the salt for a record on the salted side of a join, hashed from ``key_cols``."""
    return F.pmod(F.hash(*key_cols), _salt_count(hot_ids, num_salts))


def replication_salts(hot_ids: Sequence[str], num_salts: int) -> Column:
    """Return the array of salts for a record on the replicated side of a join."""
    return F.sequence(F.lit(0), _salt_count(hot_ids, num_salts) - 1)


def duplicate_salt() -> Column:
    """Return a per-message salt for joining results back to messages by id and time.

    Results carry only the salts that occur, so a unique message adds no overhead, while a heavily
    duplicated one is spread over many tasks.
    """
    return F.pmod(F.hash("message_id"), _DUPLICATE_SALTS).alias("salt")


def salt_hot_ids(
    rule: JoinRule, samples: DataFrame, labels: DataFrame, tasks: int
) -> JoinRule:
    """Return a join config that salts the ids that would skew a join across ``tasks`` tasks.

    Salting one side replicates the other, so the salt count is capped to keep the replicated
    records at about the size of their topic.
    """
    hot_ids = _find_hot_ids([samples, labels], rule.bound, _HOT_KEYS_PER_TASK * tasks)
    hot_samples = {*rule.hot_sample_ids, *hot_ids[0]}
    hot_labels = {*rule.hot_label_ids, *hot_ids[1]}
    replicated_fractions = [
        records.agg(F.avg(F.col("id").isin(*ids).cast("int"))).first()[0] or 0
        for records, ids in ((labels, hot_samples), (samples, hot_labels))
        if ids
    ]
    num_salts = round(1 / max([1 / tasks, *replicated_fractions]))
    return JoinRule(
        rule.bound, tuple(sorted(hot_samples)), tuple(sorted(hot_labels)), num_salts
    )


def _find_hot_ids(
    topics: Sequence[DataFrame], bound: timedelta, top_k: int
) -> list[set[str]]:
    """Return, per topic, the ids with at least ``1 / top_k`` of the records in a single slot.

    Each task keeps a sketch of its frequent keys, so the records themselves are not shuffled.
    """
    key = f"concat({slot('unix_micros(time_stamp)', bound)}, ' ', id) as key"
    keyed = (
        records.selectExpr(f"{index} as topic", key)
        for index, records in enumerate(topics)
    )
    sketch_size = min(_SKETCH_ENTRIES_PER_HOT_KEY * top_k, _MAX_SKETCH_ENTRIES)
    summaries = (
        reduce(DataFrame.union, keyed)
        .filter("key is not null")
        .groupBy("topic")
        .agg(
            F.count("*"),
            F.expr(f"approx_top_k(key, {min(top_k, sketch_size)}, {sketch_size})"),
        )
    )
    hot_ids = [set() for _ in topics]
    for topic, total, top_keys in summaries.collect():
        threshold = max(total / top_k, _MIN_HOT_KEY_COUNT)
        hot_ids[topic] = {
            key.partition(" ")[2] for key, count in top_keys if count >= threshold
        }
    return hot_ids


def _salt_count(hot_ids: Sequence[str], num_salts: int) -> Column:
    return F.when(F.col("id").isin(*hot_ids), num_salts).otherwise(1)
