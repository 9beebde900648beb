"""Time-bounded joins and match counts between samples and their delayed labels.

A sample and a label form a pair if their ids are equal and the label's timestamp is between zero
and ``bound`` after the sample's, inclusive.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.config import JoinRule
from truthlag.functions.times import interval, to_micros
from truthlag.operators.slots import (
    replication_salts,
    assign_salt,
    slot,
    label_slots_sql,
)

# Block width in microseconds for counting labels. Each block can be processed by a separate task.
_BLOCK_US = 100_000

# Blocks with more distinct labels than this are dense: they are pre-aggregated before being
# combined with the other blocks in the slot.
_SPARSE_LABEL_THRESHOLD = 4


def join_labels(
    samples: DataFrame,
    labels: DataFrame,
    config: JoinRule = JoinRule(),
    how: str = "inner",
    label_lag: timedelta = timedelta(0),
) -> DataFrame:
    """Join samples to labels, one row per pair. Streams need a watermark on ``event_time``.

    Label columns that collide with sample columns are prefixed with ``label_``. The configured hot
    ids are salted by timestamp and, if present, ``message_id``. ``label_lag`` is the maximum delay
    between a label's ``time_stamp`` and its event time.
    """
    time_sql = "unix_micros(time_stamp)"
    join_keys = _join_keys(time_sql, config, samples, labels)
    for key, (sample_key, label_key) in join_keys.items():
        samples, labels = samples.withColumn(key, sample_key), labels.withColumn(
            key, label_key
        )

    conditions = [f"{key} = label_{key}" for key in ("id", *join_keys)]
    # The pmod check is equivalent to 0 <= delay <= bound. Spark would try to derive a state
    # watermark from a plain comparison, but that should come from the event-time condition.
    delay = f"unix_micros(label_time_stamp) - {time_sql}"
    conditions.append(f"pmod({delay}, {to_micros(config.bound) + 1}) = {delay}")
    if "event_time" in samples.columns:
        upper_bound = f"event_time + interval {interval(config.bound + label_lag)}"
        conditions.append(
            f"label_event_time >= event_time and label_event_time <= {upper_bound}"
        )

    sample_cols = set(samples.columns)
    labels = labels.toDF(
        *(f"label_{name}" if name in sample_cols else name for name in labels.columns)
    )
    # Force a sort-merge join: Spark cannot estimate the size of decoded payloads and might
    # broadcast far too much data.
    pairs = samples.join(labels.hint("merge"), F.expr(" and ".join(conditions)), how)
    return pairs.drop(
        *join_keys, *(f"label_{name}" for name in ("id", "event_time", *join_keys))
    )


def count_pairs(
    samples: DataFrame,
    labels: DataFrame,
    keep: Sequence[str] = (),
    config: JoinRule = JoinRule(),
) -> DataFrame:
    """Count ``pairs`` per ``id``, sample ``time_stamp``, ``keep`` columns and ``true_label``.

    Prefer this to ``join_labels`` when pairs are only aggregated. An id with a million samples and
    a million labels takes two million rows here, and far more in the join.
    """
    bounds = {"labels": config.bound}
    counts = count_labels(
        samples, labels, bounds, keep, config.hot_sample_ids, config.salts
    )
    pair_count = F.expr("copies * labels as pairs")
    return counts.filter("labels > 0").select(
        "id", "time_stamp", *keep, "true_label", pair_count
    )


def count_labels(
    samples: DataFrame,
    labels: DataFrame,
    bounds: Mapping[str, timedelta],
    keep: Sequence[str] = (),
    hot_ids: Sequence[str] = (),
    num_salts: int = 1,
) -> DataFrame:
    """Count labels per sample and class within each named bound, without materializing pairs.

    Samples are deduplicated on id, timestamp and the ``keep`` columns, with their count in
    ``copies``. Each yields one row with a null label and one per ``true_label`` within the largest
    bound. ``wait_us`` is the time to the first label, guaranteed to be found within that bound.

    Scanning in descending time order, a label enters the range at its own timestamp and expires
    one bound earlier, so the counts are running sums of deltas. The sums are computed in short
    blocks, each seeded with the totals of later blocks, so a skewed id is spread over as many tasks
    as it has blocks. ``hot_ids`` are also salted, which is only needed when a ``keep`` column, such
    as features, prevents deduplication of samples with the same timestamp.

    Pre-aggregation does not help in sparse blocks. Their labels are shuffled to their slot as one
    row each, regardless of the number of bounds, and emit only the deltas that affect its samples.
    """
    if min(bounds.values()) < timedelta(0):
        raise ValueError("the time bound of the label join must not be negative")
    max_bound = max(bounds.values())
    time_us = F.expr("unix_micros(time_stamp) as _at")
    combined = samples.select("id", time_us, *keep).unionByName(
        labels.select("id", time_us, "true_label"), allowMissingColumns=True
    )
    events = combined.groupBy(*combined.columns).agg(F.expr("count(*) as copies"))
    keys = ["id", "_slot"]
    if hot_ids:
        keys.append("_salt")
        sample_salt = assign_salt(hot_ids, num_salts, "_at", *keep)
        label_salts = replication_salts(hot_ids, num_salts)
        salts = F.when(F.isnull("true_label"), F.array(sample_salt)).otherwise(
            label_salts
        )
        events = events.withColumn("_salt", F.explode(salts))

    sample_slot = f"array({slot('_at', max_bound)})"
    block = F.expr(_block_index_sql("_at"))
    slots = F.expr(
        f"explode(if(true_label is null, {sample_slot}, {label_slots_sql('_at', max_bound)}))"
    )
    bucketed = events.drop(*keep).withColumn("_slot", slots).withColumn("_home", block)
    labels_in_block = F.count("true_label").over(Window.partitionBy(*keys, "_home"))
    bucketed = bucketed.withColumn(
        "_lone",
        F.isnotnull("true_label") & (labels_in_block <= _SPARSE_LABEL_THRESHOLD),
    )
    block_totals = (
        bucketed.filter("not _lone")
        .select(*keys, "_home", "true_label", _label_deltas(bounds))
        .groupBy(*keys, "_home", block.alias("_block"), "true_label")
        .agg(
            F.min("_next").alias("_next"), *(F.sum(name).alias(name) for name in bounds)
        )
    )
    sparse_labels = bucketed.filter("_lone").withColumn("_block", block)
    slot_deltas = _with_relevant_deltas(block_totals, sparse_labels, keys, bounds)

    block_deltas = slot_deltas.withColumn(
        "_at", F.expr("_block + int(true_label is null)")
    )
    block_offsets = _expand_by_candidate_class(
        block_deltas.drop("_last"), keys, bounds
    ).filter("true_label is not null")
    sparse_deltas = slot_deltas.filter("_at is not null and _block <= _last").drop(
        "_last"
    )
    seeds = block_offsets.withColumn("_at", F.lit(2**62)).unionByName(sparse_deltas)

    # A filter for samples would be pushed down below the first shuffle and decode the topics again.
    sample_events = events.selectExpr(
        "*", f"explode(if(true_label is null, {sample_slot}, null)) as _slot"
    )
    dense_labels = bucketed.filter("true_label is not null and not _lone")
    block_events = sample_events.unionByName(dense_labels, allowMissingColumns=True)
    deltas = block_events.select(
        *keys, *keep, "true_label", "copies", _label_deltas(bounds)
    )
    seeded = deltas.withColumn("_block", block).unionByName(
        seeds, allowMissingColumns=True
    )
    return _expand_by_candidate_class(seeded, [*keys, "_block"], bounds).selectExpr(
        "id",
        "timestamp_micros(_at) as time_stamp",
        *keep,
        "copies",
        "_next - _at as wait_us",
        "true_label",
        *bounds,
    )


def _block_index_sql(time_sql: str) -> str:
    return f"({time_sql}) div {_BLOCK_US}"


def _expiry_times_sql(bounds: Mapping[str, timedelta]) -> dict[str, str]:
    """Return SQL, per bound, for the latest sample time that is too early to match the label."""
    return {name: f"_at - {to_micros(bound) + 1}" for name, bound in bounds.items()}


def _delta_struct_sql(
    names: Iterable[str],
    time_sql: str,
    deltas: Mapping[str, str],
    label_time_sql: str = "null",
) -> str:
    columns = (f"{deltas.get(name, '0L')} as {name}" for name in names)
    return f"struct({time_sql} as _at, bigint({label_time_sql}) as _next, {', '.join(columns)})"


def _label_deltas(bounds: Mapping[str, timedelta]) -> Column:
    """Expand a label into one row incrementing all counts and one decrement row per bound."""
    deltas = [_delta_struct_sql(bounds, "_at", dict.fromkeys(bounds, "copies"), "_at")]
    deltas += [
        _delta_struct_sql(bounds, expiry, {name: "-copies"})
        for name, expiry in _expiry_times_sql(bounds).items()
    ]
    sample_sql = _delta_struct_sql(bounds, "_at", {})
    label_sql = ", ".join(deltas)
    return F.expr(
        f"inline(if(true_label is null, array({sample_sql}), array({label_sql})))"
    )


def _with_relevant_deltas(
    block_totals: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    bounds: Mapping[str, timedelta],
) -> DataFrame:
    """Union ``block_totals``, with a null timestamp, and the label deltas that affect a count.

    ``_first`` and ``_last`` are the first and last blocks with a sample, up to the label's own. A
    count is not incremented if the label's expiry lies after ``_last``, and not decremented if it
    lies before ``_first``. For an id with a single sample, this usually leaves one delta.
    """
    running_window = Window.partitionBy(*keys).orderBy("_block")
    sample_block = F.when(F.isnull("true_label"), F.col("_block"))
    sample_range = {
        "_first": F.min(sample_block).over(running_window),
        "_last": F.max(sample_block).over(running_window),
    }
    combined = block_totals.unionByName(labels, allowMissingColumns=True).withColumns(
        sample_range
    )

    expiries = _expiry_times_sql(bounds)
    increments = {
        name: f"if({_block_index_sql(expiry)} <= _last, copies, 0L)"
        for name, expiry in expiries.items()
    }
    deltas = [_delta_struct_sql(bounds, "_at", increments, "_at")] + [
        f"if({_block_index_sql(expiry)} between _first and _last, {_delta_struct_sql(bounds, expiry, {name: '-copies'})}, null)"
        for name, expiry in expiries.items()
    ]
    totals_sql = _delta_struct_sql(
        bounds, "_at", {name: name for name in bounds}, "_next"
    )
    delta = F.expr(
        f"explode(if(_at is null, array({totals_sql}), array({', '.join(deltas)})))"
    )
    return (
        combined.filter("_last is not null")
        .withColumn("_step", delta)
        .filter("_step is not null")
        .select(*keys, "true_label", "_block", "_last", "_step.*")
        .withColumn("_block", F.expr(f"nvl({_block_index_sql('_at')}, _block)"))
    )


def _expand_by_candidate_class(
    deltas: DataFrame, keys: Sequence[str], count_cols: Collection[str]
) -> DataFrame:
    """Return each unlabeled row, plus a copy per class with a positive sum of later deltas."""
    keys_sql = ", ".join(keys)
    group_window, class_window = (
        f"over (partition by {columns} order by _at desc)"
        for columns in (keys_sql, f"{keys_sql}, _class")
    )
    classes = (
        "if(true_label is null, array_append(_ahead, true_label), array(true_label))"
    )
    candidates = F.expr(f"collect_set(true_label) {group_window}")
    next_label_time = F.expr(f"min(_next) {group_window}")
    with_candidates = deltas.withColumns(
        {"_ahead": candidates, "_next": next_label_time}
    )
    by_class = with_candidates.withColumn("_class", F.explode(F.expr(classes)))
    return (
        by_class.withColumns(
            {name: F.expr(f"sum({name}) {class_window}") for name in count_cols}
        )
        .filter(
            f"true_label is null and (_class is null or {' + '.join(count_cols)} > 0)"
        )
        .drop("true_label", "_ahead")
        .withColumnRenamed("_class", "true_label")
    )


def _join_keys(
    time_sql: str, config: JoinRule, samples: DataFrame, labels: DataFrame
) -> dict[str, tuple[Column, Column]]:
    """Map each join key other than the id to its (sample, label) column expressions."""

    def build_salt_columns(
        hot_ids: Sequence[str], skewed_df: DataFrame
    ) -> tuple[Column, Column]:
        hash_cols = [
            name for name in ("message_id", "time_stamp") if name in skewed_df.columns
        ]
        return assign_salt(hot_ids, config.salts, *hash_cols), F.explode(
            replication_salts(hot_ids, config.salts)
        )

    label_slots = F.explode(F.expr(label_slots_sql(time_sql, config.bound)))
    keys = {"_slot": (F.expr(slot(time_sql, config.bound)), label_slots)}
    if config.hot_sample_ids:
        keys["_sample_salt"] = build_salt_columns(config.hot_sample_ids, samples)
    if config.hot_label_ids:
        keys["_label_salt"] = build_salt_columns(config.hot_label_ids, labels)[::-1]
    return keys
