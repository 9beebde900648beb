"""Interleave sources so that every contiguous range of the mixture follows the target weights.

The mixture is a sequence of slots. Each slot takes the next point of the van der Corput sequence
(0, 1/2, 1/4, 3/4, 1/8, ...) and is assigned to the source whose cumulative weight interval
contains that point. Each source is shuffled and packed into blocks with a fixed word count, and
its n-th block fills its n-th slot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from truthlag.functions.constants import let
from truthlag.llm import text as T
from truthlag.llm.documents import broadcast_if_small, document_key
from truthlag.operators.scans import with_running_aggregate
from truthlag.session import materialize_as_parquet

# Each shuffled source is split into 2 ** _STRETCH_BITS buckets, whose offsets are summed separately.
_STRETCH_BITS = 12
_POINTS_PER_CHUNK = 256


@dataclass(frozen=True)
class MixturePlan:
    """The layout of a data mixture, without the document text.

    ``sizes`` holds the word count per ``doc`` and ``source``. ``targets`` holds each source's
    ``source_size`` and ``target`` in words. ``pieces`` maps document word ranges (``start`` to
    ``end``) to their ``slot``, ``position`` within the slot, and ``epoch``.
    """

    sizes: DataFrame
    targets: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return the words ``taken`` per document across epochs, with its source's size and target."""
        piece_sizes = self.pieces.select(
            "doc", "source", (F.col("end") - F.col("start")).alias("taken")
        )
        doc_usage = (
            self.sizes.unionByName(piece_sizes, allowMissingColumns=True)
            .groupBy("doc", "source")
            .agg(
                F.max("size").alias("size"), F.zeroifnull(F.sum("taken")).alias("taken")
            )
        )
        return _join_on_source(
            doc_usage, self.targets.select("source", "source_size", "target")
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the pieces with ``doc_id`` and ``text`` from the ``docs`` used to build the plan."""
        piece_cols = [name for name in self.pieces.columns if name != "doc"]
        pieces_by_doc = self.pieces.groupBy("doc").agg(
            F.collect_list(F.struct(*piece_cols)).alias("pieces")
        )
        word_pattern = F.lit(f"[^{T.WHITE_SPACE}]+[{T.WHITE_SPACE}]*")

        def extract_pieces(words: Column) -> Column:
            def with_text(piece: Column) -> Column:
                piece_words = T.between(words, piece["start"], piece["end"])
                return piece.withField("text", F.concat_ws("", piece_words))

            return F.transform("pieces", with_text)

        # The join key types must match exactly, or the join would shuffle the texts a second time.
        join_key = (
            document_key().cast(pieces_by_doc.schema["doc"].dataType).alias("doc")
        )
        joined = (
            docs.select(join_key, "text")
            .dropDuplicates(["doc"])
            .join(pieces_by_doc, "doc")
        )
        pieces = let(F.regexp_extract_all("text", word_pattern, 0), extract_pieces)
        return joined.select("doc.doc_id", F.inline(pieces))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``share`` times the corpus word count, using a ``weight`` per ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others
    by weight. Targets are rounded to the nearest word, so a source's last block may be partial.
    The plan is deterministic for the same rows and seed.

    Null is a valid source. Sources without a positive weight contribute nothing, and multiple
    weights for a source are summed. Null and empty texts have no words. Rows are deduplicated on
    id, text and source. Other columns are ignored. Empty input produces an empty mixture.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "the share must not be negative, and epochs and blocks must be positive"
        )
    word_count = F.size(T.split_words("text")).cast("bigint").alias("size")
    sizes = materialize_as_parquet(
        docs.select(document_key(), "source", word_count).distinct()
    )
    targets = materialize_as_parquet(
        _with_quotas(_allocate_targets(sizes, weights, share, max_epochs), block_words)
    )
    pieces = _pack_blocks(sizes, targets, block_words, seed).join(
        schedule_slots(targets), ["low", "rank"]
    )
    piece_cols = ["slot", "position", "doc", "source", "epoch", "start", "end"]
    return MixturePlan(sizes, targets, pieces.select(*piece_cols))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to the sources, sorted by name with null last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(map(float, pattern)))[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def schedule_slots(quotas: DataFrame) -> DataFrame:
    """Compute each point's global ``slot`` and its ``rank`` among its source's slots.

    Points are the integers in ``[0, n_slots)``, and each source owns the range ``[low, high)``.
    Both values are derived from the point's bits, which avoids a single-partition sort per source.
    """
    low, last = F.col("low"), F.col("high") - 1
    chunk, point = F.col("chunk"), F.col("point")
    n_partitions = int(quotas.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_points = F.sequence(chunk, F.least(chunk + _POINTS_PER_CHUNK - 1, last))
    points = (
        quotas.filter(last >= low)
        .withColumn("chunk", F.explode(F.sequence(low, last, F.lit(_POINTS_PER_CHUNK))))
        .repartition(n_partitions, "chunk")
        .withColumn("point", F.explode(chunk_points))
    )
    rank = _van_der_corput_rank(point, F.col("high")) - _van_der_corput_rank(point, low)
    slot = _van_der_corput_rank(point, F.col("n_slots"))
    return points.select("low", rank.alias("rank"), slot.alias("slot"))


def _van_der_corput_rank(point: Column, limit: Column) -> Column:
    """Count the points below ``limit`` that precede ``point`` in the van der Corput sequence.

    The sequence is in bit-reversed order, so an earlier point has a zero at one of this point's set
    bits and matches it on all lower bits. For each set bit, these form an arithmetic progression.
    """

    def add_predecessors(acc: Column, bit: Column) -> Column:
        bit_value = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
        n_preceding = F.call_function(
            "shiftright", limit - point % bit_value + 2 * bit_value - 1, bit + 1
        )
        return acc + F.when(point.bitwiseAND(bit_value) != 0, n_preceding).otherwise(0)

    bits = F.sequence(F.lit(0), F.length(F.bin(point)) - 1)
    return F.aggregate(bits, F.lit(0).cast("bigint"), add_predecessors)


def _allocate_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate the word budget by water-filling, with one row per source.

    Sources saturate in order of capacity / weight. Each candidate prefix of saturated sources
    implies a level (words per unit weight) for the rest. The maximum of these is the solution.
    """
    sources = (
        sizes.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            F.sum("weight").cast("double").alias("weight"),
        )
        .filter(F.isnotnull("source_size"))
    )
    weight = F.greatest("weight", F.lit(0.0))
    capacity = F.col("source_size") * max_epochs
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    saturated_capacity = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = F.sum(weight).over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    level = F.try_divide(
        share * F.sum("source_size").over(global_window) - saturated_capacity,
        remaining_weight,
    )
    target = F.least(
        capacity, weight * F.zeroifnull(F.max("level").over(global_window))
    )
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative weight interval, measured in blocks."""
    n_blocks = F.expr(f"(quota + {block_words - 1}) div {block_words}")
    high = F.sum(n_blocks).over(Window.orderBy(F.asc_nulls_last("source")))
    return targets.withColumn("quota", F.round("target").cast("bigint")).withColumns(
        {
            "low": high - n_blocks,
            "high": high,
            "n_slots": F.sum(n_blocks).over(Window.partitionBy()),
        }
    )


def _pack_blocks(
    sizes: DataFrame, targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's documents, reshuffled every epoch, and split them into blocks."""
    active_sources = targets.filter("quota > 0").select(
        "source", "source_size", "quota", "low"
    )
    shuffled = (
        _join_on_source(sizes.filter("size > 0"), active_sources)
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
        )
        .withColumn("draw", F.xxhash64(F.lit(seed).cast("bigint"), "epoch", "doc"))
    )
    bucket = F.shiftright("draw", 64 - _STRETCH_BITS)
    running_totals = with_running_aggregate(
        shuffled, "reach", F.sum, "size", ["draw", "doc"], ["low", "epoch"], bucket
    )
    offset = F.col("offset")
    block_start = F.col("rank") * block_words
    ranks_expr = f"sequence(offset div {block_words}, (stop - 1) div {block_words})"
    return (
        running_totals.withColumn(
            "offset", F.expr("epoch * source_size + reach - size")
        )
        .filter("offset < quota")
        .withColumn("stop", F.least(offset + F.col("size"), F.col("quota")))
        .withColumn("rank", F.explode(F.expr(ranks_expr)))
        .withColumns(
            {
                "position": F.greatest(offset - block_start, F.lit(0)).cast("int"),
                "start": F.greatest(block_start - offset, F.lit(0)).cast("int"),
                "end": (
                    F.least(block_start + block_words, F.col("stop")) - offset
                ).cast("int"),
            }
        )
    )


def _join_on_source(df: DataFrame, source_stats: DataFrame) -> DataFrame:
    lookup = broadcast_if_small(source_stats.withColumnRenamed("source", "of"))
    return df.join(lookup, F.col("source").eqNullSafe(F.col("of"))).drop("of")
