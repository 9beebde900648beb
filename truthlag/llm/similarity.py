"""Cluster text units, such as documents or paragraphs, into connected components of near-duplicates.

1. Units with identical shingle sets are deduplicated. One representative moves to the next step,
   and only if its set is large enough to meet the similarity threshold with a different set.
2. Units that share a MinHash band fall into the same LSH bucket. Each is compared only with the
   bucket's most central member (the hub), so a bucket of n units produces n - 1 pairs.
3. This star graph misses edges between members that are both dissimilar to the hub. Members of
   buckets that still span several components are therefore joined on their rarest shingles, across
   components only. This prefix filter (Xiao et al., 2008) is exact, so bucket sizes need no cap.

Every edge is verified against the full shingle sets, which are computed only for units that collide.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from truthlag.llm.batches import (
    to_list_array,
    map_texts,
    materialize_mapped,
    texts_with,
)
from truthlag.llm.components import connected_components
from truthlag.llm.documents import (
    broadcast_if_small,
    prepare_skew_join,
    find_later_occurrences,
    find_duplicates,
    materialization_settings,
)
from truthlag.llm.minhash import MinHashConfig, band_keys, shingle_sets
from truthlag.session import materialize_as_parquet

# Splits lowercased UTF-8 text into units, each given as (index of its first word, its words).
Splitter = Callable[[bytes], Iterable[tuple[int, list[bytes]]]]


@dataclass(frozen=True)
class SimilarityGroups:
    """Materialized clustering results: all ``units``, and in ``grouped`` those with a near-duplicate.

    Each unit has a ``node`` ID, its ``doc``, a word range from ``start`` to ``end`` and its shingle
    set ``size``. Grouped units also have ``first``, the minimum (``doc``, ``start``) in their group.
    They share an ``original`` node if and only if their shingle sets are equal.
    """

    units: DataFrame
    grouped: DataFrame


def group_similar(
    docs: DataFrame, split: Splitter, matching: MinHashConfig
) -> SimilarityGroups:
    """Cluster near-duplicate units across all texts. Units without words never match."""
    with materialization_settings(docs.sparkSession):
        return _build_similarity_groups(docs, split, matching)


def _build_similarity_groups(
    docs: DataFrame, split: Splitter, matching: MinHashConfig
) -> SimilarityGroups:
    schema = "start int, end int, size int, digest binary, buckets array<bigint>"
    raw_sketches = map_texts(
        docs, partial(_compute_sketches, split=split, matching=matching), schema
    )
    sketches = materialize_mapped(
        raw_sketches.withColumn("node", F.monotonically_increasing_id())
    )
    units = sketches.drop("digest", "buckets")

    non_empty = sketches.filter("size > 0")
    duplicates = materialize_as_parquet(
        find_later_occurrences(non_empty, ["digest"], F.col("node")).select(
            "node", "first"
        )
    )
    min_size_filter = f"100L * size >= {matching.percent}L * (size + 1L)"
    star_edges = materialize_as_parquet(
        _spokes(_exclude_nodes(sketches.filter(min_size_filter), duplicates))
    )

    endpoints = star_edges.filter(_size_filter_sql(matching.percent)).selectExpr(
        "explode(array(node, other))"
    )
    candidate_nodes = (
        find_duplicates(star_edges, ["bucket"])
        .select("node")
        .union(endpoints)
        .distinct()
    )
    candidate_units = units.join(prepare_skew_join(candidate_nodes), "node").select(
        "doc", "start", "node"
    )
    compute_shingles = partial(
        _compute_shingle_sets, split=split, length=matching.shingle_words
    )
    sets = map_texts(
        texts_with(docs, candidate_units),
        compute_shingles,
        "node bigint, set array<bigint>",
        "wanted",
    )
    sets = materialize_mapped(sets.drop("doc").dropDuplicates(["node"]))

    initial_components = connected_components(
        _confirmed(star_edges, sets, matching.percent)
    )
    unresolved_sets = sets.join(
        prepare_skew_join(_find_unresolved_nodes(star_edges, initial_components)),
        "node",
    )
    candidate_pairs = _find_prefix_candidates(unresolved_sets, matching.percent)
    missed_edges = _confirmed(
        candidate_pairs, unresolved_sets.select("node", "set"), matching.percent
    )
    components = connected_components(initial_components.union(missed_edges))

    members = materialize_as_parquet(
        units.join(_resolve_memberships(components, duplicates), "node")
    )
    first_members = materialize_as_parquet(
        members.groupBy("root").agg(F.min(F.struct("doc", "start")).alias("first"))
    )
    return SimilarityGroups(
        units, materialize_as_parquet(members.join(first_members, "root").drop("root"))
    )


def _exclude_nodes(df: DataFrame, excluded_nodes: DataFrame) -> DataFrame:
    """Anti-join on ``node``. IDs come in consecutive runs, so a bitmap shrinks the right side."""
    word_index = F.expr("shiftright(node, 6) as word")
    bit_sql = "shiftleft(1L, int(node & 63))"
    bitmasks = prepare_skew_join(
        excluded_nodes.groupBy(word_index).agg(F.expr(f"bit_or({bit_sql}) as mask"))
    )
    joined = df.select("*", word_index).join(bitmasks, "word", "left")
    return joined.filter(f"(nvl(mask, 0L) & {bit_sql}) = 0").select(*df.columns)


def _resolve_memberships(components: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Map each linked or duplicate ``node`` to its ``original`` and that node's component ``root``."""
    linked_nodes = components.selectExpr("explode(array(node, root)) as original")
    originals = linked_nodes.union(duplicates.select("first")).distinct()
    nodes = originals.selectExpr("original as node", "original").union(duplicates)
    nodes_with_roots = nodes.join(
        components.withColumnRenamed("node", "original"), "original", "left"
    )
    return nodes_with_roots.selectExpr(
        "node", "original", "nvl(root, original) as root"
    )


def _spokes(sketches: DataFrame) -> DataFrame:
    """Pair each bucket member with the hub (``other``), the member with the largest total bucket size."""
    bucket_entries = sketches.select("node", F.explode("buckets").alias("bucket"))
    collisions = find_duplicates(bucket_entries, ["bucket"]).join(
        sketches.select("node", "size"), "node"
    )
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = materialize_as_parquet(collisions.withColumn("centrality", centrality))
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "size")).alias("hub")
    )
    return (
        members.join(materialize_as_parquet(hubs), "bucket")
        .filter("node != hub.node")
        .selectExpr(
            "bucket", "node", "size", "hub.node as other", "hub.size as other_size"
        )
    )


def _size_filter_sql(percent: int) -> str:
    return f"100L * least(size, other_size) >= {percent}L * greatest(size, other_size)"


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose Jaccard similarity is at least ``percent``."""
    intersection_size = F.size(F.array_intersect("set", "other_set")).cast("bigint")
    total_size = F.size("set").cast("bigint") + F.size("other_set")
    return (
        pairs.filter(_size_filter_sql(percent))
        .selectExpr("greatest(node, other) as node", "least(node, other) as other")
        .distinct()
        .join(sets, "node")
        .join(sets.selectExpr("node as other", "set as other_set"), "other")
        .filter((100 + percent) * intersection_size >= percent * total_size)
        .select("node", "other")
    )


def _find_unresolved_nodes(star_edges: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes, with their ``root``, that share a bucket with a non-hub node of another component."""
    nodes_with_roots = star_edges.join(
        broadcast_if_small(components), "node", "left"
    ).select("bucket", "node", F.coalesce("root", "node").alias("root"))
    return (
        _filter_cross_component_keys(nodes_with_roots, "bucket")
        .select("node", "root")
        .distinct()
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key occurs in more than one component, and add the key's row ``count``."""
    is_cross_component = (F.min("root") < F.max("root")).alias("mixed")
    key_stats = df.groupBy(key).agg(F.count("*").alias("count"), is_cross_component)
    return df.join(prepare_skew_join(key_stats.filter("mixed").drop("mixed")), key)


def _find_prefix_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    With shingles ordered rarest first, the overlap of two sets is bounded by the smaller suffix
    length (``rest``) at their first shared shingle. Members of a component with the same size and
    suffix length are checked once, which avoids a self-join on large near-duplicate clusters.
    """
    shingles = sets.selectExpr(
        "node", "root", "size(set) as size", "explode(set) as shingle"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    probe_prefixes = materialize_as_parquet(
        _filter_cross_component_keys(shingles, "shingle")
        .withColumn("rest", F.row_number().over(frequency_window))
        .filter(f"100L * rest >= {percent}L * size")
        .drop("count")
    )
    index_prefixes = probe_prefixes.filter(
        f"{100 + percent}L * rest >= {2 * percent}L * size"
    ).selectExpr(
        "shingle",
        "node as other",
        "root as other_root",
        "size as other_size",
        "rest as other_rest",
    )
    index_keys = index_prefixes.drop("other").distinct()
    return (
        probe_prefixes.join(index_keys, "shingle")
        .filter("root != other_root and size >= other_size")
        .filter(
            f"{100 + percent}L * least(rest, other_rest) >= {percent}L * (size + other_size)"
        )
        .join(index_prefixes, index_keys.columns)
    )


def _compute_sketches(
    texts: list[bytes], split: Splitter, matching: MinHashConfig
) -> Iterator[list]:
    records = [
        (row_index, start, start + len(words), words)
        for row_index, text in enumerate(texts)
        for start, words in split(text)
    ]
    if records:
        row_indexes, starts, ends, units = zip(*records)
        sets = shingle_sets(units, matching.shingle_words)
        digests = [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        keys = band_keys(sets, *matching.banding())
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1]
        buckets = pa.ListArray.from_arrays(offsets, keys.ravel())
        yield [row_indexes, starts, ends, list(map(len, sets)), digests, buckets]


def _compute_shingle_sets(
    texts: list[bytes], wanted: pa.Array, split: Splitter, length: int
) -> Iterator[list]:
    records = []
    for row_index, (text, units) in enumerate(zip(texts, wanted.to_pylist())):
        words_by_start = dict(split(text))
        records += [
            (row_index, unit["node"], words_by_start[unit["start"]]) for unit in units
        ]
    row_indexes, nodes, units = zip(*records)
    yield [
        row_indexes,
        nodes,
        to_list_array(
            [shingles.view(np.int64) for shingles in shingle_sets(units, length)]
        ),
    ]
