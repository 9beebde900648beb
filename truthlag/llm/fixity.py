"""Audit the integrity of web archive replicas using Merkle trees.

Record hashes are aggregated into ordered offset ranges, then files, then hash buckets of files
(``shelf``), and finally one root. Fan-out is bounded, so no task has to collect an entire file.
Two replicas are equal if their root hashes match. Otherwise the audit descends level by level,
comparing only the children of mismatched nodes.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from truthlag.llm.documents import broadcast_if_small
from truthlag.llm.warc import SPLIT_BYTES, read_archive
from truthlag.session import materialize_as_parquet

# Key expression for each level, root to leaf. A node at depth d is keyed by the first d + 1 columns.
_LEVEL_KEY_EXPRS = {
    "root": "0",
    "shelf": "pmod(xxhash64(file), 4096)",
    "file": "file",
    "section": "shiftright(offset, 24)",
    "block": "shiftright(offset, 16)",
    "offset": "offset",
}
_LEAF_DEPTH = len(_LEVEL_KEY_EXPRS) - 1


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored in a folder as one Parquet table per level, reusable in later audits."""

    spark: SparkSession
    folder: str

    def level(self, depth: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/level-{depth}")

    def root(self) -> str | None:
        """Return the root hash of the archive, or None if the archive is empty."""
        root_row = self.level(0).first()
        return root_row and root_row["hash"].hex()


def build_tree(
    spark: SparkSession, archive: str, folder: str, split_bytes: int = SPLIT_BYTES
) -> MerkleTree:
    """Hash every byte of an archive and write its Merkle tree to a new folder.

    Large files are read in splits of about ``split_bytes``. The split size does not affect the tree.
    """
    tree = MerkleTree(spark, folder)
    key_exprs = [f"{expr} as {name}" for name, expr in _LEVEL_KEY_EXPRS.items()]
    records = read_archive(spark, archive, contents=False, split_bytes=split_bytes)
    leaves = records.selectExpr(
        *key_exprs, "unhex(sha256) as hash", "length", "record_id", "url"
    )
    leaves.write.parquet(f"{folder}/level-{_LEAF_DEPTH}")
    for depth in reversed(range(_LEAF_DEPTH)):
        *parent_keys, child_key = _name(depth + 1)
        children_json = F.to_json(
            F.sort_array(F.collect_list(F.struct(child_key, "hash")))
        )
        digest = F.unhex(F.sha2(children_json, 256)).alias("hash")
        tree.level(depth + 1).groupBy(*parent_keys).agg(digest).write.parquet(
            f"{folder}/level-{depth}"
        )
    return tree


def audit_replica(reference: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return mismatches as ``file``, ``offset``, ``length``, ``record_id``, ``url`` and ``fault``.

    A reference record is "moved" if its bytes appear elsewhere in the replica's file (e.g. after a
    deletion or insertion), otherwise "changed" if different bytes start at its offset, otherwise
    "missing". Any other differing replica bytes are "unexpected". Identical archives, including
    two empty ones, return no rows. Duplicates and records without an id or URL are audited too.
    """
    mismatches = _differing(reference.level(0), replica.level(0), 0)
    for depth in range(1, _LEAF_DEPTH + 1):
        parent_keys = _name(depth - 1)
        parents = broadcast_if_small(mismatches.select(*parent_keys))
        children = (
            tree.level(depth).join(parents, parent_keys, "semi")
            for tree in (reference, replica)
        )
        mismatches = _differing(*children, depth)
    return _classify_faults(mismatches)


def _name(depth: int) -> list[str]:
    return list(_LEVEL_KEY_EXPRS)[: depth + 1]


def _differing(expected: DataFrame, found: DataFrame, depth: int) -> DataFrame:
    """Return the nodes that are missing from either side or have mismatched hashes."""
    join_keys, node = _name(depth), F.struct("*")
    sides = expected.select(*join_keys, node.alias("expected")), found.select(
        *join_keys, node.alias("found")
    )
    return materialize_as_parquet(
        DataFrame.join(*sides, join_keys, "full").filter(
            "not expected.hash <=> found.hash"
        )
    )


def _classify_faults(mismatches: DataFrame) -> DataFrame:
    joined = mismatches
    for side, other_side in (("expected", "found"), ("found", "expected")):
        other_hashes = mismatches.select(
            F.struct("file", f"{other_side}.hash").alias(f"{side}_elsewhere")
        )
        hash_matches = F.struct("file", f"{side}.hash") == F.col(f"{side}_elsewhere")
        joined = joined.join(
            other_hashes.distinct(), F.isnotnull(side) & hash_matches, "left"
        )
    fault = (
        F.when(F.isnull("expected"), "unexpected")
        .when(F.isnotnull("expected_elsewhere"), "moved")
        .when(F.isnotnull("found"), "changed")
        .otherwise("missing")
    )
    record = F.coalesce("expected", "found")
    record_cols = (record[name].alias(name) for name in ("length", "record_id", "url"))
    is_move_target = F.isnull("expected") & F.isnotnull("found_elsewhere")
    return joined.filter(~is_move_target).select(
        "file", "offset", *record_cols, fault.alias("fault")
    )
