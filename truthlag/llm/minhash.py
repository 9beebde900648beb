"""Compute shingle sets and one-permutation MinHash LSH bands for a batch of texts within a task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, pairwise

import numpy as np
from xxhash import xxh3_64_intdigest


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and recall target for near-duplicate detection.

    Two texts match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at
    least ``percent`` percent. ``miss`` is the maximum LSH false negative rate at that threshold;
    it is far lower for more similar pairs. A signature has at most ``bins`` values.
    """

    percent: int = 80
    shingle_words: int = 5
    bins: int = 256
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and self.shingle_words > 0 and 0 < self.miss < 1
        ):
            raise ValueError(f"impossible settings: {self}")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)``, maximizing rows within the recall target to reduce collisions."""
        for rows in range(self.bins, 0, -1):
            for bands in range(1, self.bins // rows + 1):
                if math.pow(1 - (self.percent / 100) ** rows, bands) <= self.miss:
                    return bands, rows
        raise ValueError(
            f"{self.bins} bins are too few to miss no more than {self.miss}"
        )


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes. Requires at least ``length`` hashes."""
    return np.correlate(hashes, _hash_multipliers(length), "valid")


def shingle_set(words: Sequence[bytes], length: int) -> np.ndarray:
    """Return the sorted, distinct shingle hashes. Fewer than ``length`` words form one shingle."""
    return shingle_sets([words], length)[0]


def shingle_sets(
    word_lists: Sequence[Sequence[bytes]], length: int
) -> list[np.ndarray]:
    """Compute the ``shingle_set`` of each word list in one batch, since most lists may be short.

    Zero padding after each list stops shingles from crossing into the next list, and pads lists
    that are shorter than one shingle.
    """
    sizes = np.array([len(words) for words in word_lists])
    pad_offsets = np.arange(len(word_lists)) * length
    flat_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(word_lists)), np.uint64, sizes.sum()
    )
    padded = np.zeros(len(flat_hashes) + len(word_lists) * length, np.uint64)
    padded[np.arange(len(flat_hashes)) + np.repeat(pad_offsets, sizes)] = flat_hashes

    counts = np.maximum(sizes - length + 1, sizes > 0)
    offsets = np.append(0, counts.cumsum())
    positions = np.arange(offsets[-1]) + np.repeat(
        sizes.cumsum() - sizes + pad_offsets - offsets[:-1], counts
    )
    hashes = window_hashes(padded, length)[positions]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = run_start_mask(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    distinct_hashes, offsets = hashes[is_first], offsets - np.flatnonzero(
        ~is_first
    ).searchsorted(offsets)
    return [distinct_hashes[start:end] for start, end in pairwise(offsets.tolist())]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def minhash_signatures(sets: Sequence[np.ndarray], bins: int) -> np.ndarray:
    """Return one signature per ``shingle_set``. Their match rate estimates Jaccard similarity.

    One-permutation hashing assigns shingles to bins and keeps each bin's minimum (Li, Owen and
    Zhang, 2012). Each empty bin probes the others in its own random order and copies the first
    non-empty one (optimal densification; Shrivastava, 2017). Empty sets get all-zero signatures.
    """
    hashes = np.concatenate(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    bin_ids = (((hashes >> 32) * bins) >> 32).astype(np.int64)
    flat_indices = np.repeat(np.arange(len(sets)) * bins, sizes) + bin_ids
    is_bin_min = run_start_mask(flat_indices)
    min_hashes = np.zeros(len(sets) * bins, np.uint64)
    min_hashes[flat_indices[is_bin_min]] = hashes[is_bin_min]

    # Sort by descending filled-bin count so the sets with an n-th filled bin always form a prefix.
    filled_bins = bin_ids[is_bin_min]
    counts = np.bincount(flat_indices[is_bin_min] // bins, minlength=len(sets))
    order, (probes, probe_ranks) = np.argsort(-counts), _probe_sequences(bins)
    starts = (counts.cumsum() - counts)[order]
    min_ranks = np.full((len(sets), bins), bins - 1, probe_ranks.dtype)
    for n, n_rows in enumerate(
        np.searchsorted(-counts[order], -np.arange(counts.max()))
    ):
        active_ranks = min_ranks[:n_rows]
        np.minimum(
            active_ranks,
            probe_ranks.take(filled_bins[starts[:n_rows] + n], axis=0),
            out=active_ranks,
        )
    source_indices = probes.take(min_ranks[order.argsort()] + np.arange(bins) * bins)
    source_indices += np.arange(len(sets))[:, None] * bins
    return min_hashes.take(source_indices)


def band_keys(sets: Sequence[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """Return one LSH bucket key per set and band. Buckets are not shared across bands."""
    values = minhash_signatures(sets, bands * rows) * _hash_multipliers(bands * rows)
    return values.reshape(len(sets), bands, rows).sum(axis=2).view(np.int64)


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    """Return pseudorandom multipliers that are deterministic across processes."""
    return word_hashes([b"multiplier %d" % i for i in range(count)]) | 1


@cache
def _probe_sequences(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's probe sequence (itself first) and its rank in every bin's sequence."""
    sort_keys = _hash_multipliers(bins * bins).reshape(bins, bins).T.copy()
    np.fill_diagonal(sort_keys, 0)
    probes = sort_keys.argsort()
    return probes, probes.argsort().T.astype(np.min_scalar_type(bins - 1), order="C")
