"""Prefix filtering with k-wise token signatures (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

The similarity threshold bounds the number of mismatched tokens, so two similar sets must share one
of their rarest tokens. When even those are frequent, a single token yields too many candidates.
Tokens are therefore partitioned into frequency classes, and class k is indexed by k-combinations.
For no combination of n such tokens to match, at least n - k + 1 of them must be mismatched. The
prefix is extended until these mismatches add up to more than the threshold allows.

Combinations are formed only within hash groups of a class, and the group count grows with the
prefix. This keeps the number of signatures per prefix token small for any prefix length.
"""

import numpy as np

from plantdesk.llm.arrays import GOLDEN_RATIO_64, mix64, concat_ranges
from plantdesk.llm.shingles import LEVEL_SHIFT

# Minimum frequency levels for indexing tokens in pairs (32 sets) and in triples (4,096 sets).
CLASS_LEVELS = (5, 12)


def compute_prefix_signatures(
    shared_tokens: np.ndarray, size: int, percent: int
) -> np.ndarray:
    """Return signatures such that any two sets reaching ``percent`` Jaccard similarity share one.

    ``shared_tokens`` holds the tokens that also occur in other sets, rarest first. The rest of the
    set's ``size`` tokens would sort before them and count as mismatches.
    """
    min_overlap = _min_overlap(size, percent)
    min_prefix_length = len(shared_tokens) - min_overlap + 1
    if min_prefix_length <= 0:
        return shared_tokens[:0]
    # A pair matches under the smaller set's grouping, so cover every feasible smaller size.
    group_bits_range = range(
        _group_bits(min_overlap, percent), _group_bits(size, percent) + 1
    )
    return np.unique(
        np.concatenate(
            [
                _generate_signatures(shared_tokens, min_prefix_length, bits)
                for bits in group_bits_range
            ]
        )
    )


def _min_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def _group_bits(size: int, percent: int) -> int:
    """Return log2 of the group count, chosen so each group covers one or two mismatches."""
    return ((size - _min_overlap(size, percent)) // 2).bit_length()


def _generate_signatures(
    tokens: np.ndarray, min_prefix_length: int, group_bits: int
) -> np.ndarray:
    levels = (tokens >> LEVEL_SHIFT).astype(np.int64)
    if levels[min_prefix_length - 1] < CLASS_LEVELS[0]:
        return mix64(tokens[:min_prefix_length])
    arities = np.searchsorted(CLASS_LEVELS, levels, side="right") + 1
    groups = arities << group_bits | (tokens % (1 << group_bits)).astype(np.int64)

    group_order = np.argsort(groups, kind="stable")
    rank_in_group = np.empty_like(group_order)
    rank_in_group[group_order] = concat_ranges(
        0, np.unique(groups, return_counts=True)[1]
    )
    covered_mismatches = np.cumsum(rank_in_group >= arities - 1)
    prefix = group_order[
        group_order <= np.searchsorted(covered_mismatches, min_prefix_length)
    ]
    signatures = _hash_combinations(
        mix64(tokens[prefix]), groups[prefix], arities[prefix]
    )
    if covered_mismatches[-1] >= min_prefix_length:
        return signatures
    # The set is too small for combinations alone. Add single-token signatures so such sets match.
    return np.concatenate([signatures, mix64(tokens[:min_prefix_length])])


def _hash_combinations(
    hashes: np.ndarray, groups: np.ndarray, arities: np.ndarray
) -> np.ndarray:
    """Hash every k-combination within each group, where k is its arity. Groups must be sorted."""
    remaining_in_group = (
        np.searchsorted(groups, groups, side="right") - np.arange(len(groups)) - 1
    )
    signatures = []
    last_indices = np.arange(len(groups))
    partial_hashes = hashes
    for arity in range(1, len(CLASS_LEVELS) + 2):
        is_complete = arities[last_indices] == arity
        signatures.append(partial_hashes[is_complete])
        extension_counts = remaining_in_group[last_indices] * ~is_complete
        last_indices = concat_ranges(last_indices + 1, extension_counts)
        partial_hashes = (
            np.repeat(partial_hashes, extension_counts) * GOLDEN_RATIO_64
            + hashes[last_indices]
        )
    return np.concatenate(signatures)
