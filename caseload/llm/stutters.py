"""Prune passage matches between stutters (runs of one repeated word) for all offsets at once.

Two 40-word stutters of the same word share a seed at over a thousand offset pairs. Whichever pair
an alignment starts from, it exits both stutters at their ends, so the surrounding context gives an
upper bound on the match.
"""

from typing import NamedTuple

import numpy as np

from caseload.llm.chaining import MatchConfig

_SIDES = np.arange(2)[:, None]


class Stutters(NamedTuple):
    """Each stutter's repeated word, length, and context words on both sides, nearest first.

    Words are stored as 16 bits of their hash, with zero for padding. Hash collisions only loosen
    the upper bound.
    """

    words: np.ndarray
    lengths: np.ndarray
    sides: np.ndarray

    def take(self, indices: np.ndarray | int) -> "Stutters":
        return Stutters(*(column[indices] for column in self))


def find_alignable_repeats(
    query: Stutters,
    candidates: Stutters,
    min_words: int,
    min_matches: int,
    matching: MatchConfig,
) -> np.ndarray:
    """Return the indices of candidates that could align with the single `query` stutter.

    An alignment must span at least `min_words` words and match at least `min_matches`.
    """
    vocabulary = np.unique([0, query.words, *query.sides.ravel().tolist()])
    hash_to_id = np.zeros(1 << 16, np.uint16)
    vocab_size = len(vocabulary)
    hash_to_id[vocabulary] = np.arange(vocab_size)
    word_id = hash_to_id[query.words]
    query_context = hash_to_id[query.sides]
    distances = np.arange(1, query_context.shape[1] + 1, dtype=np.int16)
    max_edits = distances // matching.words_per_edit + matching.patience + 1

    def mask_reachable(is_match: np.ndarray) -> np.ndarray:
        """Return a mask of the matches an alignment can reach if each mismatch costs one edit."""
        over_budget = np.cumsum(~is_match, axis=-1, dtype=np.int16) > max_edits
        ends = np.where(
            over_budget.any(axis=-1), over_budget.argmax(axis=-1), len(distances)
        )
        return is_match & (distances <= ends.astype(np.int16)[..., None])

    nearest_words = candidates.sides[
        ..., : np.count_nonzero(distances <= max_edits) + 1
    ]
    indices = np.flatnonzero(
        hash_to_id.take(nearest_words).any(axis=(1, 2))
        | (candidates.lengths >= min_matches)
    )
    candidate_context = hash_to_id.take(candidates.sides[indices])
    candidate_counts = bincount_last_axis(
        candidate_context * mask_reachable(candidate_context > 0), vocab_size
    )
    candidate_counts[..., 0] = 0
    matched = mask_reachable(
        (candidate_counts > 0)[:, _SIDES, query_context] | (query_context == word_id)
    )
    is_long_enough = (matched * distances).max(axis=2).sum(
        axis=1
    ) + query.lengths >= min_words

    indices = indices[is_long_enough]
    candidate_counts = candidate_counts[is_long_enough].sum(axis=1)
    query_counts = bincount_last_axis(
        query_context * matched[is_long_enough], vocab_size
    ).sum(axis=1)
    query_counts[:, word_id] += query.lengths
    candidate_counts[:, word_id] += candidates.lengths[indices]
    return indices[
        np.minimum(query_counts, candidate_counts).sum(axis=1) >= min_matches
    ]


def bincount_last_axis(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Count occurrences of each value in `range(num_bins)` along the last axis."""
    rows = values.reshape(-1, values.shape[-1])
    bin_ids = rows + num_bins * np.arange(len(rows))[:, None]
    return np.bincount(bin_ids.ravel(), minlength=num_bins * len(rows)).reshape(
        *values.shape[:-1], num_bins
    )
