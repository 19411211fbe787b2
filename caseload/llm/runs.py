"""Group repeated seeds into runs and prune, by position alone, those that cannot be in a passage.

An edit invalidates the `seed_words` seeds that contain it, and a passage shares all its other seeds
with its source. Seeds absent from every earlier document therefore give a lower bound on the number
of edits, which rules out most common phrases before their words are fetched.
"""

from typing import NamedTuple

import numpy as np

from caseload.llm.batches import is_run_start
from caseload.llm.chaining import MatchConfig
from caseload.llm.seeds import Anchors

_RANK_LIMITS = np.iinfo(np.int64)


class AnchorFeasibility(NamedTuple):
    """Each anchor's run index, with flags for the repeated passages that could contain it.

    `possible` means a passage could match some earlier document, and `with_origin` that it could
    match the first document containing the seed. `speaks` marks representative runs: at least one
    of the runs that any passage shares with its source has this flag.
    """

    runs: np.ndarray
    possible: np.ndarray
    with_origin: np.ndarray
    speaks: np.ndarray


def assess_anchors(
    anchors: Anchors, is_selected: np.ndarray, matching: MatchConfig
) -> AnchorFeasibility:
    """Compute feasibility flags for the anchors marked by `is_selected`.

    `anchors` must contain all anchors of its documents, in order. A run is either a sequence of
    seeds that are consecutive in both the document and their source, or the single seed of a
    stutter (one word repeated consecutively).
    """
    positions = anchors.positions()
    source_step = np.diff(anchors.source_places, prepend=0)
    is_adjacent = (np.diff(positions, prepend=0) == 1) & ~is_run_start(anchors.sources)
    is_repeat = is_adjacent & (source_step == 0)
    is_stutter = is_repeat | np.roll(is_repeat, -1)
    is_start = ~(
        is_repeat
        | is_adjacent & (source_step == 1) & ~is_stutter & ~np.roll(is_stutter, 1)
    )
    start_idx = np.flatnonzero(is_start)
    run_ids = np.cumsum(is_start) - 1
    starts = positions[is_start]
    ends = positions[np.roll(is_start, -1)]
    source_ids = anchors.sources[is_start]
    is_cross_doc = source_ids != anchors.doc_ids[is_start]

    def check_feasibility(is_candidate: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        is_feasible = np.zeros(len(start_idx), bool)
        columns = (
            column[is_cross_doc] for column in (starts, ends, ranks, is_candidate)
        )
        is_feasible[is_cross_doc] = may_lie_in_passage(*columns, matching)
        return is_feasible

    possible = check_feasibility(
        np.logical_or.reduceat(is_selected, start_idx), np.zeros_like(source_ids)
    )
    # Long runs always need a lookup, so they rank highest. Among the rest, a seed first seen late
    # in the corpus occurs in few documents, and a stutter occurs in the most.
    rarity = np.where(
        ends - starts + 1 >= matching.min_seeds, _RANK_LIMITS.max, source_ids
    )
    rarity[is_stutter[is_start]] = _RANK_LIMITS.min
    flags = (
        possible,
        check_feasibility(possible, source_ids),
        check_feasibility(possible, rarity),
    )
    return AnchorFeasibility(run_ids, *(flag[run_ids] for flag in flags))


def may_lie_in_passage(
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
    is_candidate: np.ndarray,
    matching: MatchConfig,
) -> np.ndarray:
    """Return a mask of the candidate runs a passage could match without any higher-ranked run.

    Runs must be sorted by position, and `ends` are inclusive.
    """
    seed_len = matching.seed_words
    edit_cost = matching.words_per_edit
    min_seeds = matching.min_seeds
    if matching.seed_spacing > 1 or edit_cost <= seed_len:
        return is_candidate
    seed_counts = ends - starts + 1
    short_runs = np.flatnonzero(is_candidate & (seed_counts < min_seeds))
    right_scores = _compute_run_scores(starts, ends, ranks, short_runs, matching)
    left_scores = _compute_run_scores(
        -ends[::-1], -starts[::-1], ranks[::-1], len(ranks) - 1 - short_runs, matching
    )
    missing_seeds = np.maximum(
        min_seeds - seed_counts[short_runs] - np.arange(min_seeds)[:, None], 0
    )
    total_scores = left_scores + np.take_along_axis(right_scores, missing_seeds, axis=0)
    is_feasible = is_candidate.copy()
    is_feasible[short_runs] = (
        total_scores.max(axis=0) + seed_len * (seed_counts[short_runs] + seed_len - 1)
        >= 0
    )
    return is_feasible


def _compute_run_scores(
    starts: np.ndarray,
    ends: np.ndarray,
    ranks: np.ndarray,
    run_ids: np.ndarray,
    matching: MatchConfig,
) -> np.ndarray:
    """Return the best forward extension scores for each of `run_ids`, scaled by `seed_words`.

    Row `n` holds the best score with at least `n` matched seeds. The edit count is minimized by
    placing each edit as late as possible, where it invalidates as many seeds as it can.
    """
    seed_len = matching.seed_words
    edit_cost = matching.words_per_edit
    min_seeds = matching.min_seeds
    min_score = -seed_len * (edit_cost * (matching.patience + 2) + min_seeds)
    best_scores = np.full((min_seeds, len(run_ids)), -np.inf)
    best_scores[0] = 0
    state = (
        np.arange(len(run_ids)),
        run_ids + 1,
        ranks[run_ids],
        ends[run_ids],
        np.zeros_like(run_ids),
    )
    is_active = run_ids + 1 < len(ranks)
    while is_active.any():
        columns, next_runs, base_ranks, base_ends, matches = (
            array[is_active] for array in state
        )
        is_viable = (
            edit_cost * matches
            - (edit_cost - seed_len) * (starts[next_runs] - base_ends - 1)
            >= min_score
        )
        match_starts = (
            starts[next_runs] + (base_ends + matches + 1 - starts[next_runs]) % seed_len
        )
        new_matches = np.maximum(ends[next_runs] - match_starts + 1, 0) * (
            is_viable & (ranks[next_runs] <= base_ranks)
        )
        matches = matches + new_matches
        scores = edit_cost * matches - (edit_cost - seed_len) * (
            ends[next_runs] - base_ends
        )
        rows = np.minimum(matches, min_seeds - 1)
        best_scores[rows, columns] = np.maximum(best_scores[rows, columns], scores)
        state = columns, next_runs + 1, base_ranks, base_ends, matches
        is_active = (
            is_viable & (best_scores[-1, columns] < 0) & (next_runs + 1 < len(ranks))
        )
    return np.maximum.accumulate(best_scores[::-1])[::-1]
