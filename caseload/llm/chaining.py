"""Seed-chain-extend alignment for finding near-duplicate passages in two word sequences.

Seeds are chained by sparse dynamic programming (Abouelhoda and Ohlebusch, 2005). The words between
and around a chain's seeds are aligned along furthest-reaching diagonals (Ukkonen, 1985), with
X-drop termination once the score falls too far below the best so far (Zhang et al., 2000).
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise, product
from math import inf
from typing import NamedTuple

# A seed's start positions in the query and source sequences.
Anchor = tuple[int, int]

# Sentinel word that marks an excerpt boundary beyond which the document may continue.
NOT_FETCHED = -1

# Number of words compared at a time in a long run of matches.
_STRIDE = 32
# Sentinel offset for a diagonal with no alignment. It stays negative however many edits follow.
_UNREACHED = -(1 << 29)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for detecting near-duplicate passages.

    A passage has at least `min_words` words and at most one edit (word substitution, insertion or
    deletion) per `words_per_edit` words; the default is a similarity of 0.8. Candidates are found
    through seeds of `seed_words` words, and any exact match of `seeded_run` words is guaranteed to
    contain a seed. Ten edits in fifty words may leave no five-word exact match, so by default every
    4-gram is a seed. Extension stops at the end of a document, or when the score drops below its
    best by more than the cost of `patience` edits.
    """

    min_words: int = 50
    words_per_edit: int = 5
    seed_words: int = 4
    seeded_run: int = 4
    patience: int = 8

    @property
    def flank(self) -> int:
        """Number of context words a minimum-length passage may need past a chain's outer seeds."""
        return self.min_words + self.seed_words

    @property
    def seed_spacing(self) -> int:
        """Maximum distance in words between consecutive seeds."""
        return self.seeded_run - self.seed_words + 1

    @property
    def min_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source within `2 * min_words` words."""
        edits = -(-self.min_words // self.words_per_edit)
        exact_runs = self.min_words + 1 - (edits + 1) * self.seeded_run
        return max(exact_runs // self.seed_spacing, 1)


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class ExcerptTooShort(Exception):
    """Raised when an alignment reaches `NOT_FETCHED` before terminating and needs more context."""


class _Extension(NamedTuple):
    """Extension lengths in the query (`ours`) and source (`theirs`), and the edit count."""

    ours: int
    theirs: int
    edits: int


class _MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries that exclude the given rank."""

    _NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self._tree = [self._NOTHING] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        tree, node = self._tree, rank + 1
        while node < len(tree) and tree[node] < entry:
            tree[node] = entry
            node += node & -node

    def before(self, rank: int) -> tuple[float, int]:
        tree, best = self._tree, self._NOTHING
        while rank:
            if tree[rank] > best:
                best = tree[rank]
            rank &= rank - 1
        return best


def chain_anchors(anchors: Sequence[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Partition anchors, sorted by query position, into collinear chains, highest score first.

    The gap cost is the number of words skipped in both sequences, and each anchor's reward equals
    the cost of a gap of `max_gap`. The cost is a difference of coordinate sums, so the best
    predecessor is a prefix maximum over source positions, giving O(n log n) overall.
    """
    reward = 2 * max_gap
    source_positions = sorted({source_pos for _, source_pos in anchors})
    tree = _MaxFenwickTree(len(source_positions))
    scores = []
    predecessors = []
    for index, (query_pos, source_pos) in enumerate(anchors):
        rank = bisect_left(source_positions, source_pos)
        prefix_max, predecessor = tree.before(rank)
        chain_score = prefix_max - query_pos - source_pos
        scores.append(reward + max(chain_score, 0))
        predecessors.append(predecessor if chain_score >= 0 else -1)
        tree.offer(rank, (scores[-1] + query_pos + source_pos, index))

    unassigned = set(range(len(anchors)))
    for index in sorted(unassigned, key=lambda i: -scores[i]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def split_at_gaps(chain: list[Anchor], max_gap: int) -> Iterator[list[Anchor]]:
    """Split a chain at large gaps, so their words are fetched only if an alignment needs them."""
    splits = (
        i
        for i in range(1, len(chain))
        if sum(chain[i]) - sum(chain[i - 1]) > 2 * max_gap
    )
    return (chain[start:end] for start, end in pairwise([0, *splits, len(chain)]))


def align_chain(
    query: list[int], source: list[int], chain: Sequence[Anchor], config: MatchConfig
) -> Iterator[Passage]:
    """Yield the aligned passages along a chain, ending each where it would exceed the edit limit.

    Raises `ExcerptTooShort` if the excerpts are too short to determine a passage boundary.
    """
    size = config.seed_words
    current = None
    covered_end = 0
    verified_seeds = (
        Passage(x, x + size, y, y + size, 0)
        for x, y in chain
        if x + size <= len(query) and query[x : x + size] == source[y : y + size]
    )
    for seed in (*verified_seeds, None):
        if (
            current
            and seed
            and (merged := _extend_through_seed(query, source, current, seed, config))
        ):
            current = merged
            continue
        if current and current.end > covered_end:
            if passage := _extend_passage(query, source, current, config):
                covered_end = passage.end
                yield passage
        current = seed


def _extend_through_seed(
    query: list[int],
    source: list[int],
    passage: Passage,
    seed: Passage,
    config: MatchConfig,
) -> Passage | None:
    """Extend the passage through `seed`, or return None if that requires too many edits."""
    segments = (
        query[passage.end : seed.end],
        source[passage.source_end : seed.source_end],
    )
    edit_budget = (seed.end - passage.start) // config.words_per_edit - passage.edits
    edits = edit_distance(*segments, min(edit_budget, config.patience))
    if edits is None:
        return None
    return Passage(
        passage.start,
        seed.end,
        passage.source_start,
        seed.source_end,
        passage.edits + edits,
    )


def _extend_passage(
    query: list[int], source: list[int], passage: Passage, config: MatchConfig
) -> Passage | None:
    """Extend the passage in both directions.

    Returns the highest-scoring result that meets the length and similarity thresholds, or None.
    """
    start, end, source_start, source_end, edits = passage
    left_extensions = _find_extensions(
        query[:start][::-1], source[:source_start][::-1], config
    )
    right_extensions = _find_extensions(query[end:], source[source_end:], config)

    def score_extensions(*extensions: _Extension) -> tuple[int, int]:
        length = end - start + sum(ext.ours for ext in extensions)
        cost = config.words_per_edit * (edits + sum(ext.edits for ext in extensions))
        return length - cost, length

    def meets_thresholds(pair: tuple[_Extension, _Extension]) -> bool:
        score, length = score_extensions(*pair)
        return score >= 0 and length >= config.min_words

    best = max(left_extensions, key=score_extensions), max(
        right_extensions, key=score_extensions
    )
    if not meets_thresholds(best):
        valid_pairs = filter(
            meets_thresholds, product(left_extensions, right_extensions)
        )
        if not (
            best := max(
                valid_pairs, key=lambda pair: score_extensions(*pair), default=None
            )
        ):
            return None
    left, right = best
    return Passage(
        start - left.ours,
        end + right.ours,
        source_start - left.theirs,
        source_end + right.theirs,
        edits + left.edits + right.edits,
    )


def _find_extensions(
    query: list[int], source: list[int], config: MatchConfig
) -> list[_Extension]:
    """Return candidate extensions, scoring 1 per word and subtracting `words_per_edit` per edit.

    An extension can end at the best score, after a seed-length exact match, or where the sequences
    diverge. This avoids ending inside a rewritten section that has only sporadic matches.
    """
    extensions, best_score, x_drop = [], 0, config.patience * config.words_per_edit
    query_limit, source_limit = (
        len(s) - 1 if s[-1:] == [NOT_FETCHED] else inf for s in (query, source)
    )
    for edits, (min_diagonal, wavefront) in enumerate(_iter_wavefronts(query, source)):
        penalty = edits * config.words_per_edit
        furthest = None
        max_x = extensions[-1].ours if extensions else -1
        min_x = best_score - x_drop + penalty
        for diagonal, x in enumerate(wavefront, min_diagonal):
            if x < min_x:
                wavefront[diagonal - min_diagonal] = _UNREACHED
            elif x >= query_limit or (y := x + diagonal) >= source_limit:
                raise ExcerptTooShort
            elif not edits or x > max_x and y and query[x - 1] == source[y - 1]:
                max_x, furthest = x, _Extension(x, y, edits)
        if furthest:
            extensions.append(furthest)
            best_score = max(best_score, furthest.ours - penalty)
        if max_x == len(query):
            break

    def ends_with_seed(ext: _Extension) -> bool:
        size = min(config.seed_words, ext.ours, ext.theirs)
        return (
            query[ext.ours - size : ext.ours] == source[ext.theirs - size : ext.theirs]
        )

    return [
        ext
        for ext, next_ext in pairwise([*extensions, None])
        if not next_ext
        or next_ext.edits > ext.edits + 1
        or ext.ours - ext.edits * config.words_per_edit == best_score
        or ends_with_seed(ext)
    ]


def edit_distance(query: list[int], source: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds `max_edits`."""
    if query == source:
        return 0
    diagonal = len(source) - len(query)
    for edits, (min_diagonal, wavefront) in enumerate(
        islice(_iter_wavefronts(query, source), max_edits + 1)
    ):
        if 0 <= diagonal - min_diagonal < len(wavefront) and wavefront[
            diagonal - min_diagonal
        ] == len(query):
            return edits
    return None


def _iter_wavefronts(
    query: list[int], source: list[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield (min_diagonal, wavefront) for each edit count, starting at 0.

    A wavefront holds the furthest query offset `x` on each diagonal from `min_diagonal` upward.
    The corresponding source offset is `y = x + diagonal`. The caller can prune a diagonal by
    setting its entry to `_UNREACHED`.
    """
    query_len = len(query)
    source_len = len(source)
    padding = [_UNREACHED] * 2
    # Append sentinels that never match, so the inner loops need no bounds checks.
    query = [*query, object()]
    source = [*source, object()]
    min_diagonal = 0
    previous = [_UNREACHED, -1, _UNREACHED]
    while True:
        wavefront, diagonal = [], min_diagonal
        for insertion, substitution, deletion in zip(
            previous, previous[1:], previous[2:]
        ):
            # max() is inlined because this is the hot loop.
            x = (substitution if substitution > deletion else deletion) + 1
            if insertion > x:
                x = insertion
            if x > query_len or x + diagonal > source_len:
                limit = min(query_len, source_len - diagonal)
                candidates = insertion, substitution + 1, deletion + 1, _UNREACHED
                x = max([offset for offset in candidates if offset <= limit])
            if x >= 0 and query[x] == source[y := x + diagonal]:
                while query[x : x + _STRIDE] == source[y : y + _STRIDE]:
                    x, y = x + _STRIDE, y + _STRIDE
                while query[x] == source[x + diagonal]:
                    x += 1
            wavefront.append(x)
            diagonal += 1
        yield min_diagonal, wavefront
        while wavefront and wavefront[-1] < 0:
            wavefront.pop()
        if not wavefront:
            return
        while wavefront[0] < 0:
            del wavefront[0]
            min_diagonal += 1
        min_diagonal = min_diagonal - 1
        previous = padding + wavefront + padding
