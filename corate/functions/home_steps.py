"""Per-partition aggregations over posting list co-occurrences. Each step yields rows in chunks.

``hubs`` are high-frequency members whose posting lists are skipped; see ``operators.sweeps``. This
module is pickled by value and shipped to the executors with each task.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import cloudpickle

from corate.functions.list_parcels import (
    Columns,
    Home,
    Meetings,
    is_first,
    match_sorted_keys,
    expand_ranges,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Pairs are hashed to this many bits, enough to keep the filter sparse for a single chunk.
_SLOT_BITS = 21
_GOLDEN_RATIO_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def asked_co_ratings(
    home: Home, hubs: Sequence[int], traits: Sequence[str]
) -> Iterator[Columns]:
    """Yield a row per ``member`` requested by set a and set b that rated it, with ``rating_b``.

    Each row includes the pair's Pearson sums and both sets' ``traits``. Pairs with fewer than two
    common members are dropped.
    """
    row_ratings = home.column("rating")
    hub_ratings = _build_hub_rating_matrix(home, hubs)
    hub_requests = [home.trait(f"asks_{rank}") for rank in range(len(hubs))]
    id_attributes = {"id": home.ids} | {name: home.trait(name) for name in traits}
    entry_keys = home.lists[home.listed] << 32 | home.numbers[home.listed]
    find_cooccurrences = partial(
        _find_requested_cooccurrences,
        home,
        sum(hub_requests, np.zeros(len(home.ids), np.int64)) > 0,
    )
    for own, cooc, n_common, skipped_hub_ranks in _iter_overlaps(
        home, hub_ratings, find_cooccurrences
    ):
        valid_pairs = np.flatnonzero((n_common > 1) & (cooc.a != cooc.b))
        a, b = cooc.a[valid_pairs], cooc.b[valid_pairs]
        pairs, entries = _match_requested_lists(
            home, own[~home.is_listed[own]], a, b, entry_keys
        )
        matches = [(valid_pairs[pairs], home.members[entries], row_ratings[entries])]
        for hub, request_counts, ratings in zip(hubs, hub_requests, hub_ratings):
            pairs = np.repeat(valid_pairs, request_counts[a] * ~np.isnan(ratings[b]))
            matches.append((pairs, np.full(len(pairs), hub), ratings[cooc.b[pairs]]))
        pairs, members, ratings = map(np.concatenate, zip(*matches))

        side_indices = {"a": cooc.a[pairs], "b": cooc.b[pairs]}
        columns = {
            f"{name}_{s}": values[side_indices[s]]
            for name, values in id_attributes.items()
            for s in "ab"
        }
        columns |= {"member": members, "rating_b": ratings, "n_common": n_common[pairs]}
        rank = skipped_hub_ranks[pairs]
        hub_terms = _pearson_terms(
            *(np.where(rank < 0, 0.0, hub_ratings[rank, side_indices[s]]) for s in "ab")
        )
        for name, term in _pearson_terms(
            row_ratings[cooc.rows], row_ratings[cooc.entries]
        ).items():
            columns[name] = np.bincount(cooc.pairs, term)[pairs] + hub_terms[name]
        yield columns


def level_tallies(
    home: Home, hubs: Sequence[int], levels: Sequence[float]
) -> Iterator[Columns]:
    """Yield ``id, jaccard, n_pairs``: each set's top score, and null-id pair counts per level.

    A pair is counted at the highest of the sorted ``levels`` it reaches, weighted by the number of
    duplicates of both sets. For each common hub, that weight is subtracted from the level the pair
    would reach with only one common member.
    """
    sizes = home.trait("n")
    n_copies = home.trait("n_copies")
    hub_ratings = _build_hub_rating_matrix(home, hubs)
    has_hub = ~np.isnan(hub_ratings[:-1])
    null_ids = np.ma.masked_all(len(levels), np.int64)
    for a, b, scores in _iter_jaccard_scores(home, sizes, hub_ratings):
        group_starts = np.flatnonzero(is_first(a))
        max_scores = np.maximum.reduceat(scores, group_starts)
        yield {
            "id": home.ids[a[group_starts]],
            "jaccard": max_scores,
            "n_pairs": np.zeros_like(group_starts),
        }

        is_canonical = a < b
        a, b, scores = a[is_canonical], b[is_canonical], scores[is_canonical]
        n_pairs = n_copies[a] * n_copies[b]
        level_counts = np.zeros(len(levels), np.int64)
        np.add.at(level_counts, np.searchsorted(levels, scores, "right") - 1, n_pairs)
        if hubs:
            single_overlap_levels = (
                np.searchsorted(levels, 1 / (sizes[a] + sizes[b] - 1), "right") - 1
            )
            np.add.at(
                level_counts,
                single_overlap_levels,
                -n_pairs * sum(mask[a] & mask[b] for mask in has_hub),
            )
        yield {"id": null_ids, "jaccard": np.array(levels), "n_pairs": level_counts}


def closest_sets(home: Home, hubs: Sequence[int], k: int) -> Iterator[Columns]:
    """Yield ``id, neighbour_id, jaccard, place`` for each set's top ``k`` co-occurring sets."""
    for a, b, scores in _iter_jaccard_scores(
        home, home.trait("n"), _build_hub_rating_matrix(home, hubs)
    ):
        top_rows, ranks = _top_k_per_group(a, scores, k)
        ids = home.ids[a[top_rows]]
        neighbour_ids = home.ids[b[top_rows]]
        yield {
            "id": ids,
            "neighbour_id": neighbour_ids,
            "jaccard": scores[top_rows],
            "place": ranks,
        }


def top_k_by_votes(home: Home, k: int) -> Iterator[Columns]:
    """Yield ``user_id, place, movie_id, score`` for each user's top ``k`` unseen movies.

    A user has one row per seen movie, with that movie as the member, and the movie's posting list
    holds the votes. Votes are positive. The score is the sum of ``vote``, rounded to nine decimals.
    """
    votes = home.column("vote")
    for own in home.parts():
        cooc = home.meet(own)
        rows, seen_movies = match_sorted_keys(home.members[own], home.ids)
        is_unseen = ~np.isin(
            cooc.a << 32 | cooc.b, home.numbers[own[rows]] << 32 | seen_movies
        )
        scores = (
            np.floor(
                np.bincount(cooc.pairs, votes[cooc.entries])[is_unseen] * 1e9 + 0.5
            )
            / 1e9
        )
        top_rows, ranks = _top_k_per_group(cooc.a[is_unseen], scores, k)
        user_ids, movie_ids = (
            home.ids[indices[is_unseen][top_rows]] for indices in (cooc.a, cooc.b)
        )
        yield {
            "user_id": user_ids,
            "place": ranks,
            "movie_id": movie_ids,
            "score": scores[top_rows],
        }


def _top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and ranks of each sorted group's top ``k`` rows; ties keep input order."""
    starts = np.flatnonzero(is_first(groups))
    group_indices, rows = expand_ranges(
        starts, np.minimum(np.diff(starts, append=len(groups)), max(k, 0))
    )
    return np.lexsort((-scores, groups))[rows], (
        rows - starts[group_indices] + 1
    ).astype(np.int32)


def _iter_jaccard_scores(
    home: Home, sizes: np.ndarray, hub_ratings: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's sorted set pairs and their Jaccard scores, excluding self-pairs."""
    overlaps = _iter_overlaps(
        home, hub_ratings, lambda own: home.meet(own[home.is_listed[own]])
    )
    for _, cooc, n_common, _ in overlaps:
        is_distinct = cooc.a != cooc.b
        a = cooc.a[is_distinct]
        b = cooc.b[is_distinct]
        n_common = n_common[is_distinct]
        yield a, b, n_common / (sizes[a] + sizes[b] - n_common)


def _build_hub_rating_matrix(home: Home, hubs: Sequence[int]) -> np.ndarray:
    """Build a hub-by-id rating matrix, with NaN for missing ratings and a final all-NaN row."""
    ratings = [home.trait(f"hub_{rank}") for rank in range(len(hubs))]
    return np.stack([*ratings, np.full(len(home.ids), np.nan)])


def _iter_overlaps(
    home: Home,
    hub_ratings: np.ndarray,
    find_cooccurrences: Callable[[np.ndarray], Meetings],
) -> Iterator[tuple[np.ndarray, Meetings, np.ndarray, np.ndarray]]:
    """Yield each chunk, its co-occurrences, and per-pair overlap and skipped hub rank (or -1)."""
    has_hub = ~np.isnan(hub_ratings)
    top_hub = has_hub.argmax(axis=0)
    for own in home.parts():
        cooc = find_cooccurrences(own)
        rank = np.maximum(top_hub[cooc.a], top_hub[cooc.b])
        is_common = has_hub[rank, cooc.a] & has_hub[rank, cooc.b]
        yield own, cooc, np.bincount(cooc.pairs) + is_common, np.where(
            is_common, rank, -1
        )


def _find_requested_cooccurrences(
    home: Home, asks_hub: np.ndarray, own: np.ndarray
) -> Meetings:
    """Find a chunk's co-occurrences, pruning most sets not on a list that the anchor requests.

    Sorting is far more expensive than hashing and few pairs are requested, so a hash filter runs
    first. It keeps either all of a pair's co-occurrences or none. Hub posting lists are not
    available in the partition, so an anchor that requests a hub keeps all its pairs.
    """

    def hash_pairs(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
        keys = (home.numbers[rows] << 32 | home.numbers[entries]).view(np.uint64)
        return (keys * _GOLDEN_RATIO_MULTIPLIER >> np.uint64(64 - _SLOT_BITS)).view(
            np.int64
        )

    is_requested = np.zeros(2**_SLOT_BITS, bool)
    is_requested[hash_pairs(*home.walk(own[~home.is_listed[own]]))] = True
    rows, entries = home.walk(own[home.is_listed[own]])
    candidates = np.flatnonzero(
        is_requested[hash_pairs(rows, entries)] | asks_hub[home.numbers[rows]]
    )
    return home.group(rows[candidates], entries[candidates])


def _match_requested_lists(
    home: Home,
    request_rows: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    entry_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs ``a, b`` and of ``b``'s entries on lists that ``a`` requests.

    Each request scans the shorter of its posting list and its set's pairs, and probes the other.
    """
    pair_starts = np.searchsorted(a, home.numbers[request_rows])
    n_pairs = np.searchsorted(a, home.numbers[request_rows], "right") - pair_starts
    is_list_longer = home.lengths[home.lists[request_rows]] > n_pairs
    rows, entries = home.walk(request_rows[~is_list_longer])
    matched_entries, pairs = match_sorted_keys(
        home.numbers[rows] << 32 | home.numbers[entries], a << 32 | b
    )
    request_indices, probe_pairs = expand_ranges(
        pair_starts[is_list_longer], n_pairs[is_list_longer]
    )
    matched_probes, positions = match_sorted_keys(
        home.lists[request_rows[is_list_longer]][request_indices] << 32
        | b[probe_pairs],
        entry_keys,
    )
    return np.append(pairs, probe_pairs[matched_probes]), np.append(
        entries[matched_entries], home.listed[positions]
    )


def _pearson_terms(a: np.ndarray, b: np.ndarray) -> Columns:
    return {"sum_a": a, "sum_b": b, "sum_aa": a * a, "sum_bb": b * b, "sum_ab": a * b}
