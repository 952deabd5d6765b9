"""Compute the minimum-cost edits that make a conversation's roles alternate.

A target is a role sequence matching ``(s?(ua)+)?``: system, user, assistant. Turns are aligned with
each feasible target length using the Wagner-Fischer recurrence ("The string-to-string correction
problem", 1974). Targets share a suffix, so the DP table is filled backwards, and a shorter target's
table is the first columns of a longer one's. Only the band of cells that can still match the
incumbent (best known) cost is computed (Ukkonen, "Algorithms for approximate string matching",
1985). The minimum-cost lengths are then backtraced together, and the edit script (``audit``) that
is smallest in ASCII order is selected.

A long conversation is aligned in parts. A part depends on the others only through the role that
precedes it and the role it must end in, so it is aligned for each such pair, and
``choose_candidates`` combines the results. This gives the same edit script as aligning the whole
conversation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Single-character fault codes for a turn. SOUND means no fault.
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"

# Edit costs, and the penalty for keeping a truncated turn. Keeping any other turn is free.
DELETE = 3
INSERT = 2
REROLE = 2
KEEP_TRUNCATED = 1

# With two insertions, a cell's repaired suffix can start with either role. A row's minimum is thus
# also a bound: a cell that exceeds it by more than this slack cannot be on an optimal path.
_BAND_SLACK = 2 * INSERT
_INFINITE_COST = 2**40

# One insertion and one role change at each end suffice to fit a repaired part between any two roles.
_BORDER_COST = 2 * (INSERT + REROLE)


class Alignment(NamedTuple):
    """A cost and its edit script. ``audit`` has one letter per edit: Keep, Rerole, Delete, Insert."""

    cost: int
    audit: str


class AlignmentCandidate(NamedTuple):
    """A part's minimum-cost edits, given the preceding role ``before`` and final role ``after``.

    Each role is stored as its initial, or as an empty string if all turns so far are deleted.
    """

    audit: str
    before: str
    after: str
    cost: int


class _Band(NamedTuple):
    """A DP row. Cell ``j`` aligns the remaining turns with the last ``low + j`` target roles."""

    low: int
    first_edits: np.ndarray
    costs: np.ndarray


@lru_cache(maxsize=8192)
def align(initials: str, faults: str) -> Alignment:
    """Return the minimum-cost edits for these role initials and faults; ties go by ASCII order."""
    roles, delete_costs = _get_usable_turns(initials, faults)
    table = _AlignmentTable(
        roles, delete_costs, "a", is_last=True, incumbent=_greedy_upper_bound(roles)
    )
    return _add_unusable_deletions(table.cheapest(before=""), faults)


def align_part(initials: str, faults: str, is_last: bool) -> list[AlignmentCandidate]:
    """Return all candidate alignments for a conversation part, in ASCII order of edit script.

    An insertion belongs to the part containing the next turn. No edit script is therefore a prefix
    of another, and two candidate sequences are ordered by the first part in which they differ.
    """
    roles, delete_costs = _get_usable_turns(initials, faults)
    alignments = {} if is_last else dict(_iter_empty_candidates(roles, delete_costs))
    for after in "a" if is_last else "ua":
        table = _AlignmentTable(
            roles,
            delete_costs,
            after,
            is_last,
            _greedy_upper_bound(roles) + _BORDER_COST,
        )
        alignments |= {
            (before, after): table.cheapest(before) for before in ("", *"sua")
        }
    full_alignments = {
        role_pair: _add_unusable_deletions(edits, faults)
        for role_pair, edits in alignments.items()
        if edits
    }
    return sorted(
        AlignmentCandidate(audit, *role_pair, cost)
        for role_pair, (cost, audit) in full_alignments.items()
    )


def choose_candidates(parts: Sequence[Sequence[tuple[str, str, int]]]) -> list[int]:
    """Return the optimal candidate index per part, given ordered ``before, after, cost`` tuples."""
    remaining_cost, best_by_part = {"a": 0}, []
    for candidates in reversed(parts):
        best = {}
        for index, (before, after, cost) in enumerate(candidates):
            option = cost + remaining_cost[after], index, after
            best[before] = min(option, best.get(before, option))
        remaining_cost = {before: option[0] for before, option in best.items()}
        best_by_part.append(best)
    chosen_indices, role = [], ""
    for best in reversed(best_by_part):
        _, index, role = best[role]
        chosen_indices.append(index)
    return chosen_indices


class _AlignmentTable:
    """Banded DP table aligning the usable turns with all targets that end in the role ``after``."""

    def __init__(
        self,
        roles: list[str],
        delete_costs: list[int],
        after: str,
        is_last: bool,
        incumbent: int,
    ):
        self._roles = roles
        self._after = after
        self._is_last = is_last
        self._incumbent = incumbent
        self._deleted_before = [0, *accumulate(delete_costs)]
        base_costs = np.arange(0, _BAND_SLACK * is_last + 1, INSERT)
        self._bands = {
            len(roles): _Band(0, np.full(len(base_costs), ord("I")), base_costs)
        }
        for row in reversed(range(len(roles))):
            parity = ("ua" if after == "a" else "au").find(roles[row])
            self._bands[row] = _compute_band(
                self._bands[row + 1], parity, delete_costs[row], incumbent
            )

    def cheapest(self, before: str) -> Alignment | None:
        """Return the best alignment over target lengths that can follow ``before``, or None.

        No edit creates a system turn, so a target's ``s`` must be an existing system turn with all
        earlier turns deleted.
        """
        system_rows = [
            row for row, role in enumerate(self._roles, 1) if role == "s" and not before
        ]
        incumbent, best_starts = self._incumbent, []
        for row in (0, *system_rows):
            band = self._bands[row]
            prev_role = "s" if row else before
            lengths = band.low + np.arange(len(band.costs))
            is_odd = (prev_role == "u") != (self._after == "u")
            may_be_empty = prev_role == self._after or (self._is_last and not prev_role)
            feasible = (lengths % 2 == is_odd) & ((lengths > 0) | may_be_empty)
            total_costs = band.costs[feasible] + self._deleted_before[max(row - 1, 0)]
            min_cost = int(total_costs.min(initial=_INFINITE_COST))
            if min_cost < incumbent:
                incumbent, best_starts = min_cost, []
            if min_cost == incumbent:
                best_starts.append((row, lengths[feasible][total_costs == min_cost]))
        audits = [_backtrace(self._bands, *start) for start in best_starts]
        return Alignment(incumbent, min(audits)) if audits else None


def _get_usable_turns(initials: str, faults: str) -> tuple[list[str], list[int]]:
    """Return the roles of the turns that can be kept, and the extra cost of deleting each."""
    usable = [
        (role, fault)
        for role, fault in zip(initials, faults)
        if fault in (SOUND, TRUNCATED)
    ]
    delete_costs = [
        DELETE - KEEP_TRUNCATED * (fault == TRUNCATED) for _, fault in usable
    ]
    return [role for role, _ in usable], delete_costs


def _add_unusable_deletions(alignment: Alignment, faults: str) -> Alignment:
    """Add a deletion for every blank or duplicate turn, as early as possible since D sorts first."""
    audit, remaining = [], iter(alignment.audit)
    for fault in faults:
        audit.append(next(remaining) if fault in (SOUND, TRUNCATED) else "D")
        while audit[-1] == "I":
            audit.append(next(remaining))
    n_deleted = faults.count(BLANK) + faults.count(DUPLICATE)
    cost = (
        alignment.cost + DELETE * n_deleted + KEEP_TRUNCATED * faults.count(TRUNCATED)
    )
    return Alignment(cost, "".join([*audit, *remaining]))


def _iter_empty_candidates(
    roles: list[str], delete_costs: list[int]
) -> Iterator[tuple]:
    """Yield ``(before, after), alignment`` for edits that keep no turns or only a system turn."""
    delete_all = Alignment(sum(delete_costs), "D" * len(roles))
    yield from ((("", ""), delete_all), (("s", "s"), delete_all))
    if "s" in roles:
        saved_cost, row = max(
            (delete_costs[row], row) for row, role in enumerate(roles) if role == "s"
        )
        yield ("", "s"), Alignment(
            delete_all.cost - saved_cost, ("D" * row + "K").ljust(len(roles), "D")
        )


def _greedy_upper_bound(roles: list[str]) -> int:
    """Compute the initial cost bound: delete nothing, and insert a turn between repeated roles."""
    cost, expected = 0, "u"
    for role in roles[len(roles) > 1 and roles[0] == "s" :]:
        if role in ("u", "a") and role != expected:
            cost += INSERT
        else:
            cost += REROLE * (role != expected)
            expected = "a" if expected == "u" else "u"
    return cost + INSERT * (expected == "a")


def _compute_band(
    next_band: _Band, parity: int, delete_cost: int, incumbent: int
) -> _Band:
    """Compute a turn's DP row from the next turn's, pruned to the cells that can still be optimal.

    The turn's role matches the first role of the targets whose length has the given ``parity``.
    """
    padded = np.concatenate(
        [
            [_INFINITE_COST],
            next_band.costs,
            [_INFINITE_COST] * (1 + _BAND_SLACK // INSERT),
        ]
    )
    lengths = next_band.low + np.arange(len(padded) - 1)
    matches = lengths % 2 == parity
    cost_if_deleted = padded[1:] + delete_cost
    cost_if_kept = padded[:-1] + REROLE * ~matches
    insert_costs = INSERT * lengths
    costs = (
        np.minimum.accumulate(np.minimum(cost_if_deleted, cost_if_kept) - insert_costs)
        + insert_costs
    )

    edits = np.where(matches, ord("K"), ord("R")).astype(np.uint8)
    edits[1:][costs[1:] == costs[:-1] + INSERT] = ord("I")
    edits[costs == cost_if_deleted] = ord("D")
    in_band = np.flatnonzero(costs <= min(incumbent, costs.min() + _BAND_SLACK))
    start, end = (in_band[0], in_band[-1] + 1) if len(in_band) else (0, 0)
    return _Band(next_band.low + start, edits[start:end], costs[start:end])


def _backtrace(bands: dict[int, _Band], row: int, lengths: np.ndarray) -> str:
    """Return the smallest edit script from ``row``, pruning lengths whose next edit sorts later."""
    audit = ["D" * (row - 1), "K"] if row else []
    end = max(bands)
    while row < end or lengths[0]:
        edits = bands[row].first_edits[lengths - bands[row].low]
        edit = chr(edits.min())
        lengths = lengths[edits == ord(edit)] - (edit != "D")
        row += edit != "I"
        audit.append(edit)
    return "".join(audit)
