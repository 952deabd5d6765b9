"""Conversation test helpers and brute-force references for the trie and repair reports."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from functools import cache
from itertools import pairwise

from tests.llm.corpus import words_of

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(rows, conv_ids=()) -> dict[int, list[tuple]]:
    """Return the sorted ``(turn, role, text)`` tuples of each conversation."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in conv_ids})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(
            key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2].encode())
        )
    return conversations


def reference_trie_report(conversations):
    """Yield the expected ``trie_report`` rows by enumerating every conversation prefix."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turn[1:] for turn in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update([path[: depth + 1]] * (depth < len(path)))
    for prefix, ids in members.items():
        subtree = [prefix]
        for node in subtree:
            subtree.extend(children[node])
        n_leaves = sum(not children[node] for node in subtree)
        words_saved = sum(
            (len(members[n]) - 1) * len(words_of(n[-1][1])) for n in subtree if n
        )
        terminal_ids = ",".join(
            str(n) for n in ids if len(conversations[n]) == len(prefix)
        )
        node_key = ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None
        yield *node_key, len(ids), len(children[prefix]), n_leaves, words_saved, sha256(
            terminal_ids
        )


def brute_force_min_cost_repair(
    role_codes: str, defect_codes: str
) -> tuple[int, str, str]:
    """Return the cost, edit script and output role codes of the cheapest grammar-valid repair."""

    @cache
    def search(index: int, last_role: str) -> tuple[int, str, str]:
        next_role = "a" if last_role == "u" else "u"
        if index == len(role_codes):
            return {"u": (2, "I", "a"), "s": (4, "II", "ua")}.get(
                last_role, (0, "", "")
            )
        candidates = []
        for inserted in ("", next_role, next_role + "ua".replace(next_role, "")):
            prev_role = (last_role + inserted)[-1:]
            penalty = defect_codes[index] == "t"
            allowed = {"": "us", "u": "a"}.get(prev_role, "u")
            edits = [(3, "D", "")]
            if defect_codes[index] not in "bd":
                edits.append((2 + penalty, "R", allowed[0]))
                edits += [(penalty, "K", role_codes[index])] * (
                    role_codes[index] in allowed
                )
            for edit_cost, edit, emitted in edits:
                cost, script, suffix = search(index + 1, emitted or prev_role)
                cost = cost + edit_cost + 2 * len(inserted)
                script = "I" * len(inserted) + edit + script
                candidates.append((cost, script, inserted + emitted + suffix))
        return min(candidates)

    for index in range(len(role_codes), 0, -1):
        for last_role in ("", "s", "u", "a"):
            search(index, last_role)
    return search(0, "")


def reference_repair_report(conversations):
    """Yield the expected ``repair_report`` rows."""
    for conv_id, turns in conversations.items():
        defect_codes, seen = "", set()
        for _, role, text in turns:
            words = words_of(text)
            truncation_code = "-" if re.search("[.!?]$", "".join(words[-1:])) else "t"
            defect_codes += (
                "b" if not words else "d" if (role, text) in seen else truncation_code
            )
            seen.add((role, text))
        role_codes = "".join(role[:1] or "?" for _, role, _ in turns)
        cost, script, repaired_codes = brute_force_min_cost_repair(
            role_codes, defect_codes
        )
        lines = []
        original_turns = iter(turns)
        repaired_roles = iter(repaired_codes)
        for edit in script:
            _, role, text = (None, None, "") if edit == "I" else next(original_turns)
            if edit != "D":
                new_role = {"u": "user", "a": "assistant"}.get(next(repaired_roles))
                lines.append(f"{role if edit == 'K' else new_role}:{text}")
        turn_numbers = {turn for turn, _, _ in turns} - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(role_codes)
        )
        defect_counts = map(defect_codes.count, "bdt")
        yield conv_id, n_gaps, *defect_counts, n_invalid_transitions, cost, script, sha256(
            "\n".join(lines)
        )
