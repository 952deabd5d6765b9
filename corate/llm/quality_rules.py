"""Heuristic quality rules, run as a cascade that stops at a document's first failure.

Every rule is first timed on a sample. The cascade then starts with the rule that rejects most per
second, and goes on by what each further rule rejects of the rest (Babu et al., "Adaptive ordering
of pipelined stream filters", 2004). The order changes the cost, never the verdict.
"""

from __future__ import annotations

import re
import string
import time
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from copy import copy
from functools import cached_property
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from corate.functions.hashing import deterministic_uniform
from corate.llm.arrays import as_bytes, mix64, iter_word_chunks
from corate.llm.columns import utf8_bytes
from corate.llm.tasks import with_arrow_columns

# The measures of ``Text`` that can be reported, with their types.
BASE_MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
}

_SYMBOLS = b"#*$%&|<>"
_WHITESPACE = b" \t\n\v\f\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_BULLETS = tuple(mark.encode() for mark in ("-", "*", "•", "‣", "◦"))
_ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))
_WINDOWS_AT_ONCE = 2**19
_NON_ALPHA_WORD = re.compile(rb"\s[^\sA-Za-z\x80-\xff]+(?!\S)")


class TextStats:
    """A document's UTF-8 bytes with its measures, each computed when first asked for."""

    def __init__(self, data: bytes):
        self.data = data

    def count_of(self, characters: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, characters))

    @cached_property
    def word_numbers(self) -> np.ndarray:
        """For each word, the place at which it first occurs."""
        words = chain.from_iterable(iter_word_chunks(self.data))
        return np.fromiter(map({}.setdefault, words, count()), np.int32)

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that have a word."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_words(self) -> int:
        return len(self.word_numbers)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.data) - self.count_of(_WHITESPACE + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur more than once, the first time included."""
        n = np.int64(self.n_words)
        numbers = self.word_numbers
        if n < 4:
            return 0
        covered = np.zeros(n, bool)
        for starts in _partition_trigrams(numbers):
            pairs = np.unique(
                numbers[starts] * n + numbers[starts + 1], return_inverse=True
            )[1]
            _, windows, times = np.unique(
                pairs * n + numbers[starts + 2], return_inverse=True, return_counts=True
            )
            found = starts[times[windows] > 1]
            covered[found] = covered[found + 1] = covered[found + 2] = True
        return int(np.count_nonzero(covered))

    @cached_property
    def base_failed(self) -> bool:
        """Whether the text is too short or too repetitive for any use."""
        return any(rule.fails(self) for rule in BASE_RULES)


def _partition_trigrams(numbers: np.ndarray) -> Iterable[np.ndarray]:
    """The starts of all three-word windows, in shares that each keep equal windows together."""
    n_windows = len(numbers) - 2
    if n_windows <= _WINDOWS_AT_ONCE:
        return [np.arange(n_windows)]
    firsts = range(0, n_windows, _WINDOWS_AT_ONCE)
    shares = []
    for first in firsts:
        some = numbers[first : first + _WINDOWS_AT_ONCE + 2].astype(np.uint64)
        hashes = mix64(mix64(mix64(some[:-2]) + some[1:-1]) + some[2:])
        shares.append((hashes % len(firsts)).astype(np.uint16))
    dealt = np.concatenate(shares)
    return (np.flatnonzero(dealt == share) for share in range(len(firsts)))


class Rule(NamedTuple):
    """``fails`` must answer for any text, even an empty one, since any rule may come first."""

    name: str
    fails: Callable[[TextStats], bool]


def _has_abnormal_word_length(text: TextStats) -> bool:
    return not 2 * text.n_words <= text.word_chars <= 15 * text.n_words


def _has_excess_uppercase(text: TextStats) -> bool:
    return text.count_of(string.ascii_uppercase.encode()) > 0.4 * text.word_chars


def _has_excess_bullets(text: TextStats) -> bool:
    return sum(line.lstrip().startswith(_BULLETS) for line in text.lines) > 0.9 * len(
        text.lines
    )


def _has_excess_ellipses(text: TextStats) -> bool:
    cut_off = sum(line.rstrip().endswith(_ELLIPSES) for line in text.lines)
    return cut_off > max(2, 0.3 * len(text.lines))


def _has_excess_non_alpha_words(text: TextStats) -> bool:
    return len(_NON_ALPHA_WORD.findall(b" " + text.data)) > 0.3 * text.n_words


def _has_dominant_word(text: TextStats) -> bool:
    return np.bincount(text.word_numbers).max(initial=0) > 0.3 * text.n_words


BASE_RULES = (
    Rule("few_words", lambda text: text.n_words < 50),
    Rule("repeated_phrases", lambda text: 2 * text.n_repeat_words > text.n_words),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda text: text.n_symbols > 0.25 * text.n_words),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    Rule("word_length", _has_abnormal_word_length),
    Rule("capitals", _has_excess_uppercase),
    Rule("bullets", _has_excess_bullets),
    Rule("ellipses", _has_excess_ellipses),
    Rule("letterless_words", _has_excess_non_alpha_words),
    Rule("dominant_word", _has_dominant_word),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    measures: Collection[str] = (),
    sample_rows: int = 2000,
    seed: int = 42,
) -> list[Rule]:
    """The rules by rejections per second, tried on about ``sample_rows`` documents.

    The ``measures`` are those that will be reported for every document, and so cost a rule nothing.
    One row per combination of failed rules is collected. Without documents the order stays.
    """

    def step(texts: pa.Array) -> tuple:
        return tuple(
            zip(
                *(
                    _profile_rules(rules, TextStats(text), measures)
                    for text in as_bytes(texts)
                )
            )
        )

    drawn = deterministic_uniform(seed, "doc_id", "text") * docs.count() < sample_rows
    sample = docs.filter(drawn).select("doc_id", "text").distinct()
    trials = with_arrow_columns(
        sample, "fails array<boolean>, seconds array<double>", step, utf8_bytes("text")
    )
    seconds = array(*(F.sum(col("seconds")[number]) for number in range(len(rules))))
    outcomes = trials.groupBy("fails").agg(F.count("*"), seconds).collect()
    costs = [
        sum(spent[number] for _, _, spent in outcomes) for number in range(len(rules))
    ]
    order = order_rules_by_efficiency(
        {tuple(fails): n for fails, n, _ in outcomes}, costs
    )
    return [rules[number] for number in order]


def order_rules_by_efficiency(
    outcomes: Mapping[tuple[bool, ...], int], costs: Sequence[float]
) -> list[int]:
    """Rule numbers, each rejecting most per cost of what those before it let through.

    ``outcomes`` counts documents by the rules that they fail. Ties go to the cheaper rule.
    """

    def merit(rule: int) -> tuple[float, float]:
        rejected = sum(n for fails, n in outcomes.items() if fails[rule])
        return rejected / max(costs[rule], 1e-9), -costs[rule]

    order: list[int] = []
    while len(order) < len(costs):
        order.append(
            max((rule for rule in range(len(costs)) if rule not in order), key=merit)
        )
        outcomes = {fails: n for fails, n in outcomes.items() if not fails[order[-1]]}
    return order


def apply_quality_rules(
    docs: DataFrame, cascade: Sequence[Rule], measures: Collection[str] = ()
) -> DataFrame:
    """Add the named ``measures`` of ``Text``, ``kept``, and ``failed_rule``, the first that failed.

    A null text counts as empty, with all measures 0, and an empty table gives no rows. ``kept`` is
    the same for any order of the rules. ``failed_rule`` is not, and since ``order_rules`` goes by
    timings, it can differ between runs; for stable names, pass the rules in a fixed order.
    """

    def judge(data: bytes) -> tuple:
        text = TextStats(data)
        failed = next((rule.name for rule in cascade if rule.fails(text)), None)
        return *(getattr(text, name) for name in measures), failed is None, failed

    def step(texts: pa.Array) -> tuple:
        return tuple(zip(*map(judge, as_bytes(texts))))

    reported = "".join(f"{name} {BASE_MEASURES[name]}, " for name in measures)
    return with_arrow_columns(
        docs, f"{reported}kept boolean, failed_rule string", step, utf8_bytes("text")
    )


def _profile_rules(
    rules: Sequence[Rule], text: TextStats, measures: Collection[str]
) -> tuple[list[bool], list[float]]:
    """Each rule's verdict and seconds, as if it ran first."""
    for name in measures:
        getattr(text, name)
    verdicts, seconds = [], []
    for rule in rules:
        fresh, began = copy(text), time.thread_time()
        verdicts.append(bool(rule.fails(fresh)))
        seconds.append(time.thread_time() - began)
    return verdicts, seconds
