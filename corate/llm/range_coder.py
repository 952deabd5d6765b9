"""Arithmetic coding of token ids using an adaptive mixture of order-0, 1 and 2 context models.

Each block starts from a fresh model, so it can be decoded independently. Its ids are split into
lanes, each with its own range coder. All lanes advance in lockstep and update one shared model, so
each coding step is a few dozen vectorized NumPy calls on thousands of ids.

Block layout (all integers are little-endian):

    4 bytes         "CTK1"
    u32             CRC-32 of the rest of the block
    4 x u32         id count, vocabulary size, lane count, CRC-32 of the ids as u32
    u32 per lane    number of digits in the lane
    u32 per digit   digits of each lane's code value, most significant first
"""

from __future__ import annotations

import math
import struct
import zlib

import numpy as np

from corate.llm.arrays import lengths_to_offsets

MAGIC = b"CTK1"
MAX_VOCABULARY = 2**19

_HEADER = struct.Struct("<4I")
_MAX_LANES = 8192
# Order-0 frequencies sum to 2^20 and mixing weights to 2^8.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_PRECISION_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_DIGIT_BITS = 32
_FULL_RANGE = 2**63 - 1
_LEAST_RANGE = 2**31
_PAIR_BITS = 18
_PAIR_MULTIPLIER = 40_503
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
# An entry packs an id and a confidence. Higher bits hold the sequence number of its last update.
_ENTRY_BITS = (MAX_VOCABULARY - 1).bit_length() + _CONFIDENCE_BITS
_NUM_MIXER_CONTEXTS = 2 ** (2 * _CONFIDENCE_BITS + 1)
_WEIGHT_UPDATE_INTERVAL = 16


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _ContextMixer:
    """Next-id probability model for all lanes, using integers to be reproducible across machines.

    Order 0 is the running frequency of each id. Orders 1 and 2 each predict the dominant id after
    the previous one or two ids, with a confidence. The three are mixed with weights learned per
    mixer context, which consists of the two confidences and whether the two predictions agree.
    """

    def __init__(self, vocab_size: int, n_lanes: int):
        self._seen = np.zeros(vocab_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._steps = 0
        self._entries = np.zeros(vocab_size + 2**_PAIR_BITS, np.int64)
        self._vote_numbers = np.arange(n_lanes, dtype=np.int64) << _ENTRY_BITS
        self._contexts = np.zeros((2, n_lanes), np.int64)
        self._contexts[1] = vocab_size
        self._credit = np.tile(
            np.array([[8], [1], [1]]) << _WEIGHT_BITS, _NUM_MIXER_CONTEXTS
        )
        self._recount()
        self._reweigh()
        self._predict()

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose cumulative frequency intervals contain ``points``.

        The mass added by orders 1 and 2 comes first in an id's interval. Subtracting it reduces
        the search to an order-0 lookup.
        """
        if self._id_of_point is None:
            ids = np.arange(len(self._seen), dtype=np.min_scalar_type(len(self._seen)))
            self._id_of_point = np.repeat(ids, self._frequencies)
        predictions = self._guesses
        bonuses = self._bonuses
        starts = self._below.take(predictions) * self._base + bonuses[::-1] * (
            predictions > predictions[::-1]
        )
        starts[1] += bonuses[0] * self._agree
        bonus_below = np.minimum(np.maximum(points - starts, 0), bonuses)
        return self._id_of_point.take(
            (points - bonus_below[0] - bonus_below[1]) // self._base
        )

    def advance(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each id's interval, then update the model with the ids."""
        indices = ids.astype(np.int64)
        ids = ids.astype(np.int32)
        hits = self._guesses == ids
        bonus_below = self._bonuses * (self._guesses < ids)
        hit_bonus = self._bonuses * hits
        order0_mass = self._frequencies.take(indices) * self._base
        starts = (
            self._below.take(indices) * self._base + bonus_below[0] + bonus_below[1]
        )
        sizes = order0_mass + hit_bonus[0] + hit_bonus[1]

        self._steps += 1
        self._uncounted.append(ids)
        if self._steps.bit_count() == 1:
            self._recount()
        if (
            self._steps < _WEIGHT_UPDATE_INTERVAL
            or self._steps % _WEIGHT_UPDATE_INTERVAL == 0
        ):
            self._give_credit(np.vstack([order0_mass, hit_bonus]), sizes)
        self._vote(ids, hits)
        pair_hashes = (self._contexts[0] * _PAIR_MULTIPLIER + indices) & (
            2**_PAIR_BITS - 1
        )
        self._contexts[0], self._contexts[1] = indices, pair_hashes + len(self._seen)
        self._predict()
        return starts, sizes

    def _predict(self) -> None:
        self._current = (
            self._entries.take(self._contexts).astype(np.int32) & 2**_ENTRY_BITS - 1
        )
        self._guesses = self._current >> _CONFIDENCE_BITS
        self._confidence = confidence = (self._current & _MAX_CONFIDENCE).astype(
            np.int8
        )
        self._agree = self._guesses[0] == self._guesses[1]
        self._situations = (
            confidence[0] * 2**_CONFIDENCE_BITS + confidence[1]
        ) * 2 + self._agree
        weights = self._weights.take(self._situations, axis=1)
        self._base, self._bonuses = weights[0], weights[1:]

    def _vote(self, ids: np.ndarray, hits: np.ndarray) -> None:
        """Increment confidence on a hit and decrement it on a miss; a miss at zero replaces the id.

        When several lanes share a context, the last lane's update wins.
        """
        delta = (hits & (self._confidence < _MAX_CONFIDENCE)).view(np.int8) - ~hits
        should_replace = self._confidence + delta < 0
        entries = self._current + delta
        entries += ((ids << _CONFIDENCE_BITS) - entries) * should_replace
        self._vote_numbers += len(ids) << _ENTRY_BITS
        np.maximum.at(
            self._entries,
            self._contexts.ravel(),
            (self._vote_numbers | entries).ravel(),
        )

    def _recount(self) -> None:
        vocab_size = len(self._seen)
        total = 2**_FREQUENCY_BITS
        if self._uncounted:
            self._seen += np.bincount(
                np.concatenate(self._uncounted), minlength=vocab_size
            )
        self._uncounted, self._id_of_point = [], None
        smoothed = 16 * self._seen + 1
        frequencies = 1 + smoothed * (total - vocab_size) // smoothed.sum()
        frequencies[frequencies.argmax()] += total - frequencies.sum()
        self._frequencies = frequencies.astype(np.int32)
        self._below = lengths_to_offsets(frequencies).astype(np.int32)

    def _give_credit(self, contributions: np.ndarray, sizes: np.ndarray) -> None:
        """Run one online EM step, weighting each order by its share of the ids' probability."""
        responsibilities = (contributions.astype(np.int64) << _WEIGHT_BITS) // sizes
        self._credit -= self._credit >> 2
        for credit, responsibility in zip(self._credit, responsibilities):
            credit += np.bincount(
                self._situations, responsibility, _NUM_MIXER_CONTEXTS
            ).astype(np.int64)
        self._reweigh()

    def _reweigh(self) -> None:
        total = 2**_WEIGHT_BITS
        context_weights = 1 + self._credit[1:] * (total - 3) // self._credit.sum(axis=0)
        weights = np.vstack(
            [total - context_weights.sum(axis=0), context_weights << _FREQUENCY_BITS]
        )
        self._weights = weights.astype(np.int32)


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Compress token ids in the range ``[0, vocab_size)`` into a block."""
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"Ids must lie below {vocab_size}, and that not above {MAX_VOCABULARY}."
        )
    n_lanes = min(_MAX_LANES, 1 + 3 * math.isqrt(len(ids)), 1 + len(ids) // 128)
    n_steps = math.ceil(len(ids) / n_lanes)
    model = _ContextMixer(vocab_size, n_lanes)
    low = np.zeros(n_lanes, np.int64)
    width = np.full(n_lanes, _FULL_RANGE)
    # Each digit holds ``low`` as accumulated since the previous one; carries propagate at the end.
    digits = np.zeros((n_steps + 2) * n_lanes, np.int64)
    cursors = np.arange(n_lanes) + n_lanes
    for row in (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    ):
        starts, sizes = model.advance(row)
        width >>= _TOTAL_PRECISION_BITS
        low += width * starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < _LEAST_RANGE)
        positions = cursors.take(renorm_lanes)
        digits[positions], cursors[renorm_lanes] = (
            low.take(renorm_lanes),
            positions + n_lanes,
        )
        low[renorm_lanes], width[renorm_lanes] = (
            0,
            width.take(renorm_lanes) << _DIGIT_BITS,
        )
    digits[cursors] = low

    lengths = cursors // n_lanes + 1
    digits = digits.reshape(-1, n_lanes)[: lengths.max()]
    for position in range(len(digits) - 1, 0, -1):
        digits[position - 1] += digits[position] >> _DIGIT_BITS
    code = digits.astype("<u4").T[np.arange(len(digits)) < lengths[:, None]]
    body = _HEADER.pack(len(ids), vocab_size, n_lanes, checksum(ids))
    body += lengths.astype("<u4").tobytes() + code.tobytes()
    return MAGIC + zlib.crc32(body).to_bytes(4, "little") + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into token ids. Raises ``CorruptBlockError`` if either checksum fails."""
    body = block[8:]
    if block[:8] != MAGIC + zlib.crc32(body).to_bytes(4, "little"):
        raise CorruptBlockError("The block's bytes do not match their checksum.")
    n_tokens, vocab_size, n_lanes, expected_checksum = _HEADER.unpack_from(body)
    lengths, digits = np.split(
        np.frombuffer(body, "<u4", offset=_HEADER.size), [n_lanes]
    )
    model = _ContextMixer(vocab_size, n_lanes)
    cursors = lengths_to_offsets(lengths)[:-1] + 2
    code = digits[cursors - 2].astype(np.int64) << _DIGIT_BITS | digits[cursors - 1]
    width = np.full(n_lanes, _FULL_RANGE)
    rows = np.empty(
        (math.ceil(n_tokens / n_lanes), n_lanes), np.min_scalar_type(vocab_size)
    )
    for row in rows:
        width >>= _TOTAL_PRECISION_BITS
        row[:] = model.id_at((code // width).astype(np.int32))
        starts, sizes = model.advance(row)
        code -= width * starts
        width *= sizes
        renorm_lanes = np.flatnonzero(width < _LEAST_RANGE)
        positions = cursors.take(renorm_lanes)
        code[renorm_lanes] = code.take(renorm_lanes) << _DIGIT_BITS | digits.take(
            positions
        )
        cursors[renorm_lanes], width[renorm_lanes] = (
            positions + 1,
            width.take(renorm_lanes) << _DIGIT_BITS,
        )
    ids = rows.T.ravel()[:n_tokens].astype(np.int32)
    if checksum(ids) != expected_checksum:
        raise CorruptBlockError("The block's ids do not match their checksum.")
    return ids


def checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids encoded as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))
