"""Hash functions for MinHash signatures, LSH banding and deterministic sampling.

Each wide expression is built as a single SQL string to avoid hundreds of calls into the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
    zip_with,
)

# Hash function k of the cyclic family maps member index m of N to (step * k + 23 * m) mod N.
# These are the family's multiplier and its two conventional step sizes.
CYCLIC_MULTIPLIER = 23
CYCLIC_STEPS = (7, 37)

_DOUBLE_BITS = 53


def minhash_signature(member_col: str, num_hashes: int, seed: int) -> Column:
    """Aggregate an id column into a MinHash signature using ``num_hashes`` independent hashes."""
    return _sql_array(
        f"min(xxhash64({seed}, {k}, {member_col}))" for k in range(num_hashes)
    )


def cyclic_minhash_signature(
    index_col: str, n_members: int, num_hashes: int, step: int
) -> Column:
    """Aggregate indices ``0 .. n_members - 1`` into a signature using cyclic shifts of one hash."""
    return _sql_array(
        f"min(({step * k} + {CYCLIC_MULTIPLIER} * {index_col}) % {n_members})"
        for k in range(num_hashes)
    )


def band_values(signature: Column | str, band: Column, width: int) -> Column:
    """Return the ``width`` consecutive signature values in the given zero-based band."""
    return F.slice(signature, band * width + 1, width)


def indexed_bands(signature: Column | str, num_bands: int, width: int) -> Column:
    """Split a signature into bands, appending the band index to each band's values."""
    band_indices = sequence(lit(0).cast("long"), lit(num_bands - 1))
    return transform(
        band_indices, lambda i: array_append(band_values(signature, i, width), i)
    )


def band_keys(signature: Column | str, num_bands: int, width: int) -> Column:
    """Hash each band's index and values to a 64-bit key that is cheap to shuffle and compare."""
    band_indices = sequence(lit(0), lit(num_bands - 1))
    return transform(
        band_indices, lambda band: xxhash64(band, band_values(signature, band, width))
    )


def count_equal(a: Column | str, b: Column | str) -> Column:
    """Count the positions at which two arrays are equal."""
    return size(
        F.filter(zip_with(a, b, lambda x, y: x == y), lambda is_equal: is_equal)
    )


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform pseudorandom value in [0, 1) that depends only on the seed and keys."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - _DOUBLE_BITS)
    return bits / float(1 << _DOUBLE_BITS)


def _sql_array(expressions: Iterable[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")
