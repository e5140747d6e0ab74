"""Deterministic pseudo-random values derived by hashing row keys.

Unlike ``rand()``, they are stable across task retries, reruns and changes of file layout.
Each use has its own salt, so a row's fold assignment is independent of its routing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftright, shiftrightunsigned, xxhash64

SEED = 42
RANDOM_BITS = 60
_MANTISSA_BITS = 53


def random_bits(salt: str, *keys: str | Column, seed: int = SEED) -> Column:
    """Return a uniform integer in [0, 2 ** RANDOM_BITS)."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *keys), 64 - RANDOM_BITS)


def random_fraction(salt: str, *keys: str | Column, seed: int = SEED) -> Column:
    """Return a uniform double in [0, 1)."""
    return (
        shiftright(random_bits(salt, *keys, seed=seed), RANDOM_BITS - _MANTISSA_BITS)
        / 2.0**_MANTISSA_BITS
    )


def random_index(
    num_choices: int | Column, salt: str, *keys: str | Column, seed: int = SEED
) -> Column:
    """Return a uniform integer from 1 to ``num_choices``, inclusive."""
    return random_bits(salt, *keys, seed=seed) % num_choices + 1
