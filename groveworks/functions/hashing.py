"""Pseudorandom values hashed from row keys, deterministic across retries and file layouts."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from groveworks.functions.numbers import as_column

DIGEST_LENGTH = 32

# CDF of the Poisson distribution with mean 1, truncated where the tail probability is negligible.
_POISSON_CDF = tuple(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(11))
)


def seeded_digest(key: Column | str, seed: int) -> Column:
    """Return the hex MD5 of `<seed>|<key>`, a random sort key reproducible in any SQL engine."""
    return F.md5(F.concat(F.lit(f"{seed}|"), as_column(key).cast("string")))


def seeded_bucket(key: Column | str, seed: int, buckets: int) -> Column:
    """Return a bucket ID in [0, `buckets`) from the first 32 bits of the seeded digest."""
    return (
        F.conv(F.substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("bigint")
        % buckets
    )


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a double uniformly distributed over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def seeded_poisson(seed: int, key: Column | str) -> Column:
    """Return a row's bootstrap sample count, drawn from a Poisson distribution with mean 1."""
    uniform = seeded_uniform(seed, key)
    draws = F.when(uniform < _POISSON_CDF[0], 0.0)
    for count, cumulative_prob in enumerate(_POISSON_CDF[1:], 1):
        draws = draws.when(uniform < cumulative_prob, float(count))
    return draws.otherwise(float(len(_POISSON_CDF)))
