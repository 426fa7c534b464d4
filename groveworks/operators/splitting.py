"""Deterministic train/test splits.

Each split function adds a `split` column by comparing a hash of the row's unique key with a cutoff.
Rows are never sorted or shuffled, and the result does not depend on file layout or retries.
"""

from __future__ import annotations

import math
import secrets
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping
from contextlib import contextmanager
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from groveworks.datasets import SEED, Dataset
from groveworks.functions.hashing import DIGEST_LENGTH, seeded_bucket, seeded_digest
from groveworks.session import cached, collect_bounded, checkpoint, repartition_if_small

TRAIN = "train"
TEST = "test"
TEST_SHARE = Fraction(1, 5)

MAX_CLASSES = 256
_DIGITS_PER_PASS = 3
_BUCKETS_PER_PASS = 16**_DIGITS_PER_PASS


def is_train() -> Column:
    return F.col("split") == TRAIN


def is_test() -> Column:
    return F.col("split") == TEST


def split_by_quota(
    rows: DataFrame,
    key: str,
    stratify_by: str | None = None,
    test_share: Fraction = TEST_SHARE,
    seed: int = SEED,
    slack: float = 0.0,
) -> DataFrame:
    """Hold out `test_share` of the rows, rounded up, optionally stratified by class.

    In each class, the rows with the lowest seeded digests form the training set. Quotas are exact
    unless `slack` allows exceeding them by that fraction of the class size. With a slack of at
    least 0.001, large classes need one scan instead of two.
    """
    stratum = F.col(stratify_by) if stratify_by else F.lit(0)
    quota_fn = partial(training_quotas, test_share=test_share)
    return _with_split(
        rows, _within_quota(rows, seeded_digest(key, seed), stratum, quota_fn, slack)
    )


def stratified_sample(
    rows: DataFrame, key: str, label: str, size: int, seed: int
) -> DataFrame:
    """Downsample to `size` rows, stratified by class, plus one per class that would get none."""

    def get_quotas(sizes: Mapping[Hashable, int]) -> dict[Hashable, int]:
        quotas = training_quotas(sizes, 1 - Fraction(size, sum(sizes.values())))
        return {stratum: max(quota, 1) for stratum, quota in quotas.items()}

    return rows.filter(
        _within_quota(rows, seeded_digest(key, seed), F.col(label), get_quotas, 0.0)
    )


def train_test_split(
    rows: DataFrame, dataset: Dataset, stratified: bool = True
) -> DataFrame:
    """Return the key, features and label of the usable rows, with an 80/20 train/test split."""
    labelled_df = dataset.labelled(rows).select(
        dataset.key, *dataset.features, dataset.label
    )
    return split_by_quota(
        labelled_df, dataset.key, dataset.label if stratified else None
    )


@contextmanager
def kept_at_hand(split: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialize a split so a multi-pass training job reads its source only once."""
    with cached(repartition_if_small(split)) as cached_df:
        cached_df.count()
        yield cached_df


def split_by_key_hash(
    rows: DataFrame, key: str, test_tenths: int = 2, seed: int = SEED
) -> DataFrame:
    """Split by key hash alone, so assignments stay stable as data grows. Supports streaming."""
    return _with_split(rows, seeded_bucket(key, seed, 10) >= test_tenths)


def random_sample(
    rows: DataFrame, key: str, fraction: Fraction = TEST_SHARE
) -> DataFrame:
    """Draw a new uniform sample of exactly `fraction` of the rows, rounded up.

    The seed is generated once per call, so a retried task selects the same rows as the failed one.
    """
    split_df = split_by_quota(rows, key, test_share=fraction, seed=secrets.randbits(63))
    return split_df.filter(is_test()).drop("split")


def training_quotas(
    sizes: Mapping[Hashable, int], test_share: Fraction
) -> dict[Hashable, int]:
    """Allocate training rows to classes by largest remainder, breaking ties by lowest class."""
    total = sum(sizes.values())
    train_size = total - math.ceil(total * test_share)
    quotas = {stratum: train_size * size // total for stratum, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda s: (-(train_size * sizes[s] % total), s is not None, s)
    )
    for stratum in by_remainder[: train_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


class _HashBucket(NamedTuple):
    """A bucket of `size` digests sharing `prefix`; the lowest `wanted` are assigned to training."""

    prefix: str
    size: int
    wanted: int

    def is_settled(self, max_excess_rows: float) -> bool:
        """Return whether the entire bucket can be assigned to the training set."""
        return (
            self.size - self.wanted <= max_excess_rows
            or len(self.prefix) == DIGEST_LENGTH
        )

    @property
    def next_length(self) -> int:
        fits_one_pass = self.size <= _BUCKETS_PER_PASS
        return DIGEST_LENGTH if fits_one_pass else len(self.prefix) + _DIGITS_PER_PASS


def _within_quota(
    rows: DataFrame, digest: Column, stratum: Column, quota_fn: Callable, slack: float
) -> Column:
    digests_df = rows.select(stratum.alias("stratum"), digest.alias("digest"))
    return digest <= _lookup_by_stratum(
        stratum, _find_hash_cutoffs(digests_df, quota_fn, slack)
    )


def _find_hash_cutoffs(
    digests_df: DataFrame, quota_fn: Callable, slack: float
) -> dict[Hashable, str]:
    """Find a cutoff per stratum such that training digests <= cutoff < test digests.

    A histogram of digest prefixes locates the bucket containing the quota boundary, and only that
    bucket is refined. Each pass shrinks it 4096-fold and collects at most 4096 counts per
    stratum. The table is scanned at most twice, regardless of its size.
    """
    histograms = _prefix_histograms(digests_df, F.lit(_DIGITS_PER_PASS))
    sizes = {stratum: sum(counts.values()) for stratum, counts in histograms.items()}
    buckets = {
        stratum: _find_bucket_for_rank(histograms[stratum], quota)
        for stratum, quota in quota_fn(sizes).items()
        if quota
    }
    stratum_col = F.col("stratum")
    while pending := {
        s: b for s, b in buckets.items() if not b.is_settled(slack * sizes[s])
    }:
        prefixes = {stratum: bucket.prefix for stratum, bucket in pending.items()}
        lengths = {stratum: bucket.next_length for stratum, bucket in pending.items()}
        digests_df = digests_df.filter(
            F.col("digest").startswith(_lookup_by_stratum(stratum_col, prefixes))
        )
        if min(lengths.values()) < DIGEST_LENGTH:
            digests_df = checkpoint(digests_df.hint("rebalance"))
        histograms = _prefix_histograms(
            digests_df, _lookup_by_stratum(stratum_col, lengths)
        )
        for stratum, bucket in pending.items():
            buckets[stratum] = _find_bucket_for_rank(histograms[stratum], bucket.wanted)
    return {
        stratum: bucket.prefix.ljust(DIGEST_LENGTH, "f")
        for stratum, bucket in buckets.items()
    }


def _prefix_histograms(
    digests_df: DataFrame, length: Column
) -> dict[Hashable, dict[str, int]]:
    counts_df = digests_df.groupBy("stratum", F.left("digest", length)).count()
    histograms = defaultdict(dict)
    limit = MAX_CLASSES * _BUCKETS_PER_PASS
    for stratum, prefix, count in collect_bounded(
        counts_df, limit, "hash buckets over all classes"
    ):
        histograms[stratum][prefix] = count
    return histograms


def _find_bucket_for_rank(histogram: Mapping[str, int], rank: int) -> _HashBucket:
    for prefix, size in sorted(histogram.items()):
        if rank <= size:
            return _HashBucket(prefix, size, rank)
        rank -= size
    raise RuntimeError("the input changed while it was being split")


def _lookup_by_stratum(stratum: Column, values: Mapping[Hashable, object]) -> Column:
    cases = [F.when(stratum.eqNullSafe(name), value) for name, value in values.items()]
    return F.coalesce(*cases, F.lit(None))


def _with_split(rows: DataFrame, train_condition: Column) -> DataFrame:
    return rows.withColumn("split", F.when(train_condition, TRAIN).otherwise(TEST))
