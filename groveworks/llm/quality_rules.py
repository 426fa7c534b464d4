"""Rule-based quality filtering using a table of per-document metrics and failure bitmasks.

Texts are scanned once, by `compute_quality_metrics`. Policies and ablations are bitwise operations
on its output, so stored metrics show the effect of dropping a rule without rescanning the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from groveworks.errors import InvalidInputError
from groveworks.llm import buffers
from groveworks.session import checkpoint

REPEAT_WINDOW = 5
# A block list entry with this suffix is a stem: it matches every longer word with that prefix.
STEM_WILDCARD = "*"

MEASUREMENTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in five-word windows that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_echo_words": "words that equal the word before them",
    "n_letter_words": "words with an ASCII letter or a character beyond ASCII",
    "n_capitals": "characters among A-Z",
    "n_digits": "characters among 0-9",
    "n_blocked_words": "runs of letters that are on the block list, ignoring the case of A-Z",
}

# The default block list: common English insults.
DEFAULT_BLOCK_LIST = frozenset("""
    asshole bastard bitch clown cretin dimwit disgusting dumbass idiot idiots imbecile jerk loser
    losers lowlife moron morons pathetic scum scumbag slut stupid trash vermin whore worthless
    """.split())

_STEM_LENGTHS = range(4, 9)
# The accepted probability, per language, of a false positive in the significance test.
_SIGNIFICANCE_LEVEL = 0.05

_LETTERS = buffers.byte_class([*string.ascii_letters.encode(), *range(0x80, 0x100)])
_NOT_NEWLINE = buffers.byte_class(set(range(256)) - set(b"\n"))
_SYMBOLS = buffers.byte_class(b"#*$%&|<>")
_CAPITALS = buffers.byte_class(string.ascii_uppercase.encode())
_DIGITS = buffers.byte_class(string.digits.encode())
_UTF8_CONTINUATION_BYTES = buffers.byte_class(range(0x80, 0xC0))


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics. Stored bitmasks depend on `bit`, so never reuse one."""

    bit: int
    name: str
    fails_if: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_short", "n_words < 10"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "repeated_lines", "n_dup_lines > 1 AND 100 * n_dup_lines > 40 * n_lines"),
    Rule(4, "word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(5, "few_letters", "100 * n_letter_words < 60 * n_words"),
    Rule(6, "shouting", "100 * n_capitals > 40 * word_chars"),
    Rule(7, "digits", "100 * n_digits > 50 * word_chars"),
    Rule(8, "echoes", "100 * n_echo_words > 30 * n_words"),
    Rule(9, "abuse", "100 * n_blocked_words > n_words"),
    Rule(10, "repeated_abuse", "n_blocked_words >= 3"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept only if it passes all of them."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.rules})

    def failed_bits(self) -> Column:
        return F.col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.failed_bits() == 0


BASE_POLICY = Policy(1, RULES[:2])
WELL_FORMED_POLICY = Policy(2, RULES[:9])
LENIENT_TOXICITY_POLICY = Policy(3, RULES[:10])
STRICT_TOXICITY_POLICY = Policy(4, RULES)
POLICIES = (
    BASE_POLICY,
    WELL_FORMED_POLICY,
    LENIENT_TOXICITY_POLICY,
    STRICT_TOXICITY_POLICY,
)


def compute_quality_metrics(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    blocked: Collection[str] = DEFAULT_BLOCK_LIST,
) -> DataFrame:
    """Return `doc_id`, all `MEASUREMENTS` and a `failures` bitmask of failed rules for each row.

    Null or empty texts get zero for every metric and fail `too_short`. Duplicate rows are preserved.
    No shuffle is required.
    """
    return _evaluate_documents(docs, F.col("doc_id"), rules, blocked)


def apply_policy(
    metrics: DataFrame, policy: Policy = STRICT_TOXICITY_POLICY
) -> DataFrame:
    """Add the `kept` flag, `reasons` (the names of the failed rules) and `policy_version`."""
    failed_rules = (
        F.when(F.getbit("failures", F.lit(r.bit)) == 1, r.name) for r in policy.rules
    )
    reasons = F.array_compact(F.array(*failed_rules).cast("array<string>"))
    return metrics.withColumns(
        {
            "kept": policy.keeps(),
            "reasons": reasons,
            "policy_version": F.lit(policy.version),
        }
    )


def keep_good_documents(
    docs: DataFrame,
    policy: Policy = STRICT_TOXICITY_POLICY,
    blocked: Collection[str] = DEFAULT_BLOCK_LIST,
) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Null and empty texts fail `too_short`."""
    metrics = _evaluate_documents(
        docs, F.struct("*").alias("row"), policy.rules, blocked
    )
    return metrics.filter(policy.keeps()).select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of dropping each rule from each policy. Empty input returns no rows.

    `n_failed` documents fail the rule. Of those, `n_regained` (totalling `words_regained` words)
    fail no other rule in the policy and would be added to `n_kept` if the rule were dropped.
    `overlaps` is a bitmask of the policy's other rules that fail on any of the same documents.
    """
    failure_counts = metrics.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.col("failures").bitwiseAND(rule.mask).alias("own"),
            F.col("failures").bitwiseAND(policy.mask & ~rule.mask).alias("others"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    fails_rule = F.col("own") != 0
    passes_others = F.col("others") == 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        failure_counts.select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("docs", ~fails_rule & passes_others).alias("n_kept"),
            sum_if("docs", fails_rule).alias("n_failed"),
            sum_if("docs", fails_rule & passes_others).alias("n_regained"),
            sum_if("words", fails_rule & passes_others).alias("words_regained"),
            F.bit_or(F.when(fails_rule, F.col("others")).otherwise(0)).alias(
                "overlaps"
            ),
        )
    )


def learn_block_list(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    max_terms: int = 10_000,
) -> frozenset[str]:
    """Learn the words and stems associated with documents labelled `toxic`, for the abuse rules.

    Uses at most `sample_size` labelled documents, sampled by the hash of `doc_id`. A word qualifies
    if it occurs in at least five distinct toxic texts, and in at least ten times as many toxic
    texts as non-toxic ones.

    A language (the optional `lang` column) with few labels cannot reach that threshold. A word or
    stem therefore also qualifies if it occurs in at least two of the language's toxic texts, at ten
    or more times its non-toxic rate in any language, and the difference is statistically significant.
    A stem pools the counts of all forms of a word, and also matches forms unseen in the sample.

    Returns up to `max_terms` of the most frequent terms. Null labels are ignored, and the result is
    empty if there are no labels.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sample = labels_by_doc.agg(F.bool_or(F.col("toxic") == 1).alias("is_toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id")).limit(sample_size)
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts = docs.select("doc_id", "text", F.coalesce(lang, F.lit("")).alias("lang"))
    texts = texts.join(F.broadcast(sample), "doc_id").drop("doc_id").distinct()
    toxic_terms = _filter_toxic_terms(checkpoint(_count_terms(texts)))
    term_stats = toxic_terms.groupBy(_most_specific_term().alias("word")).agg(
        F.max("all_toxic").alias("n"), F.max("evidence").alias("evidence")
    )
    top_terms = term_stats.orderBy(F.desc("n"), "word").take(max_terms)
    return _prune_broad_stems({row.word: row.evidence for row in top_terms})


def _count_terms(texts: DataFrame) -> DataFrame:
    """Count the `toxic` and non-toxic (`others`) occurrences of each word and stem per language.

    A word counts once per text. Also returns the min and max word and text hash among the toxic
    occurrences.
    """
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[a-z\P{ASCII}]+"), 0)
    )
    hashed = texts.withColumn(
        "toxic_text", F.when(F.col("is_toxic"), F.xxhash64("text"))
    )
    occurrences = hashed.select(
        "lang", "is_toxic", "toxic_text", F.explode(words).alias("word")
    )
    counts = occurrences.groupBy("lang", "word").agg(
        F.count_if("is_toxic").alias("toxic"),
        F.count_if(~F.col("is_toxic")).alias("others"),
        F.min("toxic_text").alias("first_text"),
        F.max("toxic_text").alias("last_text"),
    )
    stems = (
        F.when(
            F.length("word") > n,
            F.concat(F.substring("word", 1, n), F.lit(STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    )
    terms = counts.withColumn("entry", F.explode(F.array("word", *stems))).dropna(
        subset="entry"
    )
    toxic_word = F.when(F.col("toxic") > 0, F.col("word"))
    return terms.groupBy("lang", "entry").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("others").alias("others"),
        F.min("first_text").alias("first_text"),
        F.max("last_text").alias("last_text"),
        F.min(toxic_word).alias("first_word"),
        F.max(toxic_word).alias("last_word"),
    )


def _filter_toxic_terms(counts: DataFrame) -> DataFrame:
    """Filter `_count_terms` output to qualifying terms, adding `evidence` and `all_toxic`."""
    toxic = F.col("toxic")
    others = F.col("others")
    is_word = ~F.col("entry").endswith(STEM_WILDCARD)
    lang_totals = counts.groupBy("lang").agg(
        F.sum(F.when(is_word, toxic)).alias("toxic_total"),
        F.sum(F.when(is_word, others)).alias("others_total"),
        F.count_if(toxic > 0).alias("candidates"),
    )
    toxic_rate = F.try_divide(toxic, "toxic_total")
    other_rate = F.try_divide(others, "others_total")
    term_window = Window.partitionBy("entry")
    term_stats = counts.join(F.broadcast(lang_totals), "lang").withColumns(
        {
            "all_toxic": F.sum(toxic).over(term_window),
            "all_others": F.sum(others).over(term_window),
            "harmless_rate": F.max(other_rate).over(term_window),
        }
    )
    is_frequent = is_word & F.expr("all_toxic >= 5 AND all_toxic >= 10 * all_others")

    # Log-likelihood ratio of separate rates versus a pooled rate. Under the null hypothesis, it
    # reaches x with probability at most exp(-x).
    pooled_rate = (toxic + others) / (F.col("toxic_total") + F.col("others_total"))
    llr = sum(
        F.when(count > 0, count * F.log(rate / pooled_rate)).otherwise(0)
        for count, rate in ((toxic, toxic_rate), (others, other_rate))
    )
    is_significant = (
        (F.col("first_text") != F.col("last_text"))
        & (toxic_rate >= 10 * F.col("harmless_rate"))
        & (llr >= F.log(F.col("candidates") / _SIGNIFICANCE_LEVEL))
    )
    return term_stats.filter((toxic > 0) & (is_frequent | is_significant)).withColumn(
        "evidence", llr
    )


def _most_specific_term() -> Column:
    """Return a term's only toxic word, or else the longest stem matching all its toxic words."""
    first = F.col("first_word")
    last = F.col("last_word")
    lengths = F.sequence(F.lit(0), F.length(first) - 1)
    prefix_len = F.array_max(
        F.filter(lengths, lambda n: F.left(first, n) == F.left(last, n))
    )
    return F.when(first == last, first).otherwise(
        F.concat(F.left(first, prefix_len), F.lit(STEM_WILDCARD))
    )


def _prune_broad_stems(scores: dict[str, float]) -> frozenset[str]:
    """Drop stems that score lower than a more specific stem, as they mostly add false positives."""
    broad_stems = {
        shorter
        for stem in scores
        if stem.endswith(STEM_WILDCARD)
        for shorter in (stem[:size] + STEM_WILDCARD for size in range(len(stem) - 1))
        if scores.get(shorter, np.inf) < scores[stem]
    }
    return frozenset(scores) - broad_stems


class _BlockList:
    """A hash-based matcher for the words and stems of a block list."""

    def __init__(self, terms: Collection[str]) -> None:
        stems = [
            term.removesuffix(STEM_WILDCARD)
            for term in terms
            if term.endswith(STEM_WILDCARD)
        ]
        self._words, self._stems = self._hashes(terms), self._hashes(stems)
        self._stem_sizes = {len(stem.encode()) for stem in stems if stem}

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the runs of letters in each text that match a blocked word or stem."""
        starts, lengths, run_offsets = buffers.word_spans(data, offsets, _LETTERS)
        lowercased = buffers.ascii_lower(data)
        is_blocked = buffers.is_in(
            buffers.span_hashes(lowercased, starts, lengths), self._words
        )
        for size in self._stem_sizes:
            candidates = np.flatnonzero(lengths > size)
            prefixes = buffers.span_hashes(
                lowercased, starts[candidates], np.full(len(candidates), size)
            )
            is_blocked[candidates] |= buffers.is_in(prefixes, self._stems)
        return buffers.count_per_segment(is_blocked, run_offsets)

    @staticmethod
    def _hashes(words: Collection[str]) -> np.ndarray:
        data, offsets = buffers.flatten(
            pa.array([word for word in words if word], pa.string())
        )
        return buffers.span_hashes(
            buffers.ascii_lower(data), offsets[:-1], np.diff(offsets)
        )


def _evaluate_documents(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Sequence[Rule],
    blocked: Collection[str],
) -> DataFrame:
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise InvalidInputError("every rule needs a bit of its own, from 0 to 62")
    block_list = _BlockList(blocked)

    @F.arrow_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def compute_metrics(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_text_metrics(texts[rows], block_list)
            for rows in buffers.slice_by_bytes(texts)
        ]
        return pa.concat_arrays(chunks)

    failure_bits = (
        F.when(F.expr(rule.fails_if), rule.mask).otherwise(0) for rule in rules
    )
    nested_metrics = docs.select(
        passthrough_col, compute_metrics("text").alias("measured")
    )
    metrics = nested_metrics.select(nested_metrics.columns[0], "measured.*")
    return metrics.withColumn("failures", sum(failure_bits, F.lit(0).cast("long")))


def _compute_text_metrics(texts: pa.Array, blocked: _BlockList) -> pa.StructArray:
    data, offsets = buffers.flatten(texts)
    starts, lengths, word_offsets = buffers.word_spans(data, offsets)
    # Mix the row index into each word hash so that words from different texts do not match.
    word_hashes = buffers.extend_hashes(
        buffers.span_hashes(data, starts, lengths), buffers.segment_ids(word_offsets)
    )

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return buffers.count_per_segment(
            buffers.in_byte_class(data, byte_class), offsets
        )

    def count_words(mask: np.ndarray) -> np.ndarray:
        return buffers.count_per_segment(mask, word_offsets)

    word_bytes = np.diff(buffers.lengths_to_offsets(lengths)[word_offsets])
    has_letter = np.logical_or.reduceat(buffers.in_byte_class(data, _LETTERS), starts)
    n_lines, n_distinct_lines = _count_lines(data, offsets, starts)
    metrics = {
        "n_words": np.diff(word_offsets),
        "word_chars": word_bytes - count_bytes(_UTF8_CONTINUATION_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_words(_in_repeated_window(word_hashes, word_offsets)),
        "n_lines": n_lines,
        "n_echo_words": count_words(word_hashes[1:] == word_hashes[:-1]),
        "n_letter_words": count_words(has_letter),
        "n_capitals": count_bytes(_CAPITALS),
        "n_digits": count_bytes(_DIGITS),
        "n_blocked_words": blocked.count(data, offsets),
    }
    return pa.StructArray.from_arrays(
        [metrics[name] for name in MEASUREMENTS], [*MEASUREMENTS]
    )


def _in_repeated_window(
    word_hashes: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    starts, ngrams = buffers.ngram_hashes(word_hashes, word_offsets, REPEAT_WINDOW)
    sorted_ngrams = np.sort(ngrams)
    dup_starts = starts[
        buffers.is_in(
            ngrams, sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
        )
    ]
    is_covered = np.zeros(len(word_hashes), np.bool_)
    is_covered[dup_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _count_lines(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    starts, lengths, line_offsets = buffers.word_spans(data, offsets, _NOT_NEWLINE)
    has_word = np.searchsorted(word_starts, starts) < np.searchsorted(
        word_starts, starts + lengths
    )
    text_ids = buffers.segment_ids(line_offsets)[has_word]
    hashes = buffers.extend_hashes(
        buffers.span_hashes(data, starts[has_word], lengths[has_word]), text_ids
    )
    unique_idx = np.unique(hashes, return_index=True)[1]
    n_texts = len(offsets) - 1
    return np.bincount(text_ids, minlength=n_texts), np.bincount(
        text_ids[unique_idx], minlength=n_texts
    )
