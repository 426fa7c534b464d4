"""Test quality metrics, policies and rule ablations against pure Python references."""

import re
from collections import Counter

import pytest

from groveworks.errors import InvalidInputError
from groveworks.llm import quality_rules as quality
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

# Synthetic texts, keyed by the quality rule each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_phrases": " ".join([generate_text(2, 12)] * 2),
    "symbols": generate_text(3, 40).replace(" ", "### "),
    "repeated_lines": "\n".join(
        f"{generate_text(seed, 9)}\nmenu\nhome" for seed in range(10, 16)
    ),
    "word_length": " ".join(
        generate_text(seed, 5).replace(" ", "") for seed in range(20, 40)
    ),
    "few_letters": generate_text(4, 40).replace(" ", " - "),
    "shouting": generate_text(5, 40).upper(),
    "digits": " ".join(f"a{number}" for number in range(1000, 1040)),
    "echoes": " ".join(f"{word} {word}" for word in generate_text(6, 20).split()),
    "abuse": f"{generate_text(7, 40)} Idiot!",
    "repeated_abuse": " idiot ".join(
        generate_text(seed, 2_000) for seed in range(60, 64)
    ),
}
ROWS = [
    *enumerate(LOW_QUALITY_TEXTS.values()),
    (50, generate_text(50, 200)),
    (51, "a a a a a a"),
    *make_edge_case_rows(),
]


def measured(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    letter_pattern = "[A-Za-z\x80-\U0010ffff]+"
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(word == next_word for word, next_word in zip(words, words[1:])),
        sum(bool(re.search(letter_pattern, word)) for word in words),
        len(re.findall("[A-Z]", text)),
        len(re.findall("[0-9]", text)),
        sum(
            token.lower() in quality.DEFAULT_BLOCK_LIST
            for token in re.findall(letter_pattern, text)
        ),
    )


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.compute_quality_metrics(documents(spark, ROWS)).checkpoint()


def test_quality_metrics_match_python_reference(ledger):
    expected = [(doc_id, *measured(text)) for doc_id, text in ROWS]
    assert_rows_equal(ledger.select("doc_id", *quality.MEASUREMENTS), expected)


def test_low_quality_texts_fail_only_their_rule_and_clean_texts_pass(ledger):
    reasons = dict(quality.apply_policy(ledger).select("doc_id", "reasons").collect())
    assert [reasons[doc_id] for doc_id in range(len(LOW_QUALITY_TEXTS))] == [
        [name] for name in LOW_QUALITY_TEXTS
    ]
    assert reasons[50] == reasons[910] == []
    assert reasons[900] == reasons[901] == ["too_short"]


def test_ablations_match_reapplying_each_policy_without_each_rule(ledger):
    policy_results = quality.apply_policy(ledger).select("reasons", "n_words").collect()
    expected = []
    for policy in quality.POLICIES:
        masks = {rule.name: rule.mask for rule in policy.rules}
        docs = [
            (set(reasons) & set(masks), n_words) for reasons, n_words in policy_results
        ]
        for name in masks:
            failures = [
                failed_rules for failed_rules, _ in docs if name in failed_rules
            ]
            recovered_word_counts = [
                n_words for failed_rules, n_words in docs if failed_rules == {name}
            ]
            overlap_mask = sum(
                masks[other] for other in set().union(*failures) - {name}
            )
            n_passed = sum(not failed_rules for failed_rules, _ in docs)
            expected.append(
                (
                    policy.version,
                    name,
                    n_passed,
                    len(failures),
                    len(recovered_word_counts),
                    sum(recovered_word_counts),
                    overlap_mask,
                )
            )
    assert_rows_equal(quality.compute_rule_ablations(ledger), expected)


def test_filter_preserves_passing_rows_and_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1, 50)),
            (1, generate_text(1, 50)),
            (2, None),
            (3, "too short"),
        ],
    )
    assert_rows_equal(
        quality.keep_good_documents(docs_df), docs_df.filter("doc_id = 1")
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_handles_tables_without_words(spark, rows):
    assert quality.compute_quality_metrics(documents(spark, rows)).filter(
        "n_words = 0"
    ).count() == len(rows)
    assert quality.keep_good_documents(documents(spark, rows)).count() == 0


def test_block_list_learning_ignores_duplicate_toxic_texts(spark):
    # "Grümpf" is a synthetic insult. Duplicates of one toxic text are not evidence that its words are toxic.
    rows = [(n, f"the word{n} Grümpf!" if n < 6 else "the word") for n in range(30)]
    rows += [*((n, "one copied text") for n in range(30, 40)), *make_edge_case_rows()]
    label_rows = [
        *((n, int(not 6 <= n < 30)) for n in range(40)),
        (900, 1),
        (None, 1),
        (7, None),
    ]
    labels_df = table(spark, label_rows, "doc_id long, toxic int")
    assert quality.learn_block_list(documents(spark, rows), labels_df) == {"grümpf"}
    assert quality.learn_block_list(documents(spark, rows), labels_df.limit(0)) == set()


def test_rejects_long_documents_with_repeated_blocked_words(spark):
    # Synthetic 20,000-word texts with 1 to 199 widely spaced insults.
    rows = [
        (
            n_parts,
            " idiot ".join(
                generate_text(seed, 20_000 // n_parts) for seed in range(n_parts)
            ),
        )
        for n_parts in (2, 3, 4, 200)
    ]
    assert_rows_equal(
        quality.keep_good_documents(documents(spark, rows)).select("doc_id"),
        [(2,), (3,)],
    )


def test_wildcard_stems_count_each_longer_word_once(spark):
    # Synthetic insults.
    docs_df = documents(
        spark, [(1, "Grümpfe, grümpferei! grümpf ungrümpfe grüm"), (2, None)]
    )
    metrics_df = quality.compute_quality_metrics(
        docs_df, blocked={"grümpf*", "grümpfer*", "grümpfe", "*"}
    )
    assert_rows_equal(metrics_df.select("doc_id", "n_blocked_words"), [(1, 2), (2, 0)])


def test_learns_blocked_stems_for_language_with_only_three_toxic_texts(spark):
    def make_inflections(stem, n):
        return " ".join(stem + suffix for suffix in "abcdefghijkl"[n % 3 :: 3])

    # Synthetic languages. Each inflection of the insult occurs once, and "plonk" is non-toxic in "yy".
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {make_inflections('grümpf', n)} {make_inflections('plonk', n)}",
            "xx",
        )
        for n in range(3)
    ]
    rows += [(n, generate_text(n, 60), "xx") for n in range(3, 40)]
    rows += [
        (n, f"{generate_text(n, 60)} {make_inflections('plonk', n)}", "yy")
        for n in range(40, 50)
    ]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    labels_df = table(
        spark, [(n, int(n < 3)) for n in range(50)], "doc_id long, toxic int"
    )
    assert quality.learn_block_list(docs_df, labels_df) == {"grümpf*"}


def test_frequent_insult_stays_blocked_when_quoted_in_another_language(spark):
    # "Grümpf" is a synthetic insult.
    rows = [(n, f"{n} grümpf", "xx" if n else None) for n in range(11)]
    docs_df = table(spark, rows, "doc_id long, text string, lang string")
    labels_df = table(
        spark, [(n, int(n > 0)) for n in range(11)], "doc_id long, toxic int"
    )
    assert quality.learn_block_list(docs_df, labels_df) == {"grümpf"}


def test_rejects_rules_with_duplicate_bit_positions(spark):
    with pytest.raises(InvalidInputError):
        quality.compute_quality_metrics(
            documents(spark, []), [*quality.RULES, quality.Rule(0, "x", "true")]
        )
