"""Test winnowing-based line deduplication against a brute-force reference implementation."""

import random
from itertools import product

import pytest

from groveworks.llm.line_dedup import drop_repeated_lines
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words


def brute_force_line_dedup(rows, min_lines, line_words=25):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is not None, row[0] or 0)
    ):
        lines, removed = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if split_words(line)]
        weights = [
            1 + len(split_words(lines[i])) // line_words for i in nonblank_indices
        ]
        for start, length in product(
            range(len(nonblank_indices)), range(1, min_lines + 1)
        ):
            span_indices = nonblank_indices[start : start + length]
            if (
                len(span_indices) < length
                or sum(weights[start : start + length]) < min_lines
            ):
                continue
            if (span := tuple(lines[i] for i in span_indices)) in seen:
                removed.update(range(span_indices[0], span_indices[-1] + 1))
            seen.add(span)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed))
    return [results[row] for row in rows]


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(3, 2), (5, 2), (1, 1)])
def test_removes_only_later_occurrences_of_duplicate_spans(
    spark, min_lines, gram_lines
):
    rng = random.Random(min_lines)
    lines = ["alpha", "beta", "gämma", "beta ", "", " \t"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(80)]
    rows += [
        *make_edge_case_rows(),
        rows[3],
        rows[70],
        (-1, "\n".join(map(str, [*range(30_000)] * 2))),
    ]
    deduped_df = drop_repeated_lines(documents(spark, rows), min_lines, gram_lines)
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "n_removed_lines"),
        brute_force_line_dedup(rows, min_lines),
    )


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(3, 2), (5, 3)])
def test_weights_lines_by_word_count(spark, min_lines, gram_lines):
    rng = random.Random(min_lines)
    lines = ["", *(" ".join(word * n) for word in "ab" for n in (1, 2, 3, 4, 12))]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(120)]
    deduped_df = drop_repeated_lines(
        documents(spark, rows), min_lines, gram_lines, line_words=2
    )
    expected = brute_force_line_dedup(rows, min_lines, line_words=2)
    assert_rows_equal(deduped_df.select("doc_id", "text", "n_removed_lines"), expected)


def test_removes_duplicate_fifty_word_passage_regardless_of_line_wrapping(spark):
    wrappings = [(50,), (1, 49), (25, 25), (17, 17, 16), (49,), (12, 12)]
    passages = [
        "\n".join(
            generate_text(10 * n + i, n_words) for i, n_words in enumerate(wrapping)
        )
        for n, wrapping in enumerate(wrappings)
    ]
    rows = [
        (n, f"own {n}\n{passage}\nend {n}") for n, passage in enumerate(passages * 2)
    ]
    expected = [(n, f"own {n}\nend {n}" if 6 <= n < 10 else text) for n, text in rows]
    assert_rows_equal(
        drop_repeated_lines(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_keeps_shared_footer_only_in_first_document(spark):
    rows = [(n, f"own {n}\nterms\nprivacy\ncontact") for n in range(600)]
    docs_df = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (0, rows[0][1], "extra"),
        *((n, f"own {n}", "extra") for n in range(1, 600)),
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text", "lines"), expected)


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
