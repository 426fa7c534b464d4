"""Test contamination search against brute-force edit distance, using synthetic items and edits."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from groveworks.llm.buffers import mix64, lengths_to_offsets
from groveworks.llm.cgk import ItemIndex, MatchTolerance, find_closest_passage
from groveworks.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_rows_equal
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, table

BENCHMARK_ITEMS = [
    (1, generate_text(1, 30)),
    (2, generate_text(2, 14)),
    (3, generate_text(3, 200)),
    (None, generate_text(4, 6)),
]


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def hash_sequences(sequences):
    return mix64(np.concatenate(sequences)), lengths_to_offsets(
        [len(words) for words in sequences]
    )


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    assert find_closest_passage(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("share", "least_recall"), [(0, 1), (0.1, 0.995), (0.2, 0.98), (0.4, 0.9)]
)
def test_meets_recall_target_without_false_positives(share, least_recall):
    rng = random.Random(1)
    tolerance = MatchTolerance()

    def random_words(count):
        return [int(50_000 ** rng.random()) for _ in range(count)]

    items = [random_words(rng.randint(5, 110)) for _ in range(400)]
    texts = []
    for item in items:
        passage = list(item)
        for _ in range(int(share * len(item))):
            pos = rng.randrange(len(passage))
            n_removed, n_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
            passage[pos : pos + n_removed] = random_words(n_inserted)
        texts.append(
            random_words(rng.choice([0, 20]))
            + passage
            + random_words(rng.choice([0, 20]))
        )

    distances = {
        (n, n): reference_edit_distance(*pair)[0]
        for n, pair in enumerate(zip(items, texts))
    }
    expected_pairs = {
        pair
        for pair, d in distances.items()
        if d <= tolerance.edits(len(items[pair[1]]))
    }
    index = ItemIndex(*hash_sequences(items), tolerance)
    matches = {
        (text, item): distance
        for text, item, distance, _ in index.search(*hash_sequences(texts))
    }
    for (text, item), distance in matches.items():
        assert (
            reference_edit_distance(items[item], texts[text])[0]
            == distance
            <= 0.2 * len(items[item])
        )
    assert len(expected_pairs & set(matches)) >= least_recall * len(expected_pairs)


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000])
def test_matches_items_despite_case_punctuation_and_edits(spark, block_bytes):
    edited_words = BENCHMARK_ITEMS[0][1].split()
    edited_words[10:12] = ["changed"]
    rows = [
        (
            1,
            f"{generate_text(11, 40)} {BENCHMARK_ITEMS[0][1]}\n{generate_text(12, 40)}",
        ),
        (2, "“" + BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\u00a0") + "”"),
        (3, " ".join(edited_words)),
        (3, " ".join(edited_words)),
        (
            None,
            f"{generate_text(13, 150_000)} {BENCHMARK_ITEMS[2][1]} {BENCHMARK_ITEMS[3][1]}",
        ),
        (5, " ".join(BENCHMARK_ITEMS[0][1].split()[:15])),
        *make_edge_case_rows(),
    ]
    items_df = benchmark(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[1], (7, None), (8, ""), (9, "x")]
    )
    matches_df = find_contamination(
        documents(spark, rows), items_df, block_bytes=block_bytes
    )
    expected = [
        (1, 1, 30, 0, 70),
        (2, 2, 14, 0, 14),
        (3, 1, 30, 2, 29),
        (3, 1, 30, 2, 29),
    ]
    expected += [(903, 9, 1, 0, 1), (-909, 9, 1, 0, 4)]
    assert_rows_equal(
        matches_df, [*expected, (None, 3, 200, 0, 150_200), (None, None, 6, 0, 150_206)]
    )


@given(
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=4), min_size=1),
    st.lists(st.lists(st.integers(1, 4)), min_size=1),
)
def test_short_items_require_exact_match(items, texts):
    expected = [
        (text_idx, item_idx, *reference_edit_distance(item, text))
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if reference_edit_distance(item, text)[0] == 0
    ]
    index = ItemIndex(*hash_sequences(items), MatchTolerance(edit_share=0.4))
    assert sorted(index.search(*hash_sequences(texts))) == expected


def test_matches_items_in_languages_without_spaces(spark):
    items_df = benchmark(
        spark, [(1, "哪条河流经三座古老的城市？"), (2, "แมวสีดำ"), (3, "ねこ")]
    )
    rows = [
        (1, "请问哪条河流经三座古老的城市呢"),
        (2, "请问，哪条河流经四座古老的城市"),
        (3, "มีแมวสีดำมา"),
        (4, "くろいねこです"),
        (5, "哪条河最长"),
    ]
    expected = [(1, 1, 12, 0, 14), (2, 1, 12, 1, 14), (3, 2, 7, 0, 9), (4, 3, 2, 0, 5)]
    assert_rows_equal(find_contamination(documents(spark, rows), items_df), expected)


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEMS[0][1]),
            (1, "clean"),
            (None, BENCHMARK_ITEMS[1][1]),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert_rows_equal(clean_df, docs_df.filter("text IS NULL OR text = 'clean'"))


def test_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
        ).collect()
        == []
    )
