"""Round-trip tests for chat formatting. Turns are synthetic, and many mimic control tokens."""

import hashlib
import random
from itertools import groupby

import pytest

from groveworks.llm.chat_format import (
    ChatTemplate,
    compute_conversation_digests,
    format_conversations,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import generate_text, table

TEMPLATE = ChatTemplate()
FRAGMENTS = [
    *TEMPLATE.controls,
    "\\",
    "\\\\",
    "<",
    "<|im_",
    "end|>",
    "<\\/s>",
    "\n",
    "é🙂",
    " ok",
]


def create_turns_df(spark, rows):
    return table(spark, rows, "conv_id long, turn long, role string, text string")


def make_adversarial_rows():
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", "system", None, "<|im_sep|>\n"]
    rows = [(n // 5, n % 5, rng.choice(roles), random_text()) for n in range(400)]
    rows += [(-5, turn, "assistant", random_text()) for turn in range(-20, 300)]
    rows += [
        (None, 0, "user", "a"),
        (None, 0, "assistant", None),
        (3, None, "assistant", "z"),
    ]
    rows += [rows[7], rows[7], (100, 0, "assistant", generate_text(1, 200_000))]
    rng.shuffle(rows)
    return rows


def compute_expected_digests(rows):
    normalized_rows = [
        (conv_id, turn is None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    normalized_rows.sort(key=lambda row: (str(row[0]), *row[1:]))
    for conv_id, group in groupby(normalized_rows, lambda row: row[0]):
        turns = [row[3:] for row in group]
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_renders_template_with_escaping_and_loss_mask(spark):
    rows = [(1, 1, "assistant", "é</s>\\"), (1, 0, "user", "[INST]")]
    record = format_conversations(create_turns_df(spark, rows)).first()
    assert record.text == (
        r"<|im_start|>user<|im_sep|>[\INST]<|im_end|>"
        r"<|im_start|>assistant<|im_sep|>é<\/s>\\<|im_end|>"
    )
    loss_texts = [
        record.text.encode()[start:end].decode() for start, end in record.loss_spans
    ]
    assert loss_texts == [r"é<\/s>\\"]


@pytest.mark.parametrize("limits", [{}, {"turns_per_part": 64, "piece_bytes": 300}])
def test_turns_round_trip_regardless_of_chunking(spark, configure, limits):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    formatted_df = format_conversations(
        create_turns_df(spark, make_adversarial_rows()), **limits
    ).checkpoint()
    assert_rows_equal(
        compute_conversation_digests(formatted_df).drop("formatted_chars"),
        compute_expected_digests(make_adversarial_rows()),
    )
    records = formatted_df.collect()
    assert len({record[:3] for record in records}) == len(records)
    assert (sum(record.conv_id == -5 for record in records) > 20) == bool(limits)
    for record in records:
        counts = [record.text.count(token) for token in TEMPLATE.controls]
        assert counts == [record.n_turns] * 3 + [0] * len(TEMPLATE.reserved)


def test_empty_input(spark):
    assert (
        compute_conversation_digests(
            format_conversations(create_turns_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("reserved", ["#", "<<SYS>>", "a\\b", "<|im_"])
def test_rejects_templates_that_cannot_round_trip(reserved):
    with pytest.raises(ValueError):
        ChatTemplate(reserved=(reserved,))
