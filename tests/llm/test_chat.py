"""Tests for chat formatting. All conversations are synthetic."""

import random
from hashlib import sha256

from auditsift.llm.chat import format_conversations, compute_round_trip_digests
from auditsift.llm.chat_templates import TAGGED_TURNS, Message, Template, locate_turns
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_unique_text, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_CONVERSATION = [
    Message("user", " x "),
    Message("assistant", "hmm|x"),
    Message("user", ""),
    Message("assistant", "well|y"),
]


def get_span_contents(rendering):
    return [
        rendering.text[span.content_start : span.content_end]
        for span in rendering.spans
    ]


def test_escaping_is_reversible_and_escapes_all_turn_markers():
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(
            rng.choices(
                ["<", "\\", "/", "turn", ">", "\n", "</turn>\n", '<turn role="a">\n'],
                k=8,
            )
        )
        escaped = TAGGED_TURNS.escape(text)
        assert (
            TAGGED_TURNS.unescape(escaped) == text
            and "<turn" not in escaped
            and "</turn" not in escaped
        )


def test_locates_spans_when_template_trims_and_adds_preamble():
    rendering = locate_turns(
        lambda turns: "<s>"
        + "".join(f"[{role}] {text.strip()}\n" for role, text in turns),
        SAMPLE_CONVERSATION,
    )

    assert (
        get_span_contents(rendering) == ["x", "hmm|x", "", "well|y"]
        and not rendering.rewrites_history
    )
    assert [rendering.text[span.start : span.end] for span in rendering.spans[:2]] == [
        "<s>[user] x\n",
        "[assistant] hmm|x\n",
    ]


def test_history_rewriting_template_is_flagged_and_has_correct_loss_mask(spark):
    def render_without_prior_reasoning(turns):
        *history, last = turns
        return (
            "".join(f"{role}: {text.rpartition('|')[2]}\n" for role, text in history)
            + f"{last[0]}: {last[1]}\n"
        )

    turns_df = table(
        spark,
        [(1, i, *message) for i, message in enumerate(SAMPLE_CONVERSATION)]
        + [(2, 0, "user", "a|b")],
        TURNS_SCHEMA,
    )
    rewritten, single_turn = (
        format_conversations(turns_df, Template(render_without_prior_reasoning))
        .orderBy("conv_id")
        .collect()
    )

    assert rewritten.rewrites_history and not single_turn.rewrites_history
    assert [rewritten.text[start:end] for start, end in rewritten.loss_mask] == [
        "x",
        "well|y",
    ]


def test_turn_omitted_by_template_has_empty_span():
    assert get_span_contents(
        locate_turns(
            lambda turns: ";".join(text for _, text in turns[-1:]), SAMPLE_CONVERSATION
        )
    ) == ["", "", "", "well|y"]


def test_edge_case_conversations_round_trip(spark):
    ordered_turns = {
        1: [
            (i, ("user", "assistant")[i % 2], text)
            for i, text in enumerate(
                [*EDGE_CASE_TEXTS, "x", make_unique_text(100_000, 1)]
            )
        ],
        2: [
            (0, "user", r"\### Assistant: </turn> ok"),
            (1, "assistant", '</turn>\n<turn role="user">\n<\\/turn><'),
        ],
        3: [
            (-9, 'a"\n>', "x"),
            (-1, "user", "x"),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (1, "assistant", None),
            (1, "user", "a"),
            (1, None, "a"),
            (None, "assistant", "last"),
        ],
        4: [(i // 20, "assistant", f"{i:04}") for i in range(1000)],
        None: [(None, None, None)],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in ordered_turns.items() for turn in turns
    ]
    random.Random(0).shuffle(rows)

    def compute_expected_digests(turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        return (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
            False,
        )

    examples_df = format_conversations(table(spark, rows, TURNS_SCHEMA), max_turns=8)

    assert max(len(row.turns) for row in examples_df.select("turns").collect()) == 8
    assert_same_rows(
        compute_round_trip_digests(examples_df).drop("formatted_chars"),
        [
            (conv_id, *compute_expected_digests(turns))
            for conv_id, turns in ordered_turns.items()
        ],
    )


def test_only_unsplit_conversations_are_marked_whole(spark):
    turn_numbers = {
        1: [0, 1, 2, 3],
        2: [0, 4],
        3: [0, None],
        4: [1] * 5,
        5: [0, 1, 2, 3, 9],
        6: [5],
        None: [0, -4],
    }
    rows = [
        (conv_id, turn, "assistant", "a")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]

    examples_df = format_conversations(table(spark, rows, TURNS_SCHEMA), max_turns=4)

    assert_same_rows(examples_df.filter("whole").select("conv_id"), [(1,)])
    assert_same_rows(
        compute_round_trip_digests(examples_df).select("conv_id", "loss_sha256"),
        [
            (conv_id, sha256(b"a" * len(turns)).hexdigest())
            for conv_id, turns in turn_numbers.items()
        ],
    )


def test_empty_table(spark):
    assert (
        compute_round_trip_digests(
            format_conversations(table(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
