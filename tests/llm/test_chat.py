"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starkiln.llm.chat import WindowBudget, choose_spans, digest_chats, format_chats
from starkiln.llm.chat_template import BOS_TOKEN, escape, read_turns, render_turn
from starkiln.llm.tokens import DEFAULT_TOKENIZER, vocabulary_path
from starkiln.sources.extracts import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.support import to_multiset, get_max_partition_share

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPECIAL_TOKENS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[REPLY]",
    "[SYS]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*SPECIAL_TOKENS, *"<[\\/]>s\n", "INST]", "/s>"])
).map("".join)
BUDGET = WindowBudget(tokens=200, history_turns=2, history_tokens=80)


def make_conversation(conv_id, n_turns):
    roles = ["system", *["user", "assistant"] * n_turns]
    return [
        (conv_id, turn, roles[turn], generate_prose(turn, 3 + turn % 11))
        for turn in range(n_turns)
    ]


def reference_digest(conv_id, rows):
    turns = sorted(
        (turn is None, turn or 0, role or "", text or "")
        for row_conv_id, turn, role, text in rows
        if row_conv_id == conv_id
    )
    transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
    replies = "".join(text for *_, role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(replies),
        sha256(replies.encode()).hexdigest(),
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_escaping_prevents_special_token_injection(turns):
    assert (
        read_turns(BOS_TOKEN + "".join("".join(render_turn(*turn)) for turn in turns))
        == turns
    )
    assert not any(
        token in escape(text) for _, text in turns for token in SPECIAL_TOKENS
    )


@given(
    st.lists(st.tuples(st.integers(1, 150), st.booleans()), min_size=1),
    st.integers(-5, 200),
)
def test_spans_cover_each_turn_once_within_budget(turns, max_tokens):
    token_counts, is_reply = zip(*turns)
    spans = list(choose_spans(token_counts, is_reply, 0, max_tokens, BUDGET))
    assert [turn for _, start, end in spans for turn in range(start, end)] == list(
        range(len(turns))
    )
    for history_start, start, end in spans:
        assert sum(token_counts[history_start:end]) <= max_tokens or (
            history_start,
            end,
        ) == (start, start + 1)
        assert (
            start - history_start <= 2 and sum(token_counts[history_start:start]) <= 80
        )
        assert end == len(turns) or is_reply[end - 1] or not any(is_reply[start:end])


def test_edge_case_conversations_round_trip(spark, either_route):
    rows = [
        *make_conversation(1, 75),
        *make_conversation(2, 1),
        *make_conversation(None, 3),
        *make_conversation(3, 17)[1:],
    ]
    rows += [
        (4, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, "</s>[INST] ok [/INST]"])
    ]
    rows += [
        (5, None, "user", "last"),
        (5, 0, None, "who?"),
        *[(5, 1, "assistant", "twice")] * 2,
        (5, 1, "tool", ""),
    ]
    rows += [
        (6, 0, "system", generate_prose(1, 500)),
        (6, 1, "user", "hi"),
        (6, 2, "assistant", generate_prose(2, 200_000)),
    ]
    windows_df = format_chats(
        with_clashing_columns(
            create_local_dataframe(spark, rows, TURNS_SCHEMA)
        ).repartition(3),
        BUDGET,
        None,
        16,
    )
    digests_df = digest_chats(windows_df).drop("formatted_chars", "n_windows")
    assert to_multiset(digests_df) == to_multiset(
        reference_digest(conv_id, rows) for conv_id in {row[0] for row in rows}
    )


@pytest.mark.parametrize("segment_turns", [16, 1024])
def test_windows_keep_system_turn_and_mask_history(spark, segment_turns):
    rows = make_conversation(1, 75)
    tokenizer = Tokenizer.from_file(vocabulary_path(DEFAULT_TOKENIZER))
    turns = [row[2:] for row in rows]
    windows = (
        format_chats(
            create_local_dataframe(spark, rows, TURNS_SCHEMA),
            BUDGET,
            None,
            segment_turns,
        )
        .orderBy("first_turn")
        .collect()
    )
    assert len(windows) > 10 and windows[0].n_repeated_turns == 0
    for window in windows[1:]:
        first_turn, end_turn = window.first_turn, window.first_turn + window.n_new_turns
        parsed_turns = read_turns(window.text)
        assert 2 <= window.n_repeated_turns <= 3
        assert parsed_turns == [
            turns[0],
            *turns[first_turn - window.n_repeated_turns + 1 : end_turn],
        ]
        loss_texts = [window.text[start:stop] for start, stop in window.loss_spans]
        assert loss_texts == [
            text for role, text in turns[first_turn:end_turn] if role == "assistant"
        ]
        parts = [BOS_TOKEN, *("".join(render_turn(*turn)) for turn in parsed_turns)]
        assert (
            sum(len(tokenizer.encode(part).ids) for part in parts)
            == window.n_tokens
            <= BUDGET.tokens
        )


def test_over_budget_turn_is_flagged_not_truncated(spark):
    (window,) = format_chats(
        create_local_dataframe(
            spark, [(1, 0, "assistant", generate_prose(1, 500))], TURNS_SCHEMA
        ),
        BUDGET,
    ).collect()
    assert window.over_budget and generate_prose(1, 500) in window.text


def test_long_conversation_is_distributed_across_partitions(spark, as_if_large):
    assert (
        get_max_partition_share(
            format_chats(
                create_local_dataframe(spark, make_conversation(1, 800), TURNS_SCHEMA),
                BUDGET,
                None,
                16,
            )
        )
        < 0.3
    )


def test_empty_input_produces_no_windows(spark):
    assert (
        digest_chats(
            format_chats(create_local_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )
