"""Format conversations as training windows that fit a token budget without splitting a turn.

Every window starts with the conversation's system turn and repeats a few turns of history. Repeated turns are excluded
from the loss mask, so each reply contributes to the loss exactly once. Very long conversations are split into segments
of bounded length. Each segment includes the system turn and its history, so separate tasks can format them.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkiln.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    SYSTEM,
    read_turns,
    render_turn,
    unescape,
)
from starkiln.llm.documents import text_or_empty
from starkiln.llm.tokens import broadcast_tokenizer_definition, make_token_counter
from starkiln.operators.ordering import add_running_total_by_key
from starkiln.operators.sizing import has_skewed_key

SEGMENT_TURNS = 1024

_WINDOW_SCHEMA = (
    "n_turns bigint, first_turn bigint, n_repeated_turns bigint, n_new_turns bigint, n_tokens bigint, "
    "over_budget boolean, text string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, "
    "n_windows bigint"
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WindowBudget:
    """Token limit for a window, with turn and token limits for the repeated history within it."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512


def format_chats(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Convert (conv_id, turn, role, text) rows into one row per training window.

    Each window has its ``text`` and the ``loss_spans`` of its new assistant replies, in code points. ``first_turn`` is
    the position of its first new turn among the conversation's ``n_turns``. Tokens are counted per turn. A turn that
    does not fit alongside the system turn is kept untruncated in a window flagged ``over_budget``. The system turn is
    the conversation's first turn, provided its role is system.

    Turns are ordered by ``turn``, nulls last, then by role and text. Null roles and texts are treated as empty,
    duplicate rows are kept as separate turns, and all rows with a null conv_id form one conversation. Other columns
    are ignored, and empty input produces no windows.
    """
    if segment_turns <= budget.history_turns:
        raise ValueError("a segment must be longer than the history")
    role = F.coalesce(F.col("role"), F.lit("")).alias("role")
    turns = conversations.select("conv_id", "turn", role, text_or_empty().alias("text"))
    order_by = [F.asc_nulls_last("turn"), "role", "text"]
    numbered_df = add_running_total_by_key(
        turns, "conv_id", order_by, F.lit(1), "number", "n_turns"
    )

    position = F.col("number") - 1
    is_system = (position == 0) & (F.col("role") == SYSTEM)
    last_use_position = F.least(
        F.when(~is_system, position + budget.history_turns), F.col("n_turns") - 1
    )
    segments = F.explode(
        F.sequence(
            F.floor(position / segment_turns),
            F.floor(last_use_position / segment_turns),
        )
    )
    segmented_df = numbered_df.withColumns(
        {"position": position, "segment": segments}
    ).drop("turn", "number")
    # Numbering already put each conversation in a single partition, unless conv_id is skewed.
    if has_skewed_key(turns, F.col("conv_id")):
        segmented_df = segmented_df.repartition("conv_id", "segment")
    sorted_df = segmented_df.sortWithinPartitions("conv_id", "segment", "position")

    tokenizer_broadcast = broadcast_tokenizer_definition(
        conversations.sparkSession, tokenizer_path
    )
    schema = _schema_with_conv_id(turns, _WINDOW_SCHEMA)

    def format_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = make_token_counter(tokenizer_broadcast.value)
        format_segment = partial(_build_windows, budget, count_tokens([BOS_TOKEN])[0])
        by_segment = groupby(
            _render_turns(batches, count_tokens), itemgetter("conv_id", "segment")
        )
        windows = (
            window
            for (_, segment), rows in by_segment
            for window in format_segment(segment * segment_turns, list(rows))
        )
        return _to_record_batches(windows, schema)

    return sorted_df.mapInArrow(format_segments, schema)


def digest_chats(windows: DataFrame) -> DataFrame:
    """Compute one row of checksums per conversation, to verify that no turn was dropped or trained on twice.

    ``turns_sha256`` covers the role and text of each turn, both followed by a line feed. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. A conversation whose windows are contiguous and fit
    in one batch is hashed before the shuffle. SHA-256 is sequential, so any other is streamed through a single task.
    """
    schema = _schema_with_conv_id(windows, _DIGEST_SCHEMA)
    partial_schema = _schema_with_conv_id(
        windows, f"digest struct<{schema.toDDL()}>, window struct<{_WINDOW_SCHEMA}>"
    )

    def digest_if_complete(conv_id: int | None, rows: Iterator[dict]) -> Iterator[dict]:
        for batch in batched(rows, _ROWS_PER_BATCH):
            if sum(window["n_new_turns"] for window in batch) == batch[0]["n_turns"]:
                yield {
                    "conv_id": conv_id,
                    "digest": _digest_conversation(
                        conv_id, sorted(batch, key=itemgetter("first_turn"))
                    ),
                }
            else:
                yield from ({"conv_id": conv_id, "window": window} for window in batch)

    def finalize_digest(conv_id: int | None, rows: Iterator[dict]) -> Iterator[dict]:
        first_row = next(rows)
        yield first_row["digest"] or _digest_conversation(
            conv_id, (row["window"] for row in chain([first_row], rows))
        )

    partial_df = _map_conversations(
        windows.select(*_schema_with_conv_id(windows, _WINDOW_SCHEMA).names),
        digest_if_complete,
        partial_schema,
    )
    shuffled_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return _map_conversations(shuffled_df, finalize_digest, schema)


def choose_spans(
    token_counts: Sequence[int],
    is_reply: Sequence[bool],
    start: int,
    max_tokens: int,
    budget: WindowBudget,
) -> Iterator[tuple[int, int, int]]:
    """Split the turns from ``start`` into spans of ``max_tokens``, yielding (history start, first new turn, end).

    Spans end after a reply where possible, to keep each prompt with its response.
    """
    token_offsets = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        history_budget = max(
            min(budget.history_tokens, max_tokens - token_counts[start]), 0
        )
        history_start = bisect_left(
            token_offsets,
            token_offsets[start] - history_budget,
            max(start - budget.history_turns, 0),
            start,
        )
        end = max(
            bisect_right(token_offsets, token_offsets[history_start] + max_tokens) - 1,
            start + 1,
        )
        if end < len(token_counts):
            end = next(
                (
                    candidate
                    for candidate in range(end, start, -1)
                    if is_reply[candidate - 1]
                ),
                end,
            )
        yield history_start, start, end
        start = end


def _render_turns(
    batches: Iterator[pa.RecordBatch], count_tokens: Callable[[list[str]], list[int]]
) -> Iterator[dict]:
    for batch in batches:
        turns = [
            turn | {"parts": render_turn(turn["role"], turn["text"])}
            for turn in batch.to_pylist()
        ]
        for turn, n_tokens in zip(
            turns, count_tokens(["".join(turn["parts"]) for turn in turns]), strict=True
        ):
            yield turn | {"tokens": n_tokens}


def _build_windows(
    budget: WindowBudget, begin_tokens: int, first_position: int, turns: list[dict]
) -> Iterator[dict]:
    """Yield the windows for one segment. Turns before ``first_position`` are context from earlier segments."""
    system_turns = [
        turn for turn in turns[:1] if turn["position"] == 0 and turn["role"] == SYSTEM
    ]
    body = turns[len(system_turns) :]
    available_tokens = (
        budget.tokens - begin_tokens - sum(turn["tokens"] for turn in system_turns)
    )
    first_new = sum(turn["position"] < first_position for turn in body)
    is_reply = [turn["role"] == ASSISTANT for turn in body]
    spans = list(
        choose_spans(
            [turn["tokens"] for turn in body],
            is_reply,
            first_new,
            available_tokens,
            budget,
        )
    ) or [(0, 0, 0)]
    for history_start, start, end in spans:
        window_turns = system_turns + body[history_start:end]
        n_repeated = (
            0
            if first_position == start == 0
            else len(system_turns) + start - history_start
        )
        n_tokens = begin_tokens + sum(turn["tokens"] for turn in window_turns)
        parts = [BOS_TOKEN, *(part for turn in window_turns for part in turn["parts"])]
        end_offsets = list(accumulate(map(len, parts)))
        target_indices = [
            i
            for i in range(n_repeated, len(window_turns))
            if window_turns[i]["role"] == ASSISTANT
        ]
        yield {
            "conv_id": turns[0]["conv_id"],
            "n_turns": turns[0]["n_turns"],
            "first_turn": window_turns[n_repeated]["position"],
            "n_repeated_turns": n_repeated,
            "n_new_turns": len(window_turns) - n_repeated,
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.tokens,
            "text": "".join(parts),
            "loss_spans": [
                {"start": end_offsets[3 * i + 1], "end": end_offsets[3 * i + 2]}
                for i in target_indices
            ],
        }


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        new_turns = read_turns(window["text"])[window["n_repeated_turns"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update(
            "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, increment in zip(
            totals, (len(new_turns), len(loss_text), len(window["text"]), 1)
        ):
            totals[name] += increment
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **totals,
    }


def _map_conversations(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema: StructType
) -> DataFrame:
    """Apply ``func(conv_id, rows)`` to each group of consecutive rows with the same conv_id."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        )
        return _to_record_batches(
            (result for group in groups for result in func(*group)), schema
        )

    return df.mapInArrow(map_partition, schema)


def _schema_with_conv_id(df: DataFrame, ddl: str) -> StructType:
    return StructType([df.schema["conv_id"], *StructType.fromDDL(ddl)]).toNullable()


def _to_record_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    arrow_schema = to_arrow_schema(schema)
    return (
        pa.RecordBatch.from_pylist(list(batch), arrow_schema)
        for batch in batched(rows, _ROWS_PER_BATCH)
    )
