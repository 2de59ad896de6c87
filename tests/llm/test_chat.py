"""Test chat window token budgets, loss masks and round trips. All turns are synthetic."""

import base64
from hashlib import sha256
from itertools import product
from random import Random

import pyarrow as pa
import pytest

from shelfwright.llm import chat
from shelfwright.llm.chat import (
    WindowBudget,
    audit_windows,
    plan_window_spans,
    format_conversations,
)
from tests import models
from tests.support import assert_same_rows, collect_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
BUDGET = WindowBudget(
    max_tokens=220, history_turns=2, history_tokens=90, section_turns=16
)
SYSTEM_TURN = ("system", "Be brief.")


def make_edge_case_turns() -> list[tuple]:
    rng, roles = Random(1), ("assistant", "user")
    rows = [
        (1, 0, *SYSTEM_TURN),
        *(
            (1, i, roles[i % 2], f"{i} " + "é" * rng.randrange(20))
            for i in range(1, 96)
        ),
    ]
    rows += [
        (2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok<"),
        (2, 1, "assistant", "<\\|😀|>"),
    ]
    rows += [
        (3, 0, *SYSTEM_TURN),
        (3, 1, "user", "x" * 300_000),
        (3, 2, "assistant", "long"),
        (4, 15, *SYSTEM_TURN),
    ]
    rows += [
        (5, 0, None, None),
        (5, None, "assistant", "last"),
        (5, -3, "tool\n<|im_end|>", ""),
        (5, 1, "assistant", ""),
    ]
    rows += [(6, 0, *SYSTEM_TURN)] * 2 + [
        (6, 1, "assistant", f"tie {i % 50}") for i in range(80)
    ]
    return rows + [
        (7, 15, *SYSTEM_TURN),
        (7, 16, "assistant", "next"),
        (None, 0, "assistant", "no id"),
    ]


@pytest.fixture(scope="module")
def byte_vocabulary(tmp_path_factory) -> str:
    """Write a vocabulary with no merges (one token per byte) and return its path."""
    path = tmp_path_factory.mktemp("vocabulary") / "bytes.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    return str(path)


def format_turns(
    spark, rows: list[tuple], vocabulary_path: str, budget: WindowBudget = BUDGET
):
    table = pa.Table.from_pylist(
        [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
    )
    turns_df = spark.createDataFrame(table).selectExpr(
        "*", "'mine' AS section", "'mine' AS opens"
    )
    return format_conversations(turns_df, budget, vocabulary_path)


def test_escaping_is_reversible_and_leaves_no_marker():
    for text in map("".join, product("<\\|a", repeat=6)):
        assert (
            "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text
        )


def test_window_spans_match_hand_computed_values():
    budget = WindowBudget(history_turns=2, history_tokens=5)
    spans = list(plan_window_spans([4, 3, 2, 4, 1, 20, 3, 8], 0, 10, budget))
    assert spans == [(0, 0, 3), (1, 3, 5), (5, 5, 6), (6, 6, 7), (7, 7, 8)]


def test_window_spans_match_brute_force():
    rng = Random(2)
    for _ in range(2000):
        sizes, capacity = rng.choices(range(1, 12), k=12), rng.randint(1, 25)
        answer_indices = set(rng.sample(range(12), 6))
        budget = WindowBudget(
            history_turns=rng.randrange(4), history_tokens=rng.randrange(12)
        )
        expected, start = [], 0
        while start < len(sizes):
            history_starts = [
                i
                for i in range(start)
                if sum(sizes[i : start + 1]) <= capacity
                if (i == start - 1 and start in answer_indices)
                or (
                    start - i <= budget.history_turns
                    and sum(sizes[i:start]) <= budget.history_tokens
                )
            ]
            history_start = min(history_starts, default=start)
            ends = [
                end
                for end in range(start + 1, 13)
                if sum(sizes[history_start:end]) <= capacity
            ]
            expected.append(
                (history_start, start, start := max(ends, default=start + 1))
            )
        assert (
            list(plan_window_spans(sizes, 0, capacity, budget, answer_indices))
            == expected
        )


def test_answer_keeps_its_prompt_across_gaps_windows_and_sections(
    spark, byte_vocabulary
):
    rows = [(1, 1000, "user", "question"), (1, 2000, "assistant", "answer")]
    exchange = ("user", "q" * 100), ("assistant", "a" * 40)
    rows += [(2, 777 * i, *exchange[i % 2]) for i in range(1, 60)]
    windows = collect_rows(format_turns(spark, rows, byte_vocabulary))
    assert sum(row["conv_id"] == 1 for row in windows) == 1
    assert {row["section"] for row in windows} == {0, 1, 2, 3}
    for row in windows:
        is_first = (row["section"], row["window"]) == (0, 0)
        assert (
            is_first
            or row["n_repeated"]
            or chat.parse_turns(row["text"])[0][0] == "user"
        )


def test_turns_round_trip_and_each_answer_contributes_to_loss_once(
    spark, byte_vocabulary
):
    rows, expected = make_edge_case_turns(), []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (t is None, t or 0, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        expected.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            }
        )
    audit_df = audit_windows(format_turns(spark, rows, byte_vocabulary))
    assert_same_rows(audit_df.select(*expected[0]), expected)


def test_windows_respect_budget_and_retain_system_turn_and_history(
    spark, byte_vocabulary
):
    windows = collect_rows(format_turns(spark, make_edge_case_turns(), byte_vocabulary))
    assert [
        row["conv_id"] for row in windows if row["n_tokens"] > BUDGET.max_tokens
    ] == [3]
    for row in windows:
        loss_bytes = bytes(
            token
            for token, in_loss in zip(row["input_ids"], row["loss_mask"], strict=True)
            if in_loss
        )
        assert loss_bytes.decode() == "".join(
            row["text"][s["start"] : s["end"]] for s in row["loss_spans"]
        )
        assert row["input_ids"].count(256) == len(chat.parse_turns(row["text"]))
        assert row["over_budget"] == (len(row["input_ids"]) > BUDGET.max_tokens)
    seen = []
    for row in sorted(
        models.group_rows(windows, "conv_id")[1],
        key=lambda r: (r["section"], r["window"]),
    ):
        turns = chat.parse_turns(row["text"])
        history = turns[1 : row["n_repeated"]]
        assert turns[0] == SYSTEM_TURN
        assert not seen or (1 <= len(history) <= 2 and history == seen[-len(history) :])
        seen += turns[row["n_repeated"] :]


def test_learn_end_includes_end_marker_in_loss(spark, byte_vocabulary):
    rows = [(1, 0, "user", "a"), (1, 1, "assistant", "b")]
    (row,) = collect_rows(
        format_turns(spark, rows, byte_vocabulary, WindowBudget(learn_end=True))
    )
    loss_tokens = [
        token for token, in_loss in zip(row["input_ids"], row["loss_mask"]) if in_loss
    ]
    assert loss_tokens == [98, 257]


def test_empty_input_returns_no_windows(spark, byte_vocabulary):
    assert collect_rows(audit_windows(format_turns(spark, [], byte_vocabulary))) == []
