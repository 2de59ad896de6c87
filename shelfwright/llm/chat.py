"""Format conversations as training windows of whole turns within a token budget.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Window boundaries come from
prefix sums of the turns' token counts. Every window repeats the leading system turn and some
history as context. The loss mask covers only assistant text that is new in its window.
"""

import base64
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import accumulate, batched, chain, count, groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwright.llm.vocabularies import vocabulary_path
from shelfwright.scaling.sizes import broadcast_if_small, repartition_for_fanout
from shelfwright.storage import materialize

START, END = "<|im_start|>", "<|im_end|>"

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_TURN_PATTERN = re.compile(
    rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL
)
# BPE merging is quadratic in the length of a run, so long runs are encoded in chunks.
_LONG_RUN_PATTERN = re.compile(r"(\S{1024}|\s{1024})")
_ROWS_PER_BATCH = 256
_WINDOW_SCHEMA = """conv_id bigint, section bigint, window int, n_repeated int, n_tokens int,
              over_budget boolean, text string, loss_spans array<struct<start: int, end: int>>,
              input_ids array<int>, loss_mask array<boolean>"""
_AUDIT_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint,
            loss_sha256 string, formatted_chars bigint, n_windows bigint, n_tokens bigint"""


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for training windows.

    A window holds up to ``max_tokens`` tokens. It repeats up to ``history_turns`` earlier turns,
    provided they fit in ``history_tokens`` and leave room for a new turn. Regardless of those
    history limits, a window that starts with an assistant turn repeats the preceding turn if both
    fit. A new window also starts roughly every ``section_turns`` turns, so that a very long
    conversation can be split across tasks. With ``learn_end``, the loss mask also covers the end
    token of each new assistant turn.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024
    learn_end: bool = False

    def __post_init__(self):
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(f"settings out of range: {self}")

    @property
    def look_back(self) -> int:
        """Maximum number of turns a window repeats, excluding the system turn."""
        return max(self.history_turns, 1)


def escape(text: str) -> str:
    """Insert one more backslash into every ``<|``, so that text cannot inject a special token."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one ``(role, text)`` pair per turn."""
    return [
        (unquote(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


class _EncodedText(NamedTuple):
    text: str
    ids: list[int]


class _Turn(NamedTuple):
    is_answer: bool
    opening: _EncodedText
    body: _EncodedText
    closing: _EncodedText

    @property
    def size(self) -> int:
        return len(self.opening.ids) + len(self.body.ids) + len(self.closing.ids)


def _encode_turn(row: dict, encoding: tiktoken.Encoding) -> _Turn:
    def encode_special(text: str) -> _EncodedText:
        return _EncodedText(text, encoding.encode(text, allowed_special="all"))

    body = escape(row["text"])
    ids = [
        token
        for chunk in _LONG_RUN_PATTERN.split(body)
        for token in encoding.encode_ordinary(chunk)
    ]
    opening = encode_special(f"{START}{quote(row['role'])}\n")
    closing = encode_special(f"{END}\n")
    return _Turn(row["role"] == "assistant", opening, _EncodedText(body, ids), closing)


def plan_window_spans(
    turn_sizes: Sequence[int],
    first_new: int,
    token_limit: int,
    budget: WindowBudget,
    answer_indices: Container[int] = (),
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(history_start, start, end)`` turn indices for each window, from ``first_new`` on.

    Turns are packed into windows of up to ``token_limit`` tokens. ``answer_indices`` identifies
    the turns that need the preceding turn as context.
    """
    prefix_sums = [0, *accumulate(turn_sizes)]
    start = first_new
    while start < len(turn_sizes):
        history_limit = max(
            min(budget.history_tokens, token_limit - turn_sizes[start]), 0
        )
        history_start = max(
            bisect_left(prefix_sums, prefix_sums[start] - history_limit),
            start - budget.history_turns,
        )
        if (
            start in answer_indices
            and start > 0
            and turn_sizes[start - 1] + turn_sizes[start] <= token_limit
        ):
            history_start = min(history_start, start - 1)
        end = max(
            bisect_right(prefix_sums, prefix_sums[history_start] + token_limit) - 1,
            start + 1,
        )
        yield history_start, start, end
        start = end


def _render_window(
    context_turns: list[_Turn], new_turns: list[_Turn], budget: WindowBudget
) -> dict:
    segments, loss_spans, loss_mask, text_length = [], [], [], 0
    for i, turn in enumerate([*context_turns, *new_turns]):
        is_target = turn.is_answer and i >= len(context_turns)
        body_start = text_length + len(turn.opening.text)
        text_length = body_start + len(turn.body.text) + len(turn.closing.text)
        if is_target:
            loss_spans.append((body_start, body_start + len(turn.body.text)))
        segments += [turn.opening, turn.body, turn.closing]
        loss_mask += [False] * len(turn.opening.ids) + [is_target] * len(turn.body.ids)
        loss_mask += [is_target and budget.learn_end] + [False] * (
            len(turn.closing.ids) - 1
        )
    return {
        "n_repeated": len(context_turns),
        "n_tokens": len(loss_mask),
        "over_budget": len(loss_mask) > budget.max_tokens,
        "text": "".join(segment.text for segment in segments),
        "loss_spans": loss_spans,
        "input_ids": [token for segment in segments for token in segment.ids],
        "loss_mask": loss_mask,
    }


def _build_section_windows(
    rows: Iterable[dict], encoding: tiktoken.Encoding, budget: WindowBudget
) -> Iterator[dict]:
    """Yield one section's windows. Rows must be sorted, with ``borrowed`` context rows first."""
    system_turns, turns, window_ids = [], [], count()
    for batch_index, batch in enumerate(batched(rows, 2 * budget.section_turns)):
        pending_system_turns = []
        if batch_index == 0 and batch[0]["opens"]:
            system_turns = [_encode_turn(batch[0], encoding)]
            pending_system_turns, batch = (
                [] if batch[0]["borrowed"] else system_turns
            ), batch[1:]
        history_turns = turns[max(len(turns) - budget.look_back, 0) :]
        turns = history_turns + [_encode_turn(row, encoding) for row in batch]
        first_new = len(history_turns) + sum(row["borrowed"] for row in batch)
        token_limit = budget.max_tokens - sum(turn.size for turn in system_turns)
        answer_indices = {i for i, turn in enumerate(turns) if turn.is_answer}
        spans = list(
            plan_window_spans(
                [turn.size for turn in turns],
                first_new,
                token_limit,
                budget,
                answer_indices,
            )
        )
        for history_start, start, end in spans or [(0, 0, 0)] * len(
            pending_system_turns
        ):
            context_turns = (
                []
                if pending_system_turns
                else system_turns + turns[history_start:start]
            )
            yield _render_window(
                context_turns, pending_system_turns + turns[start:end], budget
            ) | {"window": next(window_ids)}
            pending_system_turns = []


def _plan_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each ``block`` of turn numbers in a long conversation to a ``section`` by rank.

    A block belongs to the section of its first turn, so gaps in the numbering cause no extra
    splits. Turns numbered ``lent_from`` or higher also serve as history for ``next_section``.
    """
    section_size = budget.section_turns
    look_back = budget.look_back
    blocks = turns.groupBy("conv", "block").agg(
        F.expr("count(*) AS turns"),
        F.expr(
            f"slice(sort_array(collect_set(turn), false), 1, {look_back}) AS last_turns"
        ),
    )
    window_spec = Window.partitionBy("conv").orderBy("block")
    ranked = blocks.withColumn(
        "rank", F.sum("turns").over(window_spec) - F.col("turns")
    )
    last_turns_sql = (
        f"slice(sort_array(flatten(collect_list(last_turns)), false), 1, {look_back})"
    )
    sections = ranked.groupBy(
        "conv", F.expr(f"rank DIV {section_size} AS section")
    ).agg(
        F.expr("collect_list(block) AS blocks"),
        F.expr(f"array_min({last_turns_sql}) AS lent_from"),
    )
    next_section = F.lead("section").over(Window.partitionBy("conv").orderBy("section"))
    with_next_section = sections.withColumn("next_section", next_section)
    multi_section = with_next_section.where("section > 0 OR next_section > 0")
    return materialize(
        multi_section.withColumn("block", F.explode("blocks")).drop("blocks")
    )


def _split_into_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign turns to sections, copying the system turn and preceding history into each section."""
    section_size = budget.section_turns
    with_block = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS conv",
        f"coalesce(bigint(turn), {2**63 - 1}) AS turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    ).withColumn(
        "block", F.expr(f"turn DIV {section_size} - int(turn % {section_size} < 0)")
    )
    section_plan = broadcast_if_small(_plan_sections(with_block, budget))
    with_section = with_block.join(section_plan, ["conv", "block"], "left").fillna(
        0, ["section"]
    )
    section_rows = with_section.select(
        "conv.conv_id", "section", "turn", "role", "text"
    )
    section_heads = section_rows.groupBy(
        F.struct("conv_id").alias("conv"), "section"
    ).agg(
        F.expr(
            "min(struct(turn, role, if(role = 'system', text, NULL) AS text)) AS head"
        )
    )
    first_turns = section_heads.groupBy("conv").agg(
        F.expr("min(struct(section, head)) AS first")
    )
    system_turns = section_heads.join(
        first_turns.where("first.head.role = 'system'"), "conv"
    ).selectExpr(
        "conv.conv_id",
        "section",
        "first.head.*",
        "true AS opens",
        "first.section < section AS borrowed",
    )
    history_turns = with_section.where("turn >= lent_from AND next_section > 0").select(
        "conv.conv_id", "next_section", "turn", "role", "text"
    )
    return system_turns.union(history_turns.selectExpr("*", "false", "true")).union(
        section_rows.selectExpr("*", "false", "false")
    )


def _drop_duplicate_system_turn(rows: Iterator[dict]) -> Iterator[dict]:
    """Yield a section's rows, skipping the second if it duplicates the leading system turn."""
    first_row = next(rows)
    yield first_row
    dedup_key = itemgetter("turn", "role", "text")
    for i, row in enumerate(rows):
        if i > 0 or not first_row["opens"] or dedup_key(row) != dedup_key(first_row):
            yield row


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition through ``func``, a generator that takes and yields rows as dicts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(chain.from_iterable(batch.to_pylist() for batch in batches))
        for rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def format_conversations(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    vocabulary: str | None = None,
) -> DataFrame:
    """Convert ``turns`` (``conv_id, turn, role, text``) into one row per training window.

    ``vocabulary`` is a tiktoken rank file and defaults to ``byte_bpe_50k.tiktoken`` in
    ``TOKENIZER_DIR``. It is broadcast to the executors, and the special tokens get the next two ids.

    A conversation's windows are ordered by ``section`` and ``window``. Each row has the formatted
    ``text``, whose first ``n_repeated`` turns are context, ``loss_spans`` as code point offsets,
    ``input_ids`` with their ``loss_mask``, and ``n_tokens``. Turns are never truncated or dropped:
    an oversized turn gets its own window, flagged ``over_budget``.

    A null role or text is treated as empty. Turns with duplicate numbers are all kept, ordered by
    role and text, and null turn numbers sort last. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no windows. Long runs of
    whitespace or non-whitespace are encoded in chunks of 1,024 characters.
    """
    path = vocabulary_path(vocabulary, "byte_bpe_50k.tiktoken")
    rank_file = turns.sparkSession.sparkContext.broadcast(path.read_bytes())

    def build_windows(rows: Iterator[dict]) -> Iterator[dict]:
        entries = map(bytes.split, rank_file.value.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        special_tokens = dict(zip((START, END), count(max(ranks.values()) + 1)))
        encoding = tiktoken.Encoding(
            "chat",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        for (conv_id, section), section_rows in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for window in _build_section_windows(
                _drop_duplicate_system_turn(section_rows), encoding, budget
            ):
                yield window | {"conv_id": conv_id, "section": section}

    sorted_turns = repartition_for_fanout(
        _split_into_sections(turns, budget), "conv_id", "section"
    ).sortWithinPartitions(
        "conv_id", "section", F.desc("opens"), "turn", "role", "text"
    )
    return _map_partitions(sorted_turns, build_windows, _WINDOW_SCHEMA)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums and counts to verify that formatting was lossless.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline.
    ``loss_sha256`` hashes the ``loss_chars`` characters covered by the loss mask.
    ``formatted_chars`` and ``n_tokens`` are totals over all ``n_windows`` windows. Hashing is
    sequential, so each conversation streams through a single task, one batch of windows at a time.
    """

    def compute_checksums(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            turns_hash = sha256()
            loss_hash = sha256()
            totals = Counter()
            for row in conv_rows:
                new_turns = parse_turns(row["text"])[row["n_repeated"] :]
                target_texts = [
                    unescape(row["text"][s["start"] : s["end"]])
                    for s in row["loss_spans"]
                ]
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in new_turns).encode()
                )
                loss_hash.update("".join(target_texts).encode())
                totals.update(
                    n_turns=len(new_turns),
                    loss_chars=sum(map(len, target_texts)),
                    formatted_chars=len(row["text"]),
                    n_windows=1,
                    n_tokens=row["n_tokens"],
                )
            checksums = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **checksums, **totals}

    texts = repartition_for_fanout(windows.drop("input_ids", "loss_mask"), "conv_id")
    return _map_partitions(
        texts.sortWithinPartitions("conv_id", "section", "window"),
        compute_checksums,
        _AUDIT_SCHEMA,
    )
