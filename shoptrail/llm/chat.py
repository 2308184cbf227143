"""Apply chat templates to conversations and compute the spans used for loss masking."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.functions.sql import aliased_columns
from shoptrail.llm.template_compiler import RenderResult, as_text, compile_template

MAX_TURNS_PER_PART = 1_024

_SCHEMA = (
    "conv_id BIGINT, first_turn BIGINT, n_turns BIGINT, is_whole BOOLEAN, text STRING, "
    "loss_spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"
)
_ROWS_PER_BATCH = 256


class ChatFormat(NamedTuple):
    """A chat template, its constants, and the control strings to escape in message text.

    The template receives ``messages``, each with a ``role``, a ``text`` and its ``index`` in the
    conversation. The ``opens`` and ``closes`` flags indicate whether those messages start and end
    the conversation. The ``escape`` filter doubles backslashes and inserts a backslash into each
    control string.
    """

    template: str
    constants: Mapping[str, object]
    control_strings: tuple[str, ...]

    def compile(self) -> Callable[..., RenderResult]:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.control_strings
        )
        escape_pattern = re.compile("|".join([r"\\", *first_char_patterns]))
        filters = {
            "escape": lambda value: escape_pattern.sub(r"\g<0>\\", as_text(value))
        }
        variables = ("messages", "opens", "closes")
        return compile_template(self.template, variables, self.constants, filters)


INSTRUCTION_FORMAT = ChatFormat(
    template="""
        {{- begin if opens }}
        {%- for message in messages %}
            {%- set text = message.text | escape %}
            {%- if message.role == 'user' %}
                {{- '[INST] ' ~ text ~ ' [/INST]' }}
            {%- elif message.role == 'assistant' %}
                {{- '[REPLY] ' }}{% generation %}{{ text }}{% endgeneration %}{{ end }}
            {%- else %}
                {{- '[ROLE] ' ~ message.role | escape ~ ' [SAYS] ' ~ text ~ ' [/ROLE]' }}
            {%- endif %}
        {%- endfor %}
        {{- '[REPLY] ' if prompt_reply and closes -}}
    """,
    constants={"begin": "<s>", "end": "</s>", "prompt_reply": False},
    control_strings=(
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
)

_INSTRUCTION_TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[REPLY\] (?P<assistant>.*?)</s>"
    r"|\[ROLE\] (?P<role>.*?) \[SAYS\] (?P<other>.*?) \[/ROLE\]",
    re.DOTALL,
)


def unescape(text: str) -> str:
    """Reverse the ``escape`` filter and return the original text."""
    return re.sub(r"(?s)\\(.)", r"\1", text)


def parse_instruction_turns(text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in text rendered with ``INSTRUCTION_FORMAT``."""
    for turn in _INSTRUCTION_TURN.finditer(text):
        role = unescape(turn["role"]) if turn.lastgroup == "other" else turn.lastgroup
        yield role, unescape(turn[turn.lastgroup])


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCTION_FORMAT,
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Render the ``text`` of each ``conv_id``, with ``loss_spans`` as half-open code point ranges.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text`` columns; others are ignored.
    Turns are ordered by turn number (nulls last), then by role and text. Duplicate rows are kept,
    null roles and texts become empty strings, and rows with a null ID form one conversation.

    Each conversation produces one row with ``is_whole`` set, unless it spans more than one range of
    ``part_turns`` turn numbers or has more than ``part_turns`` turns. It is then split into parts
    that are rendered in parallel; concatenating their texts in ``first_turn`` order gives the full
    conversation. Empty input produces no rows.
    """
    schema = StructType.fromDDL(_SCHEMA)
    format_parts = partial(
        _format_batches, chat_format.compile(), part_turns, to_arrow_schema(schema)
    )
    keyed_turns = turns.selectExpr(
        f"struct(bigint(conv_id) AS conv_id, bigint(turn) div {part_turns} AS range) AS part",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    conversation_window = "PARTITION BY part.conv_id"
    position_cols = aliased_columns(
        earlier=f"sum(count) OVER ({conversation_window} ORDER BY part.range NULLS LAST) - count",
        total=f"sum(count) OVER ({conversation_window})",
    )
    return (
        keyed_turns.repartition("part")
        .join(
            keyed_turns.groupBy("part").count().select("part", *position_cols), "part"
        )
        .sortWithinPartitions("part", "turn", "role", "text")
        .mapInArrow(format_parts, schema)
    )


def _format_batches(
    render: Callable[..., RenderResult],
    part_turns: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def render_parts() -> Iterator[dict]:
        for key, turns in groupby(to_python_rows(batches), itemgetter("part")):
            for chunk_index, chunk in enumerate(batched(turns, part_turns)):
                first_turn = chunk[0]["earlier"] + chunk_index * part_turns
                is_first = first_turn == 0
                is_last = first_turn + len(chunk) == chunk[0]["total"]
                messages = [
                    {"index": index, "role": turn["role"], "text": turn["text"]}
                    for index, turn in enumerate(chunk, first_turn)
                ]
                rendered = render(messages=messages, opens=is_first, closes=is_last)
                values = (
                    key["conv_id"],
                    first_turn,
                    len(chunk),
                    is_first and is_last,
                    *rendered,
                )
                yield dict(zip(schema.names, values))

    return to_arrow_batches(render_parts(), schema)


def to_python_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def to_arrow_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)
