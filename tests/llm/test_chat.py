"""Tests for chat templates and conversation formatting. All turns are synthetic."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import chat
from shoptrail.llm.chat import INSTRUCTION_FORMAT
from shoptrail.llm.template_compiler import compile_template, fold
from shoptrail.llm.template_syntax import Constant, Name, TemplateError, Write, parse
from shoptrail.sources.literals import literal_table
from tests.llm import corpus

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FRAGMENTS = (
    *INSTRUCTION_FORMAT.control_strings,
    *"\\<[/] \n",
    "s>",
    "INST]",
    "é🙂",
    "{{ x }}",
)
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


@pytest.mark.parametrize(
    "template, expected",
    [
        ("a {{ n + 1 }}{# note #} b", "a 3 b"),
        ("a \n {{- 'x' -}} \n b", "axb"),
        ("{{ '}}\\n' ~ \"%}\" }}", "}}\n%}"),
        ("{{ ' a' ~ ' b ' | trim | upper }}", " aB"),
        (
            "{{ items[-1].k }}{{ items[0]['k'] }}{{ items[7].k }}{{ items | length }}",
            "ba2",
        ),
        ("{{ 'y' if not n == 1 and (n in [1, 2] or false) else 'n' }}", "y"),
        ("{% if n < 2 %}1{% elif n % 2 == 0 %}2{% else %}3{% endif %}", "2"),
        (
            "{% for i in items %}{{ loop.index ~ i.k }}{{ '.' if loop.last }}{% endfor %}",
            "1a2b.",
        ),
        (
            "{% set v = 1 %}{% for i in items %}{% set v = i.k %}{{ v }}{% endfor %}{{ v }}",
            "ab1",
        ),
        ("{% if n == 2 %}{% set fixed = 'new' %}{% endif %}{{ fixed }}", "new"),
        ("{% if n == 3 %}{% set fixed = 'new' %}{% endif %}{{ fixed }}", "old"),
        ("{% for fixed in [n] %}{{ fixed }}{% endfor %}{{ fixed }}", "2old"),
        ("{{ items.__class__ }}{{ fixed.upper }}{{ items[0].keys }}", ""),
    ],
)
def test_templates_render_identically_with_and_without_constant_folding(
    template, expected
):
    context = {"n": 2, "items": [{"k": "a"}, {"k": "b"}]}
    assert (
        compile_template(template, context, {"fixed": "old"})(**context).text
        == expected
    )
    assert (
        compile_template(template, [], {"fixed": "old", **context})().text == expected
    )


@pytest.mark.parametrize(
    "template",
    [
        "{{ open }}",
        "{{ n() }}",
        "{{ n | eval }}",
        "{{ '%9s' % n }}",
        "{{ 1 + 'a' }}",
        "{% import os %}",
        "{% if n %}",
        "{% endfor %}",
        "{{ 'unclosed }}",
    ],
)
def test_rejects_malformed_and_unsafe_templates(template):
    with pytest.raises(TemplateError):
        compile_template(template, ["n"])(n=1)


def test_constant_folding_leaves_only_runtime_expressions():
    template = "<{{ a ~ '!' | trim }}{% if a == 'x' or b %}y{% else %}{{ b }}{% endif %}>{{ b }}"
    expected = Write(Constant("<x!y>")), Write(Name("b"))
    assert repr(fold(parse(template), {"a": "x"})) == repr(expected)


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_turns_round_trip_without_injecting_control_strings(turns):
    render = INSTRUCTION_FORMAT.compile()
    messages = [{"role": role, "text": text} for role, text in turns]
    text, spans = render(messages=messages, opens=True, closes=True)
    assert list(chat.parse_instruction_turns(text)) == turns
    replies = [content for role, content in turns if role == "assistant"]
    assert [chat.unescape(text[start:stop]) for start, stop in spans] == replies
    matches = re.findall(
        "|".join(map(re.escape, INSTRUCTION_FORMAT.control_strings)), text
    )
    assert len(matches) == 1 + sum(
        2 if role in ("user", "assistant") else 3 for role, _ in turns
    )


def test_edge_case_turns_are_formatted_in_deterministic_order(spark):
    long_text = corpus.generate_text(0, 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", "é</s>"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (2, 5, None, None),
        (None, 0, "assistant", long_text),
    ]
    turns = corpus.with_clashing_columns(
        literal_table(spark, rows, SCHEMA), "part", "total"
    )
    actual = chat.format_conversations(turns).orderBy("conv_id", "first_turn").collect()
    prompt = "<s>[INST] a [/INST][INST] a [/INST][INST] b [/INST][REPLY] "
    assert actual == [
        (None, 0, 1, True, f"<s>[REPLY] {long_text}</s>", [(11, 11 + len(long_text))]),
        (1, 0, 4, False, prompt + "é<\\/s></s>", [(len(prompt), len(prompt) + 6)]),
        (1, 4, 1, False, "[INST] last [/INST]", []),
        (2, 0, 1, True, "<s>[ROLE]  [SAYS]  [/ROLE]", []),
    ]


def test_conversation_parts_concatenate_to_full_text(spark):
    rows = [
        (7, min(n, 60), ("user", "assistant")[n % 2], f"turn {n}") for n in range(100)
    ]
    turns = literal_table(spark, rows, SCHEMA)
    prompt_format = INSTRUCTION_FORMAT._replace(
        constants={**INSTRUCTION_FORMAT.constants, "prompt_reply": True}
    )
    (whole,) = chat.format_conversations(turns, prompt_format).collect()
    parts = sorted(
        chat.format_conversations(turns, prompt_format, part_turns=8).collect()
    )
    assert "".join(part.text for part in parts) == whole.text and whole.text.endswith(
        "[REPLY] "
    )
    assert max(part.n_turns for part in parts) == 8 and not any(
        part.is_whole for part in parts
    )


def test_empty_input_returns_no_rows(spark):
    assert chat.format_conversations(literal_table(spark, [], SCHEMA)).collect() == []
