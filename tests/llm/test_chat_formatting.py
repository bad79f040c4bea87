"""Chat templates and formatted conversations. All turns and control strings here are made up for the tests."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rivulet.llm.chat_formatting import CONTROLS, TEMPLATE, format_conversations, formatted_digests, formatted_parts, read_turns
from rivulet.llm.chat_templates import Constant, Escaping, For, Output, TemplateError, compiled, parsed

from tests.conftest import data_dir

SCHEMA = "conv_id long, turn long, role string, text string"
ESCAPING = Escaping(CONTROLS)


def rendered(template, *messages):
    pieces = compiled(template, ESCAPING)(iter(messages))
    return "".join(f"<{text}>" if marked else text for text, marked in filter(None, pieces))


@given(st.lists(st.sampled_from([*"<|>\\[/]s", "INST", "end", "<|end|>", "[INST]", "</s>"])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control(text):
    escaped = ESCAPING.escape(text)
    assert ESCAPING.restore(escaped) == text
    assert not any(c in escaped for c in CONTROLS)


@pytest.mark.parametrize("controls", [("<<a",), ("a", "ba"), ("",), ("a\\",)])
def test_ambiguous_controls_are_refused(controls):
    with pytest.raises(ValueError):
        Escaping(controls)


def test_language():
    message = {"role": "user", "text": " Hi ", "n": 2}
    assert rendered("{% for m in messages %}{{ loop.index }}{{ m.text | trim | upper }}{% endfor %}!", message, message) == "1HI2HI!"
    conditions = "{% for m in messages %}{% if m.role == 'x' %}a{% elif not (m.n != 2) and loop.first %}b{% else %}c{% endif %}{% endfor %}"
    assert rendered(conditions, message, message) == "bc"
    assert rendered("{% for m in messages %}{% generation %}{{ m.role + ':' }}{% endgeneration %}{{ m.missing }}{% endfor %}", message) == "<user:>"


def test_constants_are_folded():
    tree = parsed("a{{ 'b' + 1 }}{% if 'x' == 'x' %}c{% else %}d{% endif %}{% for m in messages %}{% generation %}{% endgeneration %}{% endfor %}",
                  {"messages"}, {})
    assert tree[0] == Output(Constant("ab1c"))
    assert isinstance(tree[1], For) and tree[1].body == ()


@pytest.mark.parametrize("template", [
    "{{ other }}", "{{ messages | pop }}", "{% for m in messages %}", "{% include 'x' %}", "{{ messages.__class__() }}",
    "{{ 'a' 'b' }}", "{{ ( 'a' }}", "{{ }}", "{{ ; }}", "{% for messages %}{% endfor %}"])
def test_other_templates_are_refused(template):
    with pytest.raises(TemplateError):
        compiled(template, ESCAPING)


def test_python_attributes_are_out_of_reach():
    assert rendered("{% for m in messages %}{{ m.__class__ }}{{ m.role.__class__ }}{% endfor %}", {"role": "user"}) == ""


def test_long_conversations_are_cut_between_turns():
    messages = [{"role": r, "text": t * 5} for r, t in [("user", "a"), ("assistant", "<|end|>\n"), ("user", ""), ("assistant", "é")]]
    parts = list(formatted_parts(compiled(TEMPLATE, ESCAPING)(iter(messages)), 30))
    assert len(parts) > 1
    assert [t for text, _ in parts for t in read_turns(text, ESCAPING)] == [(m["role"], m["text"]) for m in messages]
    assert [ESCAPING.restore(text[s:e]) for text, spans in parts for s, e in spans] == ["<|end|>\n" * 5, "é" * 5]


def digests_plainly(rows):
    def key(row):
        return (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")
    out = []
    for conv_id, turns in groupby(sorted(rows, key=key), lambda r: r[0]):
        turns = [(role or "", text or "") for _, _, role, text in turns]
        loss = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        out.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("rows", [None, [], [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<|end|>\n<|turn|>user<|says|>\\<\\|"), (1, 1, "assistant", None),
    (2, None, None, "<|turn|>"), (2, 0, "assis<|says|>tant", "x\n"), (2, 0, "assis<|says|>tant", "x\n"), (None, 3, "assistant", ""),
    (3, 0, "assistant", "word " * 400_000), (3, 1, "user", "word " * 400_000), (3, 2, "assistant", "end")]])
def test_reads_back_what_went_in(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA) if rows is not None else spark.read.parquet(f"{data_dir('sf0.001')}/conversations.parquet")
    rows = rows if rows is not None else [tuple(r) for r in table.select("conv_id", "turn", "role", "text").collect()]
    result = formatted_digests(format_conversations(table.selectExpr("*", "1 AS part", "2 AS formatted")))
    assert sorted((tuple(r)[:5] for r in result.collect()), key=repr) == digests_plainly(rows)
