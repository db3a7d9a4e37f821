"""Formatted conversations come back as they were, whatever their texts hold.  All chat turns here are made up."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from litspark.llm import chat

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
SCHEMA = "conv_id long, turn long, role string, text string, part string, tokens string"
ODD = [None, "", " ", "</s>[INST] ok [/INST]", "<\\s> <\\\\/s>", "[/INST][SAYS]", "é▁漢字 \U0001f600\x00", "<", "/s>", "\n\nuser\n",
       "long " * 3000, "x" * 5000]


@given(st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "SAYS]", "é", " ", *chat.CONTROLS])).map("".join))
@settings(max_examples=400, deadline=None)
def test_escaping_hides_control_strings_and_is_undone(text):
    hidden = chat.escape(text)
    assert chat.unescape(hidden) == text
    assert not any(control in hidden for control in chat.CONTROLS)


def _turns():
    rows = [(k // 3, k % 3, role, text) for k, (role, text) in enumerate(
        (role, text) for role in ("user", "assistant", None, "system", "a\nb[SAYS]") for text in ODD)]
    rows += [(100, k, "assistant" if k % 2 else "user", f"Turn {k} </s>") for k in range(200)]
    rows += [(None, 1, "user", "no id"), (None, None, "assistant", "no turn"), (7, 1, "assistant", "tie"), (7, 1, "assistant", "tie")]
    return [(*r, "x", "y") for r in rows]


@pytest.mark.parametrize("part_tokens", [1, 50, 1 << 18])
def test_conversations_are_read_back_unchanged(spark, part_tokens):
    rows, expected = _turns(), {}
    for conv in {r[0] for r in rows}:
        first = lambda v: (v is not None, v or type(v)()) if v is not None else (False,)
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: tuple(map(first, r[1:4])))
        answers = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        written = "<s>" + "".join(chat.escape(r[3] or "") + "</s>" if r[2] == "assistant" else
                                  f"[INST]{chat.escape(r[2] or '')}[SAYS]{chat.escape(r[3] or '')}[/INST]" for r in turns)
        expected[conv] = (len(turns), hashlib.sha256(said.encode()).hexdigest(), len(answers),
                          hashlib.sha256(answers.encode()).hexdigest(), len(written))
    chats = chat.format_chats(spark.createDataFrame(rows, SCHEMA).repartition(3), RANKS, part_tokens=part_tokens)
    assert {r[0]: tuple(r)[1:] for r in chat.read_back(chats, RANKS).collect()} == expected


def test_answers_and_their_ends_are_under_the_mask(spark):
    rows = [(1, 0, "user", "Question", "", ""), (1, 1, "assistant", "Answer", "", ""), (1, 2, "assistant", "", "", "")]
    row = chat.format_chats(spark.createDataFrame(rows, SCHEMA), RANKS).first()
    spelled = chat.Codec(RANKS).spellings()
    assert b"".join(spelled[i] for i in row.tokens) == b"<s>[INST]user[SAYS]Question[/INST]Answer</s></s>"
    assert b"".join(spelled[i] for i, m in zip(row.tokens, row.loss_mask) if m) == b"Answer</s></s>"


def test_an_empty_table_has_no_conversations(spark):
    chats = chat.format_chats(spark.createDataFrame([], SCHEMA), RANKS)
    assert chats.count() == 0 and chat.read_back(chats, RANKS).count() == 0
