"""Conversations as token sequences for training, with a loss mask over the answers.

Each segment of a turn is encoded on its own, and the ids that mark turns are spliced in between.  Those
ids are reserved: no text encodes to them.  In the written form of a conversation they are control strings,
so the same strings inside a text are escaped, and come back unescaped when the tokens are read.

    <s>[INST]user[SAYS]Hello[/INST]Hi there</s>

What lies outside ``[INST] ... [/INST]`` is an answer.  The mask follows from running sums over the ids: it is set
where as many instructions have ended as have begun.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The control strings, in the order of their ids.
BEGIN, END, ASK, TEXT, ASKED = CONTROLS = ("<s>", "</s>", "[INST]", "[SAYS]", "[/INST]")
_RAW = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]|SAYS\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]|SAYS\]))")

#: How the byte-level vocabulary splits texts into words, numbers, signs and white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def escape(text: str) -> str:
    """The text with a backslash inside every control string, and one more where there are some already."""
    return _RAW.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """The text as it was before :func:`escape`."""
    return _ESCAPED.sub(r"\1\2\3", text)


class Codec:
    """A byte-level vocabulary with the control ids behind its last rank."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
        self.first_control = max(self.ranks.values()) + 1
        self.control = {name: self.first_control + k for k, name in enumerate(CONTROLS)}
        self._encoding = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_encoding": None}  # each task builds its own

    def encode(self, text: str) -> list[int]:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})
        return self._encoding.encode_ordinary(text)

    def spellings(self) -> list[bytes]:
        """The bytes of every id; control ids stand for their strings."""
        table = {rank: piece for piece, rank in self.ranks.items()} | {i: name.encode() for name, i in self.control.items()}
        return [table.get(i, b"") for i in range(max(table) + 1)]


def loss_mask(ids: np.ndarray, control: dict[str, int]) -> np.ndarray:
    """Whether each id counts in training: answers and the ids that end them."""
    open_asks = np.cumsum((ids == control[ASK]).astype(np.int32) - (ids == control[ASKED]))
    return (open_asks == 0) & (ids != control[ASKED]) & (ids != control[BEGIN])


def _assemble(batches: Iterator[pa.RecordBatch], codec: Codec, answers: str, part_tokens: int) -> Iterator[pa.RecordBatch]:
    """Parts of conversations from turns that arrive in order; a part ends after a turn."""
    c, conv, part, ids, n_turns = codec.control, None, -1, [], 0

    def finished() -> pa.RecordBatch:
        tokens = np.array(ids, np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array([conv], pa.int64()), pa.array([part], pa.int64()), pa.array([n_turns], pa.int64()),
             pa.array([tokens], pa.list_(pa.int32())), pa.array([loss_mask(tokens, c)], pa.list_(pa.bool_()))],
            ["conv_id", "part", "n_turns", "tokens", "loss_mask"])

    done: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        for key, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if part < 0 or key != conv or len(ids) >= part_tokens:
                if part >= 0:
                    done.append(finished())
                    held += len(ids)
                    if held > part_tokens:
                        yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                        done, held = [], 0
                same = part >= 0 and key == conv
                conv, part, n_turns, ids = key, part + 1 if same else 0, 0, [] if same else [c[BEGIN]]
            said = codec.encode(escape(text or ""))
            if role == answers:
                ids += said
                ids.append(c[END])
            else:
                ids += [c[ASK], *codec.encode(escape(role or "")), c[TEXT], *said, c[ASKED]]
            n_turns += 1
    if part >= 0:
        done.append(finished())
    if done:
        yield from pa.Table.from_batches(done).combine_chunks().to_batches()


def format_chats(turns: DataFrame, rank_file: str, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", answers: str = "assistant", part_tokens: int = 1 << 18) -> DataFrame:
    """``(id, part, n_turns, tokens, loss_mask)``: every conversation as ids, in order of its turns.

    A conversation of over ``part_tokens`` ids goes on in further parts, so no row and no task's memory grows
    with its length.  Parts come in order within a partition.  Turns with the same number are ordered by role and
    text, null first, and all are kept; null roles and texts count as empty, and turns without an id are one
    conversation.  ``rank_file`` is a byte-level vocabulary of ranks.  An empty table gives an empty result.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    rows = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text")
    return rows.mapInArrow(
        partial(_assemble, codec=Codec(rank_file), answers=answers, part_tokens=part_tokens),
        "conv_id long, part long, n_turns long, tokens array<int>, loss_mask array<boolean>").withColumnRenamed("conv_id", id_col)


@dataclass
class Turn:
    role: str
    text: str
    learned: str
    """The part of the text under the loss mask."""


class Reader:
    """Turns from ids."""

    def __init__(self, codec: Codec, answers: str = "assistant"):
        self.first_control, self.control, self.answers = codec.first_control, codec.control, answers
        self.spelled = np.array(codec.spellings(), object)

    def text(self, ids: np.ndarray) -> str:
        return b"".join(self.spelled[ids]).decode()

    def turns(self, ids: np.ndarray, mask: np.ndarray) -> Iterator[Turn]:
        role, start = self.answers, 0
        for at in np.flatnonzero(ids >= self.first_control):
            control, said = ids[at], slice(start, at)
            if control == self.control[TEXT]:
                role = unescape(self.text(ids[said]))
            elif control in (self.control[ASKED], self.control[END]):
                text = unescape(self.text(ids[said]))
                learned = text if mask[said].all() else unescape(self.text(ids[said][mask[said]]))
                yield Turn(role, text, learned)
                role = self.answers
            start = at + 1


@dataclass
class _Digest:
    conv: int | None
    turns: hashlib._Hash
    loss: hashlib._Hash
    n_turns: int = 0
    loss_chars: int = 0
    formatted_chars: int = 0


def _digests(batches: Iterator[pa.RecordBatch], codec: Codec, answers: str) -> Iterator[pa.RecordBatch]:
    reader, current = Reader(codec, answers), None

    def rows(done: list[_Digest]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([d.conv for d in done], pa.int64()), pa.array([d.n_turns for d in done], pa.int64()),
             pa.array([d.turns.hexdigest() for d in done]), pa.array([d.loss_chars for d in done], pa.int64()),
             pa.array([d.loss.hexdigest() for d in done]), pa.array([d.formatted_chars for d in done], pa.int64())],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for batch in batches:
        done = []
        for conv, part, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2),
                                         batch.column(3)):
            if part == 0:
                if current:
                    done.append(current)
                current = _Digest(conv, hashlib.sha256(), hashlib.sha256())
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            current.formatted_chars += len(reader.text(ids))
            for turn in reader.turns(ids, mask):
                current.n_turns += 1
                current.turns.update(f"{turn.role}\n{turn.text}\n".encode())
                current.loss.update(turn.learned.encode())
                current.loss_chars += len(turn.learned)
        if done:
            yield rows(done)
    if current:
        yield rows([current])


def read_back(chats: DataFrame, rank_file: str, id_col: str = "conv_id", answers: str = "assistant") -> DataFrame:
    """What the tokens of each conversation say: ``(id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed, and ``loss_sha256`` the
    texts under the loss mask, all as they were before formatting.  ``formatted_chars`` is the length of the written form.
    ``chats`` is a result of :func:`format_chats`, with parts in order within partitions.
    """
    return chats.select(id_col, "part", "tokens", "loss_mask").mapInArrow(
        partial(_digests, codec=Codec(rank_file), answers=answers),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long").withColumnRenamed("conv_id", id_col)
