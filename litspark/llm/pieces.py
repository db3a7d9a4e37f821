"""SentencePiece encoding and decoding with one pass over the shared prefixes of all words.

Spaces become a mark and texts split before marks, since no piece of the vocabulary goes on
past one.  The distinct marked words of a batch are sorted and walked like a trie, depth first:
the forward table of a prefix is computed once and serves every word that begins with it.

The forward table holds, for every prefix, the last piece of its encoding.  In a merge-based model
the best sum of piece scores is not what merging gives, so a plain Viterbi maximum would
differ from the model's own encoding.  But a row of pieces is that encoding exactly when each
neighbouring pair is left as it is when merged alone, so each prefix has one possible last piece,
found from the entries before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litspark.llm.textbytes import CHUNK_BYTES

MARK = "\u2581"
_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Distinct words and pairs remembered by a task before it starts afresh.
MEMORY = 600_000


class Vocabulary:
    """Pieces, scores and ids of a merge-based model with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in every if model.is_byte(i)}
        if len(self.byte_ids) < 256 or any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids):
            raise ValueError("the model needs byte pieces, and marks at the start of pieces only")
        #: What is merged into each piece, step by step; pieces that merging never gives are left out.
        self.merges = {piece: steps for piece in self.ids if (steps := self._merge(piece)) is not None}
        self.beginnings = {piece[:k] for piece in self.merges for k in range(len(piece) + 1)}

    def _merge(self, piece: str) -> list[tuple[float, str, str]] | None:
        """The score, the first part and the last part of each merge that makes up a piece."""
        parts, steps = list(piece), []
        while len(parts) > 1:
            best, at = max((self.scores.get(parts[k] + parts[k + 1], -np.inf), -k) for k in range(len(parts) - 1))
            if best == -np.inf:
                return None
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
            steps.append((best, parts[0], parts[-1]))
        return steps

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the text of two pieces gives these two pieces.

        Each piece is merged on its own as long as no merge over the border comes first: the best score
        does, and of equal ones the leftmost.
        """
        lefts, rights = self.merges.get(left, ()), self.merges.get(right, ())
        last, first, i, j = left[-1], right[0], 0, 0
        while True:
            over = self.scores.get(last + first, -np.inf)
            in_left = lefts[i][0] if i < len(lefts) else -np.inf
            in_right = rights[j][0] if j < len(rights) else -np.inf
            if over > in_left and over >= in_right:
                return False
            if in_left == in_right == -np.inf:
                return True
            if in_left >= in_right:
                last, i = lefts[i][2], i + 1
            else:
                first, j = rights[j][1], j + 1

    def spellings(self) -> list[bytes]:
        """The bytes that each id stands for; control ids stand for none."""
        table = {i: piece.replace(MARK, " ").encode() for piece, i in self.ids.items()}
        table |= {i: bytes([value]) for value, i in self.byte_ids.items()}
        return [table.get(i, b"") for i in range(max(table) + 1)]


class Encoder:
    """Encodes sorted words, keeping the forward table of the current prefix.

    While a word is read, a state stands for its longest ending that some piece begins with.  It knows all
    pieces that end there and the state after each next letter, and is made when it is first reached.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.states: dict[str, dict] = {}
        self.numbers: dict[str, int] = {"": 0}
        self.apart: dict[int, bool] = {}

    def _next_state(self, state: dict, letter: str) -> dict:
        """The state after one more letter: letters lead on, ``0`` to its text and ``1`` to the pieces that end there."""
        text = state[0] + letter
        while text not in self.vocabulary.beginnings:
            text = text[1:]
        name = text or letter
        if name not in self.states:
            ends = [name[k:] for k in range(len(name)) if name[k:] in self.vocabulary.merges or k == len(name) - 1]
            self.states[name] = {0: text, 1: [
                (len(piece), self.numbers.setdefault(piece, len(self.numbers)), self._ids(piece), piece) for piece in ends]}
        state[letter] = self.states[name]
        return state[letter]

    def _ids(self, piece: str) -> bytes:
        """The ids of a piece as 32-bit integers: one, or those of its bytes."""
        known = self.vocabulary.ids.get(piece)
        return np.array([self.vocabulary.byte_ids[value] for value in piece.encode()] if known is None else [known],
                        np.int32).tobytes()

    def encode(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word as 32-bit integers; ``words`` are sorted and distinct."""
        if len(self.apart) + len(self.states) > MEMORY:
            self.states, self.numbers, self.apart = {}, {"": 0}, {}
        apart, stay_apart = self.apart, self.vocabulary.stay_apart
        # By length of the prefix: the state, and the number, text and ids of the last piece with all before it.
        states, last, texts, encoded, before = [{0: "", 1: []}], [0], [""], [b""], ""
        for word in words:
            shared = 0
            for letter in before:
                if letter != word[shared]:
                    break
                shared += 1
            del states[shared + 1:], last[shared + 1:], texts[shared + 1:], encoded[shared + 1:]
            state = states[shared]
            for end in range(shared + 1, len(word) + 1):
                letter = word[end - 1]
                state = state.get(letter) or self._next_state(state, letter)
                for length, number, ids, piece in state[1]:
                    left = last[end - length]
                    pair = left << 32 | number
                    known = apart.get(pair)
                    if known is None:
                        known = apart[pair] = not left or stay_apart(texts[end - length], piece)
                    if known:
                        last.append(number)
                        texts.append(piece)
                        encoded.append(encoded[end - length] + ids)
                        break
                states.append(state)
            before = word
            yield encoded[-1]


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder, known = Encoder(vocabulary), {}
    for batch in batches:
        at = batch.num_columns - 1
        texts, first, size = [], 0, 0
        for k, text in enumerate(batch.column(at)):
            text = text.as_py() or ""
            texts.append(_WORD.findall(MARK + text.replace(" ", MARK)) if text else [])
            size += len(text)
            if size < CHUNK_BYTES and k < batch.num_rows - 1:
                continue
            new = sorted({word for words in texts for word in words if word not in known})
            if len(known) + len(new) > MEMORY:
                known.clear()
                new = sorted({word for words in texts for word in words})
            known.update(zip(new, encoder.encode(new)))
            encoded = [b"".join(map(known.__getitem__, words)) for words in texts]
            offsets = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
            yield pa.RecordBatch.from_arrays([*(c.slice(first, len(texts)) for c in batch.columns[:at]), tokens],
                                             [*batch.schema.names[:at], "tokens"])
            texts, first, size = [], k + 1, 0


def _decode(batches: Iterator[pa.RecordBatch], spellings: list[bytes]) -> Iterator[pa.RecordBatch]:
    table = pa.array(spellings, pa.large_binary())
    for batch in batches:
        # The bytes of the looked-up pieces lie one after the other: together they are the text.
        texts = [table.take(ids.values).buffers()[2].to_pybytes() if ids.is_valid and len(ids) else b""
                 for ids in batch.column(batch.num_columns - 1)]
        texts = pa.array([x[x[:1] == b" ":].decode(errors="replace") for x in texts], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])


def _fields(df: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in df.schema)


def encode(docs: DataFrame, model_file: str, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``tokens``, the ids that the model itself gives for each text.

    Null and empty texts have no tokens.  The model is read here and its pieces travel with the job.
    """
    kept = docs.select(*keep)
    return docs.select(*keep, F.col(text_col).alias("_text")).mapInArrow(
        partial(_encode, vocabulary=Vocabulary(model_file)), _fields(kept) + "tokens array<int>")


def decode(encoded: DataFrame, model_file: str, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with ``decoded``, the text of the ids, and the tokens as the column before it.

    A text comes back exactly, unless it held the mark itself, which returns as a space.
    """
    ordered = encoded.select(*[c for c in encoded.columns if c not in (tokens_col, "decoded")], tokens_col)
    return ordered.mapInArrow(partial(_decode, spellings=Vocabulary(model_file).spellings()),
                              _fields(ordered) + "decoded string")
