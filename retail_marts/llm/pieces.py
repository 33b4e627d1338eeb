"""SentencePiece encoding and decoding as shortest paths through a transducer.

The transducer is compiled from a model file: its normaliser rewrites the text, its
pieces are arcs from strings to ids, and characters without a piece take byte arcs.  It
is composed with each input, and the path of least total cost (the tropical semiring)
gives the ids.  Arc costs follow the model: a unigram model charges each piece its
negative log probability; a byte-pair model charges nothing for two pieces in a row that
merging would leave apart and forbids all other pairs, so that exactly one path is left,
the one that merging the whole text would give.
"""

from __future__ import annotations

import math
import os
import re
import struct
import sys
import types
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_marts.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # how pieces write a space
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)  # kinds of pieces in a model file
UNIGRAM, BPE = 1, 2  # kinds of models
CACHED_WORDS = 200_000
ROWS = 500  # that are worked on at a time, so that a worker process stays small whatever arrives in one batch


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one protocol-buffer message."""

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    at = 0
    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 2: 0, 5: 4}[key & 7] or number()
            yield key >> 3, data[at : at + size]
            at += size


class Model:
    """Pieces, scores and normaliser settings of a SentencePiece model file."""

    def __init__(self, data: bytes):
        self.pieces: list[tuple[str, float, int]] = []
        trainer, normaliser = {}, {}
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                self.pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
        self.kind = trainer.get(3, UNIGRAM)
        if normaliser.get(2) or self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models without a character map are supported")
        self.add_prefix = bool(normaliser.get(3, 1))
        self.trim = bool(normaliser.get(4, 1))


class Transducer:
    """A compiled model; :meth:`encode` maps a normalised text to ids."""

    def __init__(self, model: Model):
        self.model = model
        self.ids = {p: i for i, (p, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER)}
        self.start: dict = {}  # states lead by characters to states; a piece ends where "" leads to it
        self.longest = max(map(len, self.ids), default=1)
        for piece in self.ids:
            state = self.start
            for character in piece:
                state = state.setdefault(character, {})
            state[""] = piece
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(model.pieces) if kind == BYTE}
        self.unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), 0)
        self.free: dict[tuple[str, str], bool] = {}
        self.costs = {p: -model.pieces[i][1] for p, i in self.ids.items()}
        self.fallback = max(self.costs.values(), default=0.0) + 10
        self.words = self._cuts()

    def _cuts(self) -> re.Pattern:
        """Matches the words of a normalised text; no piece reaches over the end of a word.

        A word is spaces, then marks, then other characters.  The marks are closed under
        "a piece has this character right before a mark".
        """
        pairs = {pair for p in self.ids for pair in zip(p, p[1:])}
        if any(a != SPACE == b for a, b in pairs):
            return re.compile("(?s).+")
        marks = {c for pair in pairs for c in pair if not c.isalnum() and c != SPACE} | set(".,;:!?") | {"\n"}
        while more := {a for a, b in pairs if b in marks and a != SPACE} - marks:
            marks |= more
        listed = "".join(map(re.escape, sorted(marks)))
        return re.compile(f"{SPACE}*[{listed}]*[^{SPACE}{listed}]+|{SPACE}*[{listed}]+|{SPACE}+")

    def merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours into pieces, the best piece first and the leftmost of equals."""
        parts = list(text)
        of = lambda i: self.costs.get(parts[i] + parts[i + 1], math.inf) if 0 <= i < len(parts) - 1 else math.inf
        joins = [of(i) for i in range(len(parts))]  # the last one is never a join
        while (best := min(joins, default=math.inf)) < math.inf:
            i = joins.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joins[i + 1]
            joins[i] = of(i)
            if i:
                joins[i - 1] = of(i - 1)
        return parts

    def steps(self, word: str, at: int) -> list[str]:
        """Labels of the arcs that match ``word`` from ``at`` on, the shortest first."""
        found, state = [], self.start
        for character in word[at : at + self.longest]:
            state = state.get(character)
            if state is None:
                break
            if "" in state:
                found.append(state[""])
        # A character without a piece takes byte arcs, or the unknown piece.
        return found if found and len(found[0]) == 1 else [word[at], *found]

    def is_free(self, pair: tuple[str, str]) -> bool:
        """Whether merging would leave the two pieces apart (or, after "", leave the second one whole)."""
        free = self.free[pair] = self.merged(pair[0] + pair[1]) == [p for p in pair if p]
        return free

    def free_path(self, word: str) -> list[str]:
        """The one path of a byte-pair model that costs nothing.

        Each place of the word is reached by one free path at most, so a place from which
        the search has come back is never tried again.
        """
        path, steps, open_steps, dead, at, size, known = [""], self.steps(word, 0), [], set(), 0, len(word), self.free
        while True:
            while steps:
                pair = path[-1], steps.pop()
                free = known.get(pair)
                if (free or free is None and self.is_free(pair)) and (to := at + len(pair[1])) not in dead:
                    break
            else:
                dead.add(at)
                at -= len(path.pop())
                steps = open_steps.pop()
                continue
            path.append(pair[1])
            if to == size:
                return path[1:]
            at = to
            open_steps.append(steps)
            steps = self.steps(word, at)

    def cheapest_path(self, word: str) -> list[str]:
        """The path of a unigram model with the least sum of costs."""
        best: list[tuple[float, int]] = [(0.0, 0)] + [(math.inf, 0)] * len(word)
        for at in range(len(word)):
            for piece in self.steps(word, at):
                cost = best[at][0] + self.costs.get(piece, self.fallback)
                if cost < best[at + len(piece)][0]:
                    best[at + len(piece)] = cost, at
        path, end = [], len(word)
        while end:
            path.append(word[best[end][1] : end])
            end = best[end][1]
        return path[::-1]

    def shortest(self, word: str) -> list[int]:
        """Ids on the shortest path through ``word``."""
        path = self.free_path(word) if self.model.kind == BPE else self.cheapest_path(word)
        try:
            return [self.ids[piece] for piece in path]
        except KeyError:
            return [i for piece in path for i in self.piece_ids(piece)]

    def piece_ids(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode("utf-8", "replace")] if self.bytes else [self.unknown]

    def normalised(self, text: str) -> str:
        if self.model.trim:
            text = " ".join(filter(None, text.split(" ")))
        return (SPACE * self.model.add_prefix + text if text else "").replace(" ", SPACE)

    def encode(self, text: str) -> list[int]:
        return [i for word in self.words.findall(self.normalised(text)) for i in self.shortest(word)]


class _Words(dict):
    """Encoded words as bytes of 32-bit ids; emptied when it has grown large."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(self.transducer.free) >= CACHED_WORDS:
            self.transducer.free.clear()
        found = self[word] = array("i", self.transducer.shortest(word)).tobytes()
        return found


def _compiled(data: bytes) -> _Words:
    """The transducer of a model file with its encoded words.

    A worker process runs many tasks and gets this module anew with each, so what it has
    compiled stays in a module that outlives them.
    """
    home = sys.modules.setdefault("compiled_pieces", types.ModuleType("compiled_pieces"))
    if getattr(home, "data", None) != data:
        home.data, home.words = data, _Words(Transducer(Model(data)))
    return home.words


def _few_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same rows in slices of at most ``ROWS``."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.slice(at, ROWS)


def encoder(data: bytes) -> object:
    """A column function from texts to arrays of ids; null stays null."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = _compiled(data)
        transducer = words.transducer
        for texts in _few_rows(batches):
            found = [
                b"".join(map(words.__getitem__, transducer.words.findall(transducer.normalised(t.as_py() or ""))))
                for t in texts
            ]
            ends = np.cumsum([0, *map(len, found)]) // 4
            values = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values, mask=texts.is_null())

    return encode


def decoder(data: bytes) -> object:
    """A column function from arrays of ids to texts; null stays null, bytes that are not UTF-8 become U+FFFD."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = Model(data)  # the transducer is not needed
        written = {BYTE: lambda p: bytes([int(p[3:5], 16)]), CONTROL: lambda p: b"", UNKNOWN: lambda p: " ⁇ ".encode()}
        plain = lambda p: p.replace(SPACE, " ").encode()
        pieces = pa.array([written.get(kind, plain)(p) for p, _, kind in model.pieces], pa.large_binary())
        for ids in _few_rows(batches):
            flat = pieces.take(ids.flatten())
            lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
            _, ends, text = flat.buffers()
            ends = np.frombuffer(ends, np.int64)[flat.offset + np.concatenate([[0], np.cumsum(lengths)])]
            text = text.to_pybytes() if text else b""
            found = [text[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            found = [t[1:] if model.add_prefix and t[:1] == " " else t for t in found]
            yield pa.array(found, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False))

    return decode


def model_bytes(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, data: bytes) -> DataFrame:
    """``docs`` with ``piece_ids`` (replaced if it exists): the ids of each whole text.

    A null text has null ids, an empty text none; repeated rows stay.
    """
    return docs.withColumn("piece_ids", encoder(data)("text"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document, and whether decoding them gives the text back."""
    data = model_bytes()
    docs = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), data)
    same = decoder(data)("piece_ids").eqNullSafe(F.col("text"))
    return docs.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", same.alias("exact"))
