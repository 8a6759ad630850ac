"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled into one table of arcs from characters to piece numbers.  Its first part is
the normaliser: paths that read what a text may hold and write what the pieces are made of, the longest
path first.  Its second part has a path for every piece.  A character without a piece takes the
byte fallback: an arc for each of its UTF-8 bytes, or one for the unknown piece.  A text is
composed with the table from left to right, and the tropical-semiring shortest path (smallest sum of
arc weights) is its encoding.

Unigram models weigh a piece by its negative log probability.  Byte-pair
models have no weights but an order of merges; there the state remembers the
last piece, and an arc to the next piece has weight zero if merging would leave
the two apart, else it is infinite.  Exactly one path then has a finite weight:
the encoding that merging gives.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6
_INFINITE = float("inf")
_ROWS_AT_ONCE = 500
# What an unknown character costs more than the least likely piece, and what a user-defined piece costs.
_UNKNOWN_COST, _USER_COST = 10.0, 0.1
_PAIRS = 1 << 20


@dataclass
class PieceModel:
    """What encoding needs of a model file; small enough to travel with the tasks."""

    merges: bool
    ids: dict[str, int]
    scores: dict[str, float]
    user_defined: list[str]
    bytes_: dict[int, int]
    unknown: int
    texts: list[bytes]
    rewrites: dict[str, str]
    dummy_prefix: bool
    collapse_spaces: bool
    mark_spaces: bool


@functools.lru_cache(maxsize=1)
def rewriting_rules(table: bytes) -> dict[str, str]:
    """What a model's normaliser rewrites: source texts and what they become.

    The table has its length, a double-array trie of the sources and the texts that they become, each
    ended by a zero byte.  A trie unit holds a label (bits 0-7), whether a source ends there (bit 8) and
    the distance to its children (bits 10-30, shifted by 8 where bit 9 is set).
    """
    if not table:
        return {}
    size = int.from_bytes(table[:4], "little")
    units = np.frombuffer(table, "<u4", size // 4, 4).astype(np.int64)
    targets = table[4 + size:]
    children = np.arange(len(units)) ^ ((units >> 10 & 0x1FFFFF) << ((units & 512) >> 6))
    labels = np.arange(1, 256)
    rules, level, sources = {}, children[:1], [b""]
    while len(level):
        at = level[:, None] ^ labels
        there = at < len(units)
        parent, label = np.nonzero(there & ((units[np.where(there, at, 0)] & 0x800000FF) == labels))
        found = at[parent, label]
        sources = [sources[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), label.tolist())]
        level = children[found]
        ended = np.flatnonzero(units[found] >> 8 & 1)
        for i, start in zip(ended.tolist(), (units[level[ended]] & 0x7FFFFFFF).tolist()):
            rules[sources[i].decode()] = targets[start:targets.index(b"\0", start)].decode()
    return rules


def read_model(path: str) -> PieceModel:
    """Read a .model file of the unigram or byte-pair kind."""
    from sentencepiece import sentencepiece_model_pb2
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    if proto.trainer_spec.model_type not in (_UNIGRAM, _BPE):
        raise ValueError("only unigram and byte-pair models are supported")
    if proto.trainer_spec.treat_whitespace_as_suffix:
        raise ValueError("models that mark spaces behind words are not supported")
    ids, scores, user_defined, bytes_, texts, unknown = {}, {}, [], {}, [], 0
    for i, p in enumerate(proto.pieces):
        text = b""
        if p.type in (_NORMAL, _USER_DEFINED):
            ids[p.piece], scores[p.piece] = i, p.score
            text = p.piece.replace(SPACE, " ").encode()
            if p.type == _USER_DEFINED:
                user_defined.append(p.piece)
        elif p.type == _BYTE:
            bytes_[int(p.piece[3:5], 16)] = i
            text = bytes([int(p.piece[3:5], 16)])
        elif p.type == _UNKNOWN:
            unknown, text = i, " ⁇ ".encode()
        texts.append(text)
    spec = proto.normalizer_spec
    return PieceModel(proto.trainer_spec.model_type == _BPE, ids, scores, user_defined,
                      bytes_ if proto.trainer_spec.byte_fallback else {}, unknown, texts,
                      rewriting_rules(spec.precompiled_charsmap), spec.add_dummy_prefix,
                      spec.remove_extra_whitespaces, spec.escape_whitespaces)


class Transducer:
    """The compiled model: ``arcs[state]`` maps a character to the next state.

    Paths from ``NORMALISER`` end in a state with a text in ``writes``, those from ``PIECES`` in one
    with a piece number in ``emits`` and its weight in ``weights``.
    """

    NORMALISER, PIECES = 0, 1

    def __init__(self, model: PieceModel):
        self.model = model
        self.arcs: list[dict[str, int]] = [{}, {}]
        self.writes: dict[int, str] = {}
        self.emits: dict[int, int] = {}
        self.weights: dict[int, float] = {}
        for source, target in model.rewrites.items():
            self.writes[self.path(self.NORMALISER, source)] = target
        for piece in model.user_defined:  # these are never rewritten
            self.writes[self.path(self.NORMALISER, piece)] = piece
        normal = [s for p, s in model.scores.items() if p not in set(model.user_defined)]
        self.unknown_weight = _UNKNOWN_COST - min(normal, default=0.0)
        for piece, number in model.ids.items():
            end = self.path(self.PIECES, piece)
            self.emits[end], self.weights[end] = number, -model.scores[piece]
        for piece in model.user_defined:
            self.weights[self.path(self.PIECES, piece)] = _USER_COST

    def path(self, state: int, text: str) -> int:
        """The state behind the characters of ``text``; missing arcs are added."""
        for c in text:
            following = self.arcs[state].get(c)
            if following is None:
                following = self.arcs[state][c] = len(self.arcs)
                self.arcs.append({})
            state = following
        return state

    def normalized(self, text: str) -> str:
        """What the normaliser writes for a text, with marked spaces."""
        model = self.model
        if self.arcs[self.NORMALISER]:
            text = "".join(self.written(text))
        elif model.collapse_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        if text and model.dummy_prefix:
            text = " " + text
        return text.replace(" ", SPACE) if model.mark_spaces else text

    def written(self, text: str) -> list[str]:
        """The outputs of the longest normaliser paths along a text, without the spaces that the model drops."""
        arcs, writes, at, out = self.arcs, self.writes, 0, []
        after_space = collapse = self.model.collapse_spaces
        while at < len(text):
            state, end, target = self.NORMALISER, at + 1, text[at]
            for j in range(at, len(text)):
                state = arcs[state].get(text[j])
                if state is None:
                    break
                if state in writes:
                    end, target = j + 1, writes[state]
            at = end
            if after_space:
                target = target.lstrip(" ")
            if target:
                out.append(target)
                after_space = collapse and target[-1] == " "
        while collapse and out and out[-1][-1:] in ("", " "):
            out[-1] = out[-1].rstrip(" ")
            if not out[-1]:
                out.pop()
        return out

    def following(self, text: str, at: int) -> list[tuple[int, int, float]]:
        """Arcs of the composition with ``text`` from a position: end, piece number and weight, short ones first.

        Characters without a piece get numbers behind those of all pieces.
        """
        arcs, emits, state, found = self.arcs, self.emits, self.PIECES, []
        for j in range(at, len(text)):
            state = arcs[state].get(text[j])
            if state is None:
                break
            number = emits.get(state)
            if number is not None:
                found.append((j + 1, number, self.weights[state]))
        if not found or found[0][0] > at + 1:
            fallback = (at + 1, len(self.model.texts) + ord(text[at]), self.unknown_weight)
            found.insert(0 if self.model.merges else len(found), fallback)
        return found

    def fallback(self, number: int) -> list[int]:
        """Piece numbers of an arc: its own, or those of the bytes of a character without a piece."""
        n = number - len(self.model.texts)
        if n < 0:
            return [number]
        if not self.model.bytes_:
            return [self.model.unknown]
        return [self.model.bytes_[b] for b in chr(n).encode("utf-8", "surrogatepass")]


class Encoder(dict):
    """Shortest paths through the transducer, remembered for short stretches of text.

    Where no piece holds two neighbouring characters side by side, no arc crosses, so a text falls
    into stretches that encode independently.
    """

    def __init__(self, model: PieceModel, remember: int = 150_000):
        super().__init__()
        self.model, self.remember = model, remember
        self.machine = Transducer(model)
        self.older: dict[str, bytes] = {}
        self.free: dict[int, bool] = {}
        self.verbatim = {model.unknown, *model.bytes_.values()}
        # merging never touches user-defined pieces: they are cut out first, the longest where several fit
        self.fixed = (re.compile("(" + "|".join(map(re.escape, sorted(model.user_defined, key=len, reverse=True))) + ")")
                      if model.merges and model.user_defined else None)
        # pairs of characters inside pieces, by hash: a false hit only joins two stretches
        self.inside = np.zeros(_PAIRS, bool)
        for text in {p[i:i + 2] for p in model.ids for i in range(len(p) - 1)}:
            self.inside[self.pairs(text)] = True

    @staticmethod
    def pairs(text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        return (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) & np.uint32(_PAIRS - 1)

    def stretches(self, text: str) -> list[str]:
        if not text:
            return []
        cuts = (np.flatnonzero(~self.inside[self.pairs(text)]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def encode(self, text: str | None) -> np.ndarray:
        """Piece numbers of a text; none for a missing or empty text."""
        text = self.machine.normalized(text or "")
        if self.fixed is None:
            found = b"".join(map(self.__getitem__, self.stretches(text)))
        else:
            found = b"".join(
                np.int32(self.model.ids[part]).tobytes() if i % 2 else b"".join(map(self.__getitem__, self.stretches(part)))
                for i, part in enumerate(self.fixed.split(text)))
        numbers = np.frombuffer(found, np.int32)
        if not self.model.bytes_ and len(numbers):  # neighbouring unknown characters are one piece
            unknown = numbers == self.model.unknown
            numbers = numbers[~(unknown & np.r_[False, unknown[:-1]])]
        return numbers

    def __missing__(self, stretch: str) -> bytes:
        if len(self) >= self.remember:  # the older half goes, what is still in use comes back from it
            self.older = dict(self)
            self.clear()
        value = self.older.pop(stretch, None)
        if value is None:
            path = self.free_path(stretch) if self.model.merges else self.shortest_path(stretch)
            value = np.array([n for number in path for n in self.machine.fallback(number)], np.int32).tobytes()
        if len(stretch) <= 32:
            self[stretch] = value
        return value

    def merged(self, symbols: list[str]) -> list[str]:
        """Join the adjacent pair with the best score, leftmost first, until no pair is a piece."""
        scores = self.model.scores
        while len(symbols) > 1:
            best, at = -_INFINITE, -1
            for i in range(len(symbols) - 1):
                s = scores.get(symbols[i] + symbols[i + 1])
                if s is not None and s > best:
                    best, at = s, i
            if at < 0:
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def free_path(self, text: str) -> list[int]:
        """The one path of weight zero that merging gives, found depth first with the longest arcs first.

        No weight is negative, so the first complete path is the shortest.  At
        most one free path leads to a position, so none is visited twice.
        """
        free, following, size = self.free, self.machine.following, len(text)
        at, last, open_arcs, path = 0, -1, None, []
        while at < size:
            if open_arcs is None:
                open_arcs = following(text, at)
            while open_arcs:
                j, number, _ = open_arcs.pop()
                pair = last << 32 | number
                ok = free.get(pair)
                if ok is None:
                    before = [text[path[-1][0]:at]] if path else []
                    piece = text[at:j]
                    ok = free[pair] = self.merged(list("".join(before) + piece)) == [*before, piece]
                if ok:
                    path.append((at, last, open_arcs))
                    at, last, open_arcs = j, number, None
                    break
            else:
                at, last, open_arcs = path.pop()
        if len(free) > 300_000:
            free.clear()
        return [number for _, number, _ in path[1:]] + ([last] if path else [])

    def shortest_path(self, text: str) -> list[int]:
        """The path with the smallest sum of weights; of equal ones the one found first."""
        cost = [0.0] + [_INFINITE] * len(text)
        back = [(0, 0)] * (len(text) + 1)
        for at in range(len(text)):
            for end, number, weight in self.machine.following(text, at):
                if cost[at] + weight < cost[end]:
                    cost[end], back[end] = cost[at] + weight, (at, number)
        out, at = [], len(text)
        while at:
            at, number = back[at]
            out.append(number)
        return out[::-1]

    def decode(self, pieces) -> str:
        """The text of piece numbers; bytes that are no UTF-8 become U+FFFD.

        The space that the normaliser puts in front goes.  Where it collapses spaces, those of all leading pieces go.
        """
        model = self.model
        texts = [model.texts[p] for p in pieces]
        if model.dummy_prefix or model.collapse_spaces:
            for i, p in enumerate(pieces):
                spaced = texts[i][:1] == b" " and p not in self.verbatim
                if spaced:
                    texts[i] = texts[i][1:]
                if texts[i] or spaced and not model.collapse_spaces:
                    break
        return b"".join(texts).decode("utf-8", "replace")


def encoded(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text: doc_id, pieces (array<int>), n_pieces and decodes (the pieces give the text back).

    A missing text counts as empty and has no pieces.  Decoding gives the text
    back exactly unless it holds the space mark U+2581 itself, which becomes a
    space, or the model's normaliser changes it.  Repeated rows are encoded alike and
    an empty table gives no rows.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shipped.value)
        for batch in batches:
            for first in range(0, len(batch), _ROWS_AT_ONCE):
                pdf = batch.iloc[first:first + _ROWS_AT_ONCE]
                pieces = [encoder.encode(t) for t in pdf["text"]]
                yield pd.DataFrame({
                    "doc_id": pdf["doc_id"].to_numpy(), "pieces": pieces, "n_pieces": [len(p) for p in pieces],
                    "decodes": [encoder.decode(p.tolist()) == (t or "") for p, t in zip(pieces, pdf["text"])]})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(
        encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, pieces array<int>, n_pieces long, decodes boolean")


def decoded(rows: DataFrame, model_path: str, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Turn piece numbers back into texts: doc_id and text; missing pieces give an empty text."""
    shipped = rows.sparkSession.sparkContext.broadcast(read_model(model_path))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shipped.value)
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "text": [
                encoder.decode(() if p is None else [int(x) for x in p]) for p in pdf["pieces"]]})

    found = rows.select(F.col(id_col).alias("doc_id"), F.col(pieces_col).alias("pieces"))
    return found.mapInPandas(decode, f"doc_id {found.schema['doc_id'].dataType.simpleString()}, text string")
