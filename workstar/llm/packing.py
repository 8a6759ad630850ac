"""Pack tokenized documents into sequences of a fixed length, wasting as little as possible.

How well items pack depends on their lengths alone, so the packing is planned on
the number of items of each length: a few thousand numbers, however many
documents there are.  First, sets of one to three items that provably dominate every
other way to fill a sequence with the same item are fixed for good (Martello and Toth),
which shrinks the instance without losing an optimal packing.  Best fit places the rest.

The plan says which places in the order by length go to which sequences, so each
item finds its own place without meeting the others of its sequence.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from workstar.llm.storage import stored
from workstar.llm.text_hashing import slabs
from workstar.operators.keys import number_rows

CAPACITY = 4096
END_ID = 1
# Token ids of words seen by this process: the limits bound its memory, not what is encoded.
_KNOWN: dict[bytes, bytes] = {}
_KNOWN_WORDS = 1_000_000
_KNOWN_LENGTH = 40
# Words encoded as one text, and the character between them.
_TOGETHER = 200
_BETWEEN = "\x01"
# What a common kind of tokenizer does before it merges characters, and where it then cuts a word of printable ASCII.
_BEFORE_MERGES = [
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "behavior": "Removed", "invert": True, "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}]
_CUTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str) -> Tokenizer:
    _KNOWN.clear()
    # Spark keeps every core busy with a task of its own
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def _encode(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """The ids of each word.

    If it is known where the tokenizer cuts words of printable ASCII, their parts go straight to its model:
    most of the time is otherwise spent on finding these cuts, and many words share their parts.
    """
    steps = [json.loads(step.__getstate__()) if step else None for step in (tokenizer.normalizer, tokenizer.pre_tokenizer)]
    if steps != _BEFORE_MERGES:
        return _encode_together(tokenizer, words)
    added = [token.content.encode() for token in tokenizer.get_added_tokens_decoder().values()]
    tokenize = tokenizer.model.tokenize
    parts: dict[str, bytes] = {}
    out: list[bytes | None] = []
    for word in words:
        text = word.decode("ascii") if word.isascii() else ""
        if not text or not text.isprintable() or " " in text or any(a in word for a in added):
            out.append(None)
            continue
        cut = _CUTS.findall(text.lower())
        for part in cut:
            if part not in parts:
                ids = [token.id for token in tokenize(part)]
                parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        out.append(b"".join([parts[part] for part in cut]))
    rest = iter(_encode_together(tokenizer, [w for w, ids in zip(words, out) if ids is None]))
    return [next(rest) if ids is None else ids for ids in out]


def _encode_together(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """The ids of each word.  Many words go through the tokenizer as one text, which costs less than one by one."""
    def ids(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    texts = [w.decode("utf-8", "replace") for w in words]
    groups = [texts[i:i + _TOGETHER] for i in range(0, len(texts), _TOGETHER)]
    between = ids([_BETWEEN])[0]
    out: list[bytes] = []
    for group, found in zip(groups, ids([f" {_BETWEEN} ".join(g) for g in groups])):
        ends = np.flatnonzero(found == between[0]) if len(between) == 1 else np.zeros(0, int)
        if len(ends) == len(group) - 1:
            raw = found.tobytes()
            out += [raw[a:b] for a, b in zip([0, *(4 * ends + 4).tolist()], [*(4 * ends).tolist(), len(raw)])]
        else:  # a word holds the character itself
            out += [i.tobytes() for i in ids(group)]
    return out


def token_ids(tokenizer: Tokenizer, texts: list[str | None]) -> Iterator[bytes]:
    """The ids of each text as little-endian 32-bit numbers.

    For tokenizers that drop white space: a token then never reaches over it, so
    the ids of a text are those of its words, and a repeated word is encoded once.
    """
    for _, part in slabs(texts):
        split = [(text or "").encode("utf-8", "replace").split() for text in part]
        words = set().union(*split)
        if len(_KNOWN) + len(words) > _KNOWN_WORDS:
            _KNOWN.clear()
        # looked up one by one: a difference of sets would go through all known words
        new = [w for w in words if w not in _KNOWN]
        for first in range(0, len(new), 50_000):
            _KNOWN.update(zip(new[first:first + 50_000], _encode(tokenizer, new[first:first + 50_000])))
        for held in split:
            yield b"".join(map(_KNOWN.__getitem__, held))
        for word in new:
            if len(word) > _KNOWN_LENGTH:
                del _KNOWN[word]


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document.

    A document is its text's ids and then ``end_id``; one with more than ``capacity`` ids is cut into
    pieces of that many, of which the last may be shorter.  A missing text counts as empty.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end = struct.pack("<I", end_id)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(shipped.value)
        for pdf in batches:
            rows = []
            for doc_id, ids in zip(pdf["doc_id"], token_ids(tokenizer, pdf["text"].tolist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            out["doc_id"] = pd.array([None if pd.isna(i) else int(i) for i in out["doc_id"]], "Int64")
            yield out

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class _Items:
    """How many items there are of each size."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {s: n for s, n in counts.items() if n > 0}
        self.sizes = sorted(self.counts)

    def take(self, chosen: Counter, copies: int) -> None:
        for size, n in chosen.items():
            self.counts[size] -= n * copies
            if not self.counts[size]:
                del self.counts[size]
                del self.sizes[bisect_left(self.sizes, size)]

    def largest(self, room: int, taken: Counter) -> int | None:
        """The largest size up to ``room`` of which an item is left beside the ``taken`` ones."""
        for i in range(bisect_right(self.sizes, room) - 1, -1, -1):
            if self.counts[self.sizes[i]] > taken[self.sizes[i]]:
                return self.sizes[i]
        return None

    def smallest(self, n: int, taken: Counter) -> list[int]:
        """The ``n`` smallest items beside the ``taken`` ones, or all of them if there are fewer."""
        out: list[int] = []
        for size in self.sizes:
            out += [size] * min(n - len(out), self.counts[size] - taken[size])
            if len(out) == n:
                break
        return out


def _pair_above(items: _Items, room: int, least: int, taken: Counter) -> bool:
    """Whether two items fit into ``room`` whose sum is more than ``least``."""
    sizes = [s for s in items.sizes[:bisect_right(items.sizes, room)] if items.counts[s] > taken[s]]
    low, high = 0, len(sizes) - 1
    while low <= high:
        together = sizes[low] + sizes[high]
        if together > room:
            high -= 1
        elif together > least and (low < high or items.counts[sizes[low]] - taken[sizes[low]] > 1):
            return True
        else:
            low += 1
    return False


def dominating_set(items: _Items, size: int, capacity: int) -> Counter | None:
    """A set with ``size`` that dominates all others holding it, or None if no rule shows one.

    A set dominates another if each of its items can take the place of a part of the
    other's: exchanging them in any packing costs no further sequence.
    """
    one = Counter([size])
    room = capacity - size
    partner = items.largest(room, one)
    if partner is None:
        return one
    pair = one + Counter([partner])
    least = items.smallest(3, one)
    if partner == room or sum(least[:2]) > room or len(least) < 2:
        return pair
    if len(least) == 3 and sum(least) <= room:
        return None
    # at most two more items fit
    if not _pair_above(items, room, partner, one):
        return pair
    third = items.largest(room - partner, pair)
    if third is not None and third >= (items.largest(room // 2, one) or 0):
        return pair + Counter([third])
    return None


def fix_dominating(items: _Items, capacity: int) -> list[tuple[Counter, int]]:
    """Take dominating sets out of ``items`` until no rule applies: (sizes of a sequence, how many of these)."""
    fixed = []
    while True:
        before = len(fixed)
        for size in reversed(items.sizes.copy()):
            while size in items.counts and (chosen := dominating_set(items, size, capacity)):
                copies = min(items.counts[s] // n for s, n in chosen.items())
                items.take(chosen, copies)
                fixed.append((chosen, copies))
        if len(fixed) == before:
            return fixed


def best_fit(items: _Items, capacity: int) -> list[tuple[Counter, int]]:
    """Place items by falling size where the least room is left over, equal sequences at once."""
    open_: dict[int, list[tuple[Counter, int]]] = {}
    rooms: list[int] = []

    def put(held: Counter, copies: int, room: int) -> None:
        if copies:
            if room not in open_:
                rooms.insert(bisect_left(rooms, room), room)
                open_[room] = []
            open_[room].append((held, copies))

    for size in reversed(items.sizes):
        left = items.counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                held, copies = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, held, copies = capacity, Counter(), left
            each = room // size
            full = min(copies, left // each)
            left -= full * each
            put(held + Counter({size: each}), full, room - each * size)
            copies -= full
            if copies and left:
                put(held + Counter({size: left}), 1, room - left * size)
                copies, left = copies - 1, 0
            if held:
                put(held, copies, room)
    return [filled for same in open_.values() for filled in same]


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[Counter, int]]:
    """Sequences for ``counts`` items of each size: (how many of each size it holds, how many such sequences)."""
    items = _Items(counts)
    return fix_dominating(items, capacity) + best_fit(items, capacity)


def _places(counts: dict[int, int], plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Rows (first, each, size, sequence, offset): where the items from place ``first`` in the order by length go.

    ``each`` of them share a sequence, one behind the other from ``offset`` on.
    """
    sizes = sorted(counts)
    following = dict(zip(sizes, np.cumsum([0, *(counts[s] for s in sizes)]).tolist()))
    rows, sequence = [], 0
    for held, copies in plan:
        offset = 0
        for size, each in sorted(held.items(), reverse=True):
            rows.append((following[size], each, size, sequence, offset))
            following[size] += each * copies
            offset += each * size
        sequence += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
           capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where every piece of every document goes: ``token_pieces`` with sequence_id and offset.

    Every sequence is filled from 0 without gaps.  Rows that repeat an id are packed
    separately, those without one too, and an empty table gives no rows.
    """
    # stored first, as numbering looks at the rows twice
    pieces = stored(token_pieces(docs, tokenizer_path, id_col, text_col, capacity, end_id), "token-pieces")
    pieces = number_rows(pieces, ["length", "doc_id", "piece"], "place")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shipped = docs.sparkSession.sparkContext.broadcast(_places(counts, plan_sequences(counts, capacity)))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, each, size, sequence, offset = shipped.value.T
        for pdf in batches:
            at = pdf.pop("place").to_numpy() - 1
            row = np.searchsorted(first, at, "right") - 1
            nth = at - first[row]
            yield pdf.assign(sequence_id=sequence[row] + nth // each[row],
                             offset=offset[row] + nth % each[row] * size[row])

    return pieces.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")
