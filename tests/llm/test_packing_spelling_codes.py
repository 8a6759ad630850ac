"""Packing, spelling variants and vector codes on small made-up rows, held against plain statements of what they compute."""

import itertools
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from workstar.llm import packing, spelling, vector_codes

ODD_COLUMNS = ", word string, n long, node string, length string, place int, size string, lower string"
ODD_VALUES = ("x", 1, "y", "z", 2, "s", "l")


def docs(spark, texts):
    return spark.createDataFrame([(i, t, *ODD_VALUES) for i, t in texts], "doc_id long, text string" + ODD_COLUMNS)


def fewest_sequences(sizes, capacity):
    """The least number of sequences for a few items, by trying all ways."""
    best = [len(sizes)]

    def place(rest, rooms):
        if len(rooms) >= best[0]:
            return
        if not rest:
            best[0] = len(rooms)
            return
        for room in set(r for r in rooms if r >= rest[0]):
            left = rooms.copy()
            left.remove(room)
            place(rest[1:], [*left, room - rest[0]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(sizes, reverse=True), [])
    return best[0]


def test_fixed_sets_leave_an_optimal_packing():
    rng = np.random.default_rng(4)
    fixed_any = 0
    for _ in range(300):
        low = int(rng.integers(1, 12))
        sizes = rng.integers(low, 31, rng.integers(1, 9)).tolist()
        items = packing._Items(Counter(sizes))
        fixed = packing.fix_dominating(items, 30)
        left = [s for s, n in items.counts.items() for _ in range(n)]
        fixed_any += bool(fixed)
        assert all(sum(s * n for s, n in held.items()) <= 30 for held, _ in fixed)
        assert sum(n for _, n in fixed) + fewest_sequences(left, 30) == fewest_sequences(sizes, 30), sizes
    assert fixed_any > 250


def test_plans_hold_every_item_once_within_the_capacity():
    rng = np.random.default_rng(5)
    for top in (5, 40, 100):
        counts = Counter(rng.integers(1, top + 1, 2000).tolist())
        plan = packing.plan_sequences(dict(counts), 100)
        held = Counter()
        for sequence, copies in plan:
            assert sum(s * n for s, n in sequence.items()) <= 100
            held.update({s: n * copies for s, n in sequence.items()})
        assert held == counts
        least = max(sum(s * n for s, n in counts.items()) / 100, sum(n for s, n in counts.items() if s > 50))
        assert sum(copies for _, copies in plan) <= 1.02 * least + 1


def test_known_words_are_looked_up_and_not_gone_through(monkeypatch):
    class Known(dict):
        def keys(self):
            raise AssertionError("every known word was visited")

        __iter__ = items = values = keys

    monkeypatch.setattr(packing, "_KNOWN", Known({b"old": b"OLD"}))
    monkeypatch.setattr(packing, "_encode", lambda _, words: [w.upper() for w in words])
    assert list(packing.token_ids(None, ["a b a", None, "b c"])) == [b"ABA", b"", b"BC"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_words_encoded_together_have_the_ids_they_have_alone():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # made-up words, some with control characters, combining accents and the name of a special token
    odd = ["It's", "\u0301a", "a\x01b", "\x01", "<|endoftext|>", "x<|endoftext|>", "\u00a0", "12.5%", "\u1100\u1161"]
    for words in (odd, [w for w in odd if "\x01" not in w] * 60, ["\x01"], ["one"], []):
        alone = [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
        assert packing._encode(tokenizer, [w.encode() for w in words]) == alone


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_plain_words_go_straight_to_the_model():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = []

    class Watched:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **options):
            whole.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    # made-up words; the last ones are not plain
    words = ["Plain", "plain,***", "it'S", "don't!'ll", "a1B22", "\u00c9t\u00e9", "<|endoftext|>", "<|ENDOFTEXT|>", "\x7f", "\x1ca"]
    alone = [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert packing._encode(Watched(), [w.encode() for w in words]) == alone
    assert "\u00c9t\u00e9" in " ".join(whole) and "lain" not in " ".join(whole)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_packed_documents_fill_sequences_without_gaps(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(None, "no id"), (1, None), (2, ""), (3, "same words"), (4, "same words"), (4, "same words"),
             (5, "long " * 5000), (6, "Don't stop\x1c at́ <|endoftext|> É 你好 " * 3), (7, "x" * 3000)]
    texts += [(10 + i, "word " * (i * 37 % 90)) for i in range(60)]
    rows = packing.packed(docs(spark, texts), path, capacity=64).collect()
    whole = Tokenizer.from_file(path)
    want = Counter()
    for i, text in texts:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update((i, n, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes()))
                    for n, at in enumerate(range(0, len(ids), 64)))
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        held.sort()
        assert [at for at, _ in held] == [0, *itertools.accumulate(n for _, n in held)][:-1]
        assert sum(n for _, n in held) <= 64


def plain_variants(texts, shortest=7, least=2, noise=31, factor=10):
    counts = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in run)
            check = zlib.crc32(f"{i}:{word}".encode())
            if check % noise == 0:
                at = check % len(word)
                word = word[:at] + word[at + 1:]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(around[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= factor * n else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(around[w]), words.get(form[w])))
    return out


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    letters = list("abcÀé")
    base = ["".join(rng.choice(letters, n)) for n in (7, 7, 8, 9, 12)]
    texts = [(1, None), (2, ""), (3, "short words only"), (4, "Repeated " * 4000), (5, "repeate " * 300), (6, "repeatè " * 20)]
    for i in range(400):  # made-up misspellings of a few words
        word = list(rng.choice(base))
        for _ in range(rng.integers(0, 3)):
            at = rng.integers(0, len(word))
            word[at:at + rng.integers(0, 2)] = rng.choice(letters, rng.integers(0, 2)).tolist()
        texts.append((10 + i, "".join(word) + " 1-" + "".join(word).upper()))
    assert {tuple(r) for r in spelling.spelling_variants(docs(spark, texts)).collect()} == plain_variants(texts)


def test_very_long_words_have_neighbours_too(spark):
    scream, tail = "a" * 3000, "bcdefghij" * 5
    texts = [(0, f"{w} {w}") for w in (scream, scream + "a", scream + "aa", "b" + scream, tail, tail[:-1], tail[1:], tail[:39] + tail[40:],
                                       tail[:40], tail[:39], "x" + tail[1:40])]
    got = {tuple(r) for r in spelling.spelling_variants(docs(spark, texts), noise=10 ** 9).collect()}
    assert got == plain_variants(texts, noise=10 ** 9)


def plain_codes(rows, parts=8, entries=16, rounds=6):
    rows = sorted((i, np.floor(4096 * np.asarray(v, float)).astype(int), label) for i, v, label in rows)
    whole = np.array([v for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((whole[:, p, None] - books[p]) ** 2).sum(-1).argmin(1) for p in range(parts)], 1)

    for _ in range(rounds):
        of = nearest()
        for p, k in itertools.product(range(parts), range(books.shape[1])):
            own = whole[of[:, p] == k, p]
            if len(own):
                books[p, k] = own.sum(0) // len(own)
    of = nearest()
    errors = sum(((whole[:, p] - books[p][of[:, p]]) ** 2).sum(-1) for p in range(parts))
    total = defaultdict(int)
    for (_, _, label), e in zip(rows, errors):
        total[label] += int(e)
    digest = vector_codes.codebook_digest(books)
    return {(i, bytes(c.tolist()).hex(), int(e), total[label], digest) for (i, _, label), c, e in zip(rows, of, errors)}


@pytest.mark.parametrize("n, spread", [(600, 1.0), (600, 0.001), (9, 1.0)])
def test_vector_codes_equal_full_search(spark, n, spread):
    """A small spread gives many ties: equal components, equal distances and repeated codebook entries."""
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 16)) * spread
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * spread * 0.4).astype(np.float32).tolist(), [None, 1, 2][i % 3])
            for i in range(n)]
    odd = [(n, None, 1), (n + 1, [None] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [float("inf")] * 16, None)]
    table = spark.createDataFrame([(*r, *ODD_VALUES) for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int" + ODD_COLUMNS)
    got = {tuple(r) for r in vector_codes.compressed(table).collect()}
    assert got == plain_codes(rows)


def test_bounds_never_lose_the_nearest_entry():
    rng = np.random.default_rng(8)
    parts, entries = rng.integers(-50, 50, (500, 3)), rng.integers(-50, 50, (16, 3))
    bounds = vector_codes.Bounds.full_search(parts, entries, 4)
    for _ in range(12):
        before, entries = entries, entries + rng.integers(-4, 5, entries.shape)
        moves = np.sqrt(((entries - before) ** 2).sum(-1))
        bounds, _ = bounds.moved(parts, entries, moves)
        squares = ((parts[:, None] - entries) ** 2).sum(-1)
        assert (bounds.near[:, 0] == squares.argmin(1)).all()


def test_empty_tables_give_no_rows(spark):
    none = docs(spark, [])
    assert spelling.spelling_variants(none).count() == 0
    if "TOKENIZER_DIR" in os.environ:
        assert packing.packed(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compressed(vectors).count() == 0
