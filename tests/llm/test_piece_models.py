"""Encoding equals the sentencepiece library for small models that the tests put together."""

import itertools

import pytest

from workstar.llm import pieces

sentencepiece = pytest.importorskip("sentencepiece")
model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
PARTS = ["▁", "t", "h", "e", "a", "n", "i", "f", "1", "2", "th", "▁th", "▁the", "an", "▁an", "he", "in", "fi", "▁a", "nn",
         "the", "ea", "hen", "▁▁"]
TEXTS = ["", " ", "then an  inn", "  the thin then ", "the<x>then", "ab<x><x>the", "<x", "héhé ￥ 𝄞𝄞 the", "ﬁn ﬁﬁ ①② the", "t　h e",
         "éá", "\tthe\nthen\r\n", "ththththeaeannn", "ｔｈｅ　ｔｈｅｎ", "​the​", "<x> the <x>", "▁the", "the▁then\x00a"]


def save_model(path, kind, byte_fallback=False, user_defined=(), rule=None, collapse=True, prefix=True):
    model = model_pb2.ModelProto()
    if rule:
        made = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
        model.normalizer_spec.CopyFrom(model_pb2.ModelProto.FromString(made).normalizer_spec)
    for piece, of in [("<unk>", UNKNOWN), ("<s>", CONTROL), ("</s>", CONTROL), *((p, USER_DEFINED) for p in user_defined)]:
        model.pieces.add(piece=piece, type=of, score=0)
    if byte_fallback:
        for b in range(256):
            model.pieces.add(piece=f"<0x{b:02X}>", type=BYTE, score=0)
    for i, p in enumerate(PARTS):
        # halves and quarters add up without rounding
        score = -float(i) if kind == 2 else -(3 + i % 7 / 4 + 1 / len(p))
        model.pieces.add(piece=p, type=NORMAL, score=score if kind == 2 else round(score * 64) / 64)
    model.trainer_spec.model_type = kind
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = collapse
    model.normalizer_spec.add_dummy_prefix = prefix
    model.normalizer_spec.escape_whitespaces = True
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("kind", [1, 2], ids=["unigram", "byte-pair"])
@pytest.mark.parametrize("rule", [None, "nmt_nfkc"])
def test_pieces_equal_the_library(tmp_path, kind, rule):
    options = itertools.product([False, True], [(), ("<x>", "①", "<x><x>")], [False, True], [False, True])
    for i, (byte_fallback, user_defined, collapse, prefix) in enumerate(options):
        path = save_model(tmp_path / f"{i}.model", kind, byte_fallback, user_defined, rule, collapse, prefix)
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        encoder = pieces.Encoder(pieces.read_model(path))
        for text in TEXTS:
            want = library.encode(text)
            case = (text, byte_fallback, user_defined, collapse, prefix)
            assert encoder.encode(text).tolist() == want, case
            assert encoder.decode(want) == library.decode(want), case


def test_rewriting_rules_are_read_whole():
    made = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    table = model_pb2.ModelProto.FromString(made.serialized_model_proto()).normalizer_spec.precompiled_charsmap
    rules = pieces.rewriting_rules(table)
    assert rules["ﬁ"] == "fi" and rules["é"] == "é" and rules["\t"] == " " and len(rules) > 1000
    assert pieces.rewriting_rules(b"") == {}
