"""Encoding against the reference library, and exact round trips."""

import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as messages

from statline.llm import sentencepiece_codec
from statline.session import read_table

ODD = ["", " ", "  ", "a", " a", "a  b", "   lead", "trail   ", "\n\n\t x\r\n", "\x00", "naïve Ünïcode 梦 \U0001f600 執벨", "a" * 3000,
       " " * 37, "ab" * 500, "x = 1234567;  return  f(x)", "http://example.com/?q=1&b=2", "⁇ <s> </s> <0x0A>", "é"]


def unigram_model():
    """A small model with pieces and scores that the test makes up."""
    model = messages.ModelProto()
    model.trainer_spec.model_type = messages.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.name = "identity"
    kinds = messages.ModelProto.SentencePiece
    model.pieces.add(piece="<unk>", score=0, type=kinds.UNKNOWN)
    for b in range(256):
        model.pieces.add(piece=f"<0x{b:02X}>", score=0, type=kinds.BYTE)
    rng = random.Random(4)
    pieces = {"▁", *"abcdx", "▁a", "▁b"} | {"".join(rng.choice("abcd") for _ in range(rng.randrange(2, 6))) for _ in range(80)}
    for piece in sorted(pieces):
        model.pieces.add(piece=piece, score=-rng.uniform(1, 12))
    return model.SerializeToString()


def test_merging_model_gives_the_library_s_ids(spark, sf_tiny):
    model = sentencepiece_codec.read_model()
    codec, library = sentencepiece_codec.Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ODD + [r.text for r in read_table(spark, sf_tiny, "documents").limit(150).collect() if r.text]
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text), text[:80]
        assert codec.decode(ids) == text


def test_unigram_model_gives_a_path_as_good_as_the_library_s():
    """Paths of the same pieces in another order tie, so scores are compared."""
    model = unigram_model()
    codec, library = sentencepiece_codec.Codec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choice("aabbccdd xü") for _ in range(rng.randrange(1, 200)))
        found, wanted = (sum(codec.scores[i] for i in ids) for ids in (codec.encode(text), library.encode(text)))
        assert found == pytest.approx(wanted, abs=1e-3), text
        assert codec.decode(codec.encode(text).tolist()) == text


@pytest.mark.parametrize("text", ["▁", "a▁b ▁ ▁▁c", "▁ "])
def test_a_literal_blank_mark_survives(text):
    codec = sentencepiece_codec.Codec(sentencepiece_codec.read_model())
    assert codec.decode(codec.encode(text).tolist()) == text


def test_tables_round_trip(spark):
    model = sentencepiece_codec.read_model()
    rows = [(i, t) for i, t in enumerate([None, *ODD, *ODD])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model).collect()
    assert sorted((r.doc_id, r.text) for r in got if r.text is not None) == [r for r in rows if r[1] is not None]
    assert [r["ids"] for r in got if r.doc_id in (0, 1)] == [None, []]
    assert sentencepiece_codec.encode(docs.limit(0), model).count() == 0
