"""Parity tests against the sentencepiece package, including models that use its NFKC map."""

from importlib.resources import files
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import element_at, lit
from sentencepiece import SentencePieceProcessor

from musterkit.llm import piece_model as spec
from musterkit.llm.piece_model import (
    PieceType,
    PieceModel,
    read_proto_fields,
    write_proto_fields,
)
from musterkit.llm.pieces import decode_pieces, encode_pieces, read_model
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import make_docs_df, generate_prose

TEXT_FRAGMENTS = [*"  \t\n\0▁\ufffdaAé12ﬁ①㍿😀𝐀日本\u3000\u200b\u0301¨"]
TEXT_FRAGMENTS += ["the", "ｶﾞ", "<s>", "<ﬁ>", "<0x41>", " " * 20]


def build_model_variant(variant):
    model = read_model()
    if "nfkc" in variant:
        character_map = (
            files("sentencepiece") / "package_data" / "nmt_nfkc.bin"
        ).read_bytes()
        normaliser_fields = {
            spec.CHARACTER_MAP: character_map,
            spec.REMOVES_EXTRA_SPACES: int("trimmed" in variant),
            spec.ADDS_PREFIX: int("bare" not in variant),
        }
        user_defined_piece = write_proto_fields(
            {spec.PIECE_TEXT: "<ﬁ>".encode(), spec.PIECE_KIND: PieceType.USER_DEFINED}
        )
        model += write_proto_fields(
            {
                spec.NORMALISER: write_proto_fields(normaliser_fields),
                spec.PIECES: user_defined_piece,
            }
        )
    if "unigram" in variant:
        model += write_proto_fields(
            {spec.TRAINER: write_proto_fields({spec.MODEL_TYPE: 1})}
        )
    if "no bytes" in variant:
        byte_fallback_field = 35
        fields = [
            write_proto_fields({n: v})
            for n, v in read_proto_fields(model)
            if b"<0x" not in v[:6]
        ]
        model = b"".join(fields) + write_proto_fields(
            {spec.TRAINER: write_proto_fields({byte_fallback_field: 0})}
        )
    return model


@pytest.fixture(
    scope="module", params=["plain", "nfkc trimmed", "nfkc bare", "no bytes", "unigram"]
)
def both(request):
    model = build_model_variant(request.param)
    return PieceModel(model), SentencePieceProcessor(model_proto=model)


def test_ids_and_byte_offsets_match_sentencepiece(both):
    tokenizer, reference = both
    rng = Random(1)
    for _ in range(2_000):
        source = "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))).encode()
        ids, offsets = (array.tolist() for array in tokenizer.encode(source))
        expected = reference.encode_as_offset_mapping(source)
        assert ids == expected["ids"], source
        assert list(zip(offsets, offsets[1:])) == expected["offsets"], source


def test_decoding_random_ids_matches_sentencepiece(both):
    tokenizer, reference = both
    rng = Random(2)
    space_ids = map(reference.piece_to_id, ["▁", "▁▁", "<0x20>"])
    id_pool = [0, 1, 2, *reference.encode("".join(TEXT_FRAGMENTS)), *space_ids]
    for _ in range(5_000):
        ids = rng.choices(id_pool, k=rng.randint(0, 6))
        assert tokenizer.decode(np.array(ids, int)) == reference.decode(ids), ids


def test_offsets_refer_to_unnormalised_text():
    source = "  ﬁne   ｃａｔ ".encode()
    _, offsets = PieceModel(build_model_variant("nfkc trimmed")).encode(source)
    assert [source[a:b].decode() for a, b in zip(offsets, offsets[1:])] == [
        "ﬁne",
        "   ｃａｔ",
    ]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    text = generate_prose(Random(3), 500)
    model = read_model()
    monkeypatch.setattr(spec, "REMEMBERED_CHARS", 50)
    expected = SentencePieceProcessor(model_proto=model).encode(text)
    assert PieceModel(model).encode(text.encode())[0].tolist() == expected


def test_edge_case_rows_round_trip(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, " é\n😀 "),
        (3, generate_prose(Random(4), 300_000)),
    ]
    docs_df = make_docs_df(spark, rows).withColumn("pieces", lit(0))
    model = read_model()
    decoded_df = decode_pieces(
        encode_pieces(docs_df, model).select("doc_id", "pieces.*"), model
    )
    expected = [
        (doc_id, text or "", len((text or "").encode())) for doc_id, text in rows
    ]
    assert_rows(
        decoded_df.select("doc_id", "decoded", element_at("offsets", -1)), expected
    )
    assert encode_pieces(docs_df.limit(0), model).collect() == []


def test_null_array_decodes_to_empty_string_and_unknown_id_raises(spark):
    model = read_model()
    assert (
        decode_pieces(make_df(spark, "ids array<int>", [None]), model).first().decoded
        == ""
    )
    with pytest.raises(ValueError, match="piece ids"):
        PieceModel(model).decode(np.array([32_000]))
