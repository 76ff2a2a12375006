from __future__ import annotations

import math
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm.jobs import PIECE_MODEL
from wearline.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from wearline.llm.token_ids import get_tokenizer_path
from wearline.session import create_small_df

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def proto() -> bytes:
    return get_tokenizer_path(PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def model(proto) -> PieceModel:
    return PieceModel(proto)


@pytest.fixture(scope="module")
def library(proto) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=proto)


def build_model_proto(scores: dict[str, float], model_type: int) -> bytes:
    """Serialize a model with the given pieces that has no byte fallback and collapses repeated spaces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(token: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, token.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )

    pieces = serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(token, score, 1) for token, score in scores.items()
    )
    return pieces + encode_field(2, bytes([3 << 3, model_type]))


@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize("model_type", [UNIGRAM, BPE], ids=["unigram", "bpe"])
def test_random_model_encoding_and_decoding_match_sentencepiece(model_type, seed):
    rng = random.Random(seed)
    vocabulary = {"▁", "a", "b"} | {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=n % 4 + 2))
        for n in range(60)
    }
    # Integer scores produce many ties between segmentations and between merges.
    proto = build_model_proto(
        {token: -rng.randint(1, 9) for token in sorted(vocabulary)}, model_type
    )
    texts = ["".join(rng.choices("aaabbbcc  é", k=n % 40)) for n in range(400)]
    texts += [
        "".join(rng.choices("abc", k=length)) for length in [40_000, *[100] * 20]
    ] + ["a" * 999, "abc" * 333]
    model = PieceModel(proto)
    library = SentencePieceProcessor(model_proto=proto)
    assert model.encode(texts).to_pylist() == library.encode(texts)
    assert model.decode(model.encode(texts)) == [
        library.decode(ids) for ids in library.encode(texts)
    ]


def test_unigram_model_finds_highest_scoring_segmentation(proto):
    # The last value of a protobuf field wins, so appending a model type overrides the one in the file.
    proto += bytes([2 << 3 | 2, 2, 3 << 3, UNIGRAM])
    model = PieceModel(proto)
    library = SentencePieceProcessor(model_proto=proto)
    for text in [
        "The quick brown fox, internationally.",
        generate_text(0, 30, "bb"),
        generate_text(1, 30, "cc"),
    ]:
        normalized, best_scores = library.normalize(text), [0.0]
        for end in range(1, len(normalized) + 1):
            candidates = [
                (start, library.piece_to_id(normalized[start:end]))
                for start in range(end)
            ]
            best_scores.append(
                max(
                    (
                        best_scores[start] + library.get_score(piece_id)
                        for start, piece_id in candidates
                        if piece_id
                    ),
                    default=-math.inf,
                )
            )
        assert (
            sum(library.get_score(model.encode([text])[0].as_py())) == best_scores[-1]
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(" ▁\nthe<s>") | st.characters(codec="utf-8")),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(texts)) == texts


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("  \nthein=-<s>")
            | st.characters(codec="utf-8", exclude_characters="▁")
        )
    )
)
def test_arbitrary_text_ids_match_sentencepiece(library, model, texts):
    texts = [*texts, "The quick brown fox, internationally."]
    assert model.encode(texts).to_pylist() == library.encode(texts)


def test_ids_for_prose_and_long_character_runs_match_sentencepiece(library, model):
    random_letters = "".join(random.Random(0).choices("etaoinsr", k=50_000))
    texts = [
        generate_text(0, 5000, "bb"),
        generate_text(1, 5000, "cc"),
        random_letters,
        "a" * 200_001,
        " " * 40_003,
        "=-" * 9000,
    ]
    assert model.encode(texts).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip_on_spark(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        " " * 5000,
        "in" * 2000,
        generate_text(0, 500_000),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "x")]), "piece_ids"
    )
    decoded_df = decode_pieces(encode_pieces(docs, model), model, text="decoded")
    rows = decoded_df.selectExpr(
        "* EXCEPT (text, decoded, piece_ids)",
        "decoded <=> text AS same",
        "size(piece_ids) n",
    )
    rows = rows.collect()
    assert_conflicting_columns_preserved(rows)
    assert [row.same for row in rows] == [True] * (len(texts) + 1)
    assert {row.doc_id: row.n for row in rows if not row.n} == {0: None, 1: 0}
    assert encode_pieces(make_documents_df(spark, []), model).collect() == []


def test_decode_skips_control_ids_and_maps_invalid_ids_to_unknown_token(spark, model):
    piece_ids_df = create_small_df(
        spark, [([1, 272, 2],), ([272, None, 99_999],)], "piece_ids array<int>"
    )
    assert [row.text for row in decode_pieces(piece_ids_df, model).collect()] == [
        "the",
        "the ⁇  ⁇ ",
    ]
