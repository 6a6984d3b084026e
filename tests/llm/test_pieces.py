import random
import struct

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from faultwatch.llm import queries
from faultwatch.llm.piece_model import read_vocabulary
from faultwatch.llm.pieces import decode_pieces, encode_pieces
from faultwatch.llm.trie import NOT_FOUND, ROOT, DoubleArrayTrie
from faultwatch.llm.unigram import UnigramCodec
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_from_texts
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(queries.resolve_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def codec(vocabulary):
    return UnigramCodec(vocabulary)


def serialize_unigram_model(vocabulary, normalizer=b"\x18\x01\x20\x00") -> bytes:
    """Serialize the vocabulary as a SentencePiece unigram model with byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([24, piece_type]),
        )
        for piece, score, piece_type in zip(
            vocabulary.pieces, vocabulary.scores, vocabulary.types
        )
    )
    return (
        b"".join(entries)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, normalizer)
    )


def to_binary_array(texts):
    return pa.array([text.encode() for text in texts], pa.binary())


@settings(deadline=None, database=None)
@given(
    st.sets(st.binary(min_size=1, max_size=4)),
    st.lists(st.binary(min_size=1, max_size=4)),
)
def test_trie_contains_exactly_the_inserted_keys(keys, other_keys):
    values = {key: index for index, key in enumerate(keys)}
    trie = DoubleArrayTrie.build(values)
    for key in [*keys, *other_keys]:
        state, exists = ROOT, True
        for byte in key:
            if exists:
                state, exists = trie.step(state, byte)
        assert (trie.value[state] if exists else NOT_FOUND) == values.get(
            key, NOT_FOUND
        )


def test_encoding_matches_sentencepiece(tmp_path, vocabulary, documents):
    (tmp_path / "unigram.model").write_bytes(serialize_unigram_model(vocabulary))
    codec = UnigramCodec(read_vocabulary(str(tmp_path / "unigram.model")))
    processor = sentencepiece.SentencePieceProcessor(
        model_file=str(tmp_path / "unigram.model")
    )
    long_word = "".join(
        random.Random(1).choices(["the", "re", "in", "tion", "a"], k=150)
    )
    sentences = [
        sentence for row in documents[:150] for sentence in row["text"].split(".")
    ]
    texts = [
        text
        for text in (*EDGE_CASE_TEXTS, long_word, *sentences)
        if text and "▁" not in text
    ]

    actual = codec.encode(to_binary_array(texts)).to_pylist()
    expected = processor.encode(texts, num_threads=1)
    # Ignore order: reordered pieces tie on score, and SentencePiece's rounding may pick either one.
    assert list(map(sorted, actual)) == list(map(sorted, expected))


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=5))
def test_codec_round_trips_arbitrary_text(codec, texts):
    assert codec.decode(codec.encode(to_binary_array(texts))) == to_binary_array(texts)


def test_documents_round_trip_through_encode_and_decode(spark, vocabulary, documents):
    texts = [
        *EDGE_CASE_TEXTS,
        "long text " * 300_000,
        *(row["text"] for row in documents),
    ]
    encoded_df = encode_pieces(
        create_docs_from_texts(spark, texts), vocabulary, verify=True, keep=["doc_id"]
    )
    decoded_df = decode_pieces(encoded_df, vocabulary, keep=["doc_id", "round_trips"])
    assert collect_sorted_rows(decoded_df) == [
        (i, True, text or "") for i, text in enumerate(texts)
    ]


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary):
    word_id = vocabulary.pieces.index("▁word")
    lead_byte_id = vocabulary.pieces.index("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, lead_byte_id],
        [word_id, None, -1, 10**6],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, piece_ids array<long>"
    )
    decoded = [
        text
        for _, text in collect_sorted_rows(
            decode_pieces(encoded_df, vocabulary, keep=["n"])
        )
    ]
    assert decoded == ["", "", "word word", "word�", "word" + " ⁇ " * 3]


def test_rejects_model_with_lossy_normalization(tmp_path, vocabulary):
    (tmp_path / "lossy.model").write_bytes(
        serialize_unigram_model(vocabulary, b"\x20\x01")
    )
    with pytest.raises(ValueError, match="normalises"):
        read_vocabulary(str(tmp_path / "lossy.model"))


def test_encoding_does_not_shuffle(spark, data_root):
    encoded_df = queries.piece_encoding(spark, str(data_root / "sf0.001"))
    assert "Exchange" not in get_executed_plan(encoded_df)
