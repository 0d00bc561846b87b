"""Tests for encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from batchgate.llm import queries
from batchgate.llm.piece_codec import (
    decode_array,
    decode_documents,
    encode_array,
    encode_documents,
)
from batchgate.llm.piece_model import PieceModel
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def model(model_file) -> PieceModel:
    return PieceModel.load(model_file)


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


def test_matches_sentencepiece_on_random_pieces_whitespace_and_rare_characters(
    model, library
):
    rng = random.Random(0)
    pieces = [library.id_to_piece(token_id) for token_id in range(32_000)]
    edge_case_chars = [
        " ",
        " ",
        "▁",
        "\n",
        "\t",
        "a",
        "a",
        "=",
        "-",
        "🙂",
        "\x00",
        "\U0010ffff",
        "é",
        "é",
        "1",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(40)))
        for alphabet in (pieces, edge_case_chars)
        for _ in range(2_000)
    ]
    texts += [
        pattern * count
        for pattern in (" ", "a", "ab", "-", " a")
        for count in (*range(40), 511, 513, 20_001)
    ]
    texts.append(prose(rng, 20_000).replace(" ", "").replace("\n", ""))
    ids = encode_array(model, pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert decode_array(model, ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


def test_decodes_non_canonical_sequences_and_rejects_out_of_range_ids(model, library):
    id_sequences = [
        [1, 264, 2],
        [0, 264],
        [1],
        [],
        [35, 264],
        [230, 264],
        [233, 154],
        [258, 258],
        [28705, 28705, 264],
    ]
    assert decode_array(model, pa.array(id_sequences)).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]
    with pytest.raises(ValueError, match="Ids must be"):
        decode_array(model, pa.array([[32_000]]))


def test_edge_case_rows_round_trip(spark, model, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "One"),
        (None, "no id"),
        (99, prose(random.Random(1), 900_000)),
    ]
    encoded_df = encode_documents(create_documents_df(spark, rows), model)
    assert Counter(
        (row.doc_id, tuple(row.ids)) for row in encoded_df.collect()
    ) == Counter((doc_id, tuple(library.encode(text or ""))) for doc_id, text in rows)
    decoded_df = decode_documents(
        encoded_df.union(spark.sql("SELECT 100, NULL")), model
    )
    assert Counter(map(tuple, decoded_df.collect())) == Counter(
        (doc_id, text or "") for doc_id, text in [*rows, (100, None)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_and_null_input(spark, model, rows):
    actual = encode_documents(
        create_documents_df(spark, rows), model, round_trip=True
    ).collect()
    assert sorted(map(tuple, actual)) == [(doc_id, [], "") for doc_id, _ in rows]


def test_rejects_non_bpe_model(model_file):
    unigram_trainer_spec = bytes([0x12, 2, 0x18, 1])
    with pytest.raises(ValueError, match="Only BPE"):
        PieceModel(model_file.read_bytes() + unigram_trainer_spec)


def test_query_digests_match_sentencepiece(spark, medium_export, library):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    table = pq.read_table(f"{medium_export}/documents.parquet").to_pydict()
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in zip(table["doc_id"], library.encode(table["text"]))
    ]
    assert sorted(
        map(tuple, queries.piece_round_trips(spark, medium_export).collect())
    ) == sorted(expected)
