"""SentencePiece encoding and decoding with vectorised BPE merges.

The distinct words in a batch of texts are stored in one flat symbol array. Each round merges the
leftmost lowest-rank pair of every word at once, then compacts the array, removing words with no
mergeable pairs. Token IDs match the sentencepiece library, which is not required at runtime.
"""

from __future__ import annotations

import heapq
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from batchgate.llm.arrays import to_list_array, sizes_to_offsets, segment_sum
from batchgate.llm.piece_model import NO_PIECE, SPACE_MARK, PieceModel
from batchgate.llm.tasks import (
    SLICE_BYTES,
    Batches,
    select_id_and_text,
    map_batches,
    map_texts,
    slice_batch,
)
from batchgate.llm.texts import TextBuffer

# Merging in rounds is O(n^2) for a word of n symbols, so longer words use a heap instead.
LONG_WORD_THRESHOLD = 512


def _merge_in_rounds(
    model: PieceModel, symbols: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each fully merged symbol at the index of its first character, with ``NO_PIECE`` elsewhere."""
    result = np.full(len(symbols), NO_PIECE, np.int32)
    positions = np.arange(len(symbols), dtype=np.int32)
    starts = sizes_to_offsets(sizes)[:-1]
    priorities = model.ranks << 32
    merged = model.merged(symbols, np.roll(symbols, -1))
    merged[starts + sizes - 1] = NO_PIECE
    while len(sizes):
        best = np.minimum.reduceat(priorities[merged] + np.arange(len(merged)), starts)
        can_merge = best < priorities[NO_PIECE]
        is_active = np.repeat(can_merge, sizes)
        done = np.flatnonzero(~is_active)
        result[positions[done]] = symbols[done]

        left = best[can_merge] & 0xFFFFFFFF
        symbols[left], merged[left], is_active[left + 1] = merged[left], NO_PIECE, False
        merge_offsets = left - starts[can_merge]
        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        merged = merged[active]
        positions = positions[active]
        sizes = sizes[can_merge] - 1

        starts = sizes_to_offsets(sizes)[:-1]
        merge_indices = starts + merge_offsets
        changed = np.concatenate(
            [
                merge_indices[merge_offsets > 0] - 1,
                merge_indices[merge_offsets < sizes - 1],
            ]
        )
        merged[changed] = model.merged(symbols[changed], symbols[changed + 1])
    return result


def _merge_long_word(model: PieceModel, word: np.ndarray) -> list[int]:
    """Merge a single word in O(n log n) using a heap, with the same result as ``_merge_in_rounds``."""
    symbols, end = word.tolist(), len(word)
    next_index = list(range(1, end + 1))
    prev_index = list(range(-1, end))
    heap: list[tuple[int, int, int]] = []

    def get_merged_piece(left: int) -> int | None:
        if left < 0 or symbols[left] == NO_PIECE or next_index[left] == end:
            return None
        return model.pairs.get(symbols[left] << 32 | symbols[next_index[left]])

    def push_candidate(left: int) -> None:
        if (piece := get_merged_piece(left)) is not None:
            heapq.heappush(heap, (int(model.ranks[piece]), left, piece))

    for left in range(end):
        push_candidate(left)
    while heap:
        _, left, piece = heapq.heappop(heap)
        if get_merged_piece(left) == piece:
            right = next_index[left]
            symbols[left], symbols[right] = piece, NO_PIECE
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    chars = TextBuffer.of(words).data.tobytes().decode()
    code_points = np.frombuffer(chars.encode("utf-32-le"), np.int32)
    word_sizes = pc.utf8_length(words.view(pa.large_string())).to_numpy()
    is_boundary = model.stands_alone(code_points)
    is_boundary |= np.roll(is_boundary, 1)
    is_boundary[sizes_to_offsets(word_sizes)[:-1]] = True
    starts = np.flatnonzero(is_boundary)
    sizes = np.diff(starts, append=len(is_boundary))

    symbols = model.symbols_of(code_points)
    is_long = sizes > LONG_WORD_THRESHOLD
    in_short_word = np.repeat(~is_long, sizes)
    symbols[in_short_word] = _merge_in_rounds(
        model, symbols[in_short_word], sizes[~is_long]
    )
    for start, end in zip(starts[is_long], (starts + sizes)[is_long]):
        symbols[start:end] = _merge_long_word(model, symbols[start:end])

    # Byte fallback: encode out-of-vocabulary characters as one piece per UTF-8 byte.
    is_unknown = symbols >= model.size
    counts = (symbols != NO_PIECE).astype(np.int64)
    counts[is_unknown] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
    )
    ids = np.repeat(symbols, counts)
    fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
    ids[ids >= model.size] = model.byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
    return to_list_array(ids, segment_sum(counts, word_sizes))


def encode_array(model: PieceModel, column: pa.Array) -> pa.ListArray:
    """Encode each string as token IDs. A word includes its leading spaces and ends at the next space."""
    texts = TextBuffer.of(pc.replace_substring(column, SPACE_MARK, " "))
    is_nonempty = np.diff(texts.offsets) > 0
    data = np.insert(texts.data, texts.offsets[:-1][is_nonempty], ord(" "))
    text_offsets = texts.offsets + sizes_to_offsets(is_nonempty)
    is_space = data == ord(" ")
    is_word_start = np.append(is_space & ~np.roll(is_space, 1), True)
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)

    words = TextBuffer(data, word_offsets).to_arrow().dictionary_encode()
    encoded = _encode_words(model, words.dictionary).take(words.indices)
    id_offsets = encoded.offsets.take(np.searchsorted(word_offsets, text_offsets))
    return pa.ListArray.from_arrays(id_offsets, encoded.values)


def decode_array(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token IDs to text."""
    ids = id_lists.flatten().fill_null(NO_PIECE).to_numpy()
    if len(ids) and not 0 <= ids.min() <= ids.max() < model.size:
        raise ValueError(f"Ids must be from 0 to {model.size - 1}")
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    pieces = TextBuffer.of(model.surfaces.take(ids))

    # Strip the dummy prefix space added during encoding from the first non-control piece.
    non_control_indices = np.append(np.flatnonzero(~model.is_control[ids]), len(ids))
    first_indices = non_control_indices[
        np.searchsorted(non_control_indices, offsets[:-1])
    ]
    has_prefix = first_indices < offsets[1:]
    has_prefix[has_prefix] = model.opens_word[ids[first_indices[has_prefix]]]
    data = np.delete(pieces.data, pieces.offsets[first_indices[has_prefix]])
    joined = TextBuffer(
        data, pieces.offsets[offsets] - sizes_to_offsets(has_prefix)
    ).to_arrow()
    try:
        return joined.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in joined.to_pylist())
        return pa.array(
            [re.sub("[\udc80-\udcff]", "�", text) for text in escaped], pa.string()
        )


def encode_documents(
    documents: DataFrame, model: PieceModel, round_trip: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, without BOS or EOS tokens.

    Null or empty text yields an empty list. ``round_trip`` also decodes the IDs into a ``decoded`` column.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = encode_array(broadcast_model.value, batch["text"])
        decoded = (
            {"decoded": decode_array(broadcast_model.value, ids)} if round_trip else {}
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (", decoded string" if round_trip else "")
    return map_texts(select_id_and_text(documents), encode, schema)


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``. A null list yields empty text.

    Control tokens are skipped, invalid UTF-8 bytes become U+FFFD, and out-of-range IDs raise an error.
    """
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in slice_batch(batch, batch["ids"].value_lengths(), SLICE_BYTES):
                texts = decode_array(broadcast_model.value, chunk["ids"])
                yield pa.record_batch({"doc_id": chunk["doc_id"], "text": texts})

    typed_df = encoded_df.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "CAST(ids AS ARRAY<INT>) AS ids"
    )
    return map_batches(typed_df, decode, "doc_id long, text string")
