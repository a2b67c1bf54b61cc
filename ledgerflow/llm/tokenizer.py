"""SentencePiece encoding and decoding for merge-type (BPE) models, by backtracking.

Merging always joins the best-scoring pair of neighbours. Its outcome is the only way to cut a text into
pieces in which every two neighbours, merged again on their own, come out as the same two pieces. The
encoder searches for that cut from left to right: it tries the longest piece that an Aho-Corasick automaton
finds at a position, then shorter ones, and steps back when none fits. A bitfield remembers the positions
that led nowhere, which keeps the search linear in the length of the text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ledgerflow.llm.corpus import select_texts
from ledgerflow.llm.tasks import Batches, map_batches, iter_text_slices
from ledgerflow.llm.words import get_string_buffers

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
MAX_CACHE_ENTRIES = 1 << 18
MAX_CACHED_LENGTH = 64
_ENCODED_SCHEMA = "doc_id bigint, token_ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary. Pieces are written with plain spaces in place of the model's space mark."""

    ids: dict[str, int]
    scores: dict[str, float]
    # For each piece that merging can produce, its longest proper prefix that merging can produce too.
    shorter: dict[str, str]
    byte_ids: dict[int, int]
    # What each id decodes to; nothing for control ids.
    surfaces: list[bytes]
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Read a model file, by default ``DEFAULT_MODEL`` in the folder that ``TOKENIZER_DIR`` names."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read_bytes())
        _validate_model(proto)
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id, entry in enumerate(proto.pieces):
            if entry.type == entry.NORMAL:
                piece = entry.piece.replace(SPACE_MARK, " ")
                ids[piece], scores[piece] = piece_id, entry.score
                surfaces.append(piece.encode())
            elif entry.type == entry.BYTE:
                byte = int(entry.piece.strip("<>"), 16)
                byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]))
            else:
                surfaces.append(
                    proto.trainer_spec.unk_surface.encode()
                    if entry.type == entry.UNKNOWN
                    else b""
                )
        reachable = {
            piece
            for piece in ids
            if len(piece) > 1 and bpe_merge(piece, scores) == [piece]
        }
        shorter = {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in reachable
                ),
                piece[0],
            )
            for piece in reachable
        }
        return cls(
            ids,
            scores,
            shorter,
            byte_ids,
            surfaces,
            " " if proto.normalizer_spec.add_dummy_prefix else "",
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """One row per document: ``doc_id`` and the ``token_ids`` of its whole text, without begin or end ids.

    A null or empty text has no ids. Characters outside the vocabulary become the ids of their bytes, and
    of equally good merges the leftmost wins. Rows are encoded one by one, so null and repeated ids pass through.
    Texts of any length are read whole, other columns are ignored, and an empty table gives no rows.
    """
    return map_batches(
        select_texts(docs), partial(_encode_batches, model), _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Each row's ``doc_id`` and ``token_ids`` with the ``text`` that they spell.

    A null list is empty, null ids and control ids spell nothing, and a byte that belongs to no character
    becomes U+FFFD. The text is null if an id lies outside the vocabulary.
    """
    token_ids = F.coalesce("token_ids", F.array()).cast("array<int>").alias("token_ids")
    rows = encoded.select(F.col("doc_id").cast("bigint"), token_ids)
    return map_batches(rows, partial(_decode_batches, model), _DECODED_SCHEMA)


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``decode`` of ``encode`` in one pass, which shows the text that a model trained on the ids would see."""
    return map_batches(
        select_texts(docs),
        lambda texts: _decode_batches(model, _encode_batches(model, texts)),
        _DECODED_SCHEMA,
    )


def bpe_merge(text: str, scores: dict[str, float]) -> list[str]:
    """Cut a short text by the definition: join the best pair of neighbours until no pair is a piece."""
    symbols = list(text)
    while len(symbols) > 1:
        gains = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        best = max(gains)
        if best == -math.inf:
            break
        at = gains.index(best)
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return symbols


class Encoder:
    """Encodes texts in one task, remembering the words that it met last."""

    def __init__(self, model: PieceModel):
        self._prefix = model.prefix
        # Words can be encoded apart unless some piece reaches from one word into the next.
        self._by_word = not any(" " in piece.lstrip(" ") for piece in model.ids)
        self._search = Backtracker(model).packed_ids
        self._cached_search = lru_cache(MAX_CACHE_ENTRIES)(self._search)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments, per_text = self._segments(texts)
        distinct = segments.dictionary_encode()
        packed = [
            (
                self._cached_search(segment)
                if len(segment) <= MAX_CACHED_LENGTH
                else self._search(segment)
            )
            for segment in distinct.dictionary.to_numpy(zero_copy_only=False)
        ]
        offsets, ids = get_string_buffers(
            pa.array(packed, pa.binary()).take(distinct.indices)
        )
        return pa.ListArray.from_arrays(offsets[per_text] // 4, ids.view(np.int32))

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The normalised texts cut before each run of spaces, and the index of each text's first segment."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, SPACE_MARK, " "), 0, 0, self._prefix
        )
        offsets, data = get_string_buffers(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_cut = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_cut[1:-1] = is_space[1:] & ~is_space[:-1] & self._by_word
        is_cut[offsets] = True
        cuts = np.flatnonzero(is_cut).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
        )
        return segments, np.searchsorted(cuts, offsets)


class Backtracker:
    """Finds the one cut of a segment in which all neighbouring pieces are compatible."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._compatible = lru_cache(MAX_CACHE_ENTRIES)(
            partial(_are_compatible, model.scores)
        )
        self._automaton = ahocorasick.Automaton()
        for piece in model.shorter:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()

    def packed_ids(self, segment: str) -> bytes:
        """The segment's ids as 32-bit integers."""
        known, ids = self._model.ids, array("i")
        for piece in self._cut(segment):
            if piece in known:
                ids.append(known[piece])
            else:
                ids.extend(self._model.byte_ids[byte] for byte in piece.encode())
        return ids.tobytes()

    def _cut(self, segment: str) -> list[str]:
        longest = list(segment)
        for last, (reach, piece) in self._automaton.iter(segment):
            longest[last - reach] = piece
        compatible = self._compatible
        shorter = self._model.shorter
        failed = bytearray(len(segment) // 8 + 1)
        pieces, position, piece = [], 0, longest[0]
        while True:
            end = position + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (
                not pieces or compatible(pieces[-1], piece)
            ):
                pieces.append(piece)
                if end == len(segment):
                    return pieces
                position, piece = end, longest[end]
            elif len(piece) > 1:
                piece = shorter[piece]
            else:
                failed[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)


class Decoder:
    def __init__(self, model: PieceModel):
        self._surfaces = np.array(model.surfaces, object)
        self._is_control = np.array([not surface for surface in model.surfaces])
        self._prefixed = {
            piece_id
            for piece, piece_id in model.ids.items()
            if piece[0] == model.prefix
        }

    def decode(self, ids: np.ndarray) -> str | None:
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            return None
        controls = self._is_control[ids]
        # A control id ends a run of bytes, even in the middle of a character.
        text = "".join(
            self._spell(run) for run in np.split(ids, np.flatnonzero(controls))
        )
        return text[1:] if text and ids[controls.argmin()] in self._prefixed else text

    def _spell(self, ids: np.ndarray) -> str:
        spelled = b"".join(self._surfaces[ids].tolist())
        try:
            return spelled.decode()
        except UnicodeDecodeError:
            return re.sub(
                r"[\udc80-\udcff]", "�", spelled.decode(errors="surrogateescape")
            )


def _are_compatible(scores: dict[str, float], left: str, right: str) -> bool:
    return bpe_merge(left + right, scores) == [left, right]


def _encode_batches(model: PieceModel, batches: Batches) -> Batches:
    encoder = Encoder(model)
    for batch in batches:
        for bounds in iter_text_slices(batch["text"]):
            rows = batch.slice(*bounds)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "token_ids": encoder.encode(rows["text"])}
            )


def _decode_batches(model: PieceModel, batches: Batches) -> Batches:
    decoder = Decoder(model)
    for batch in batches:
        texts = [
            decoder.decode(ids.values.drop_null().to_numpy())
            for ids in batch["token_ids"]
        ]
        yield batch.append_column("text", pa.array(texts, pa.string()))


def _validate_model(proto: sentencepiece_model_pb2.ModelProto) -> None:
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    unsupported = {
        "is not of the merge type": trainer.model_type != trainer.BPE,
        "has no byte fallback": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap
        or proto.denormalizer_spec.precompiled_charsmap,
        "drops or moves spaces": normalizer.remove_extra_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "has user-defined or unused pieces": any(
            p.type in (p.USER_DEFINED, p.UNUSED) for p in proto.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(
            f"Cannot encode exactly with a model that {' and '.join(reasons)}."
        )
