"""Count tokens for a SentencePiece BPE model with byte fallback.

These models have no merge list: any two adjacent tokens that concatenate to a piece can merge, highest score first.
Each split of a piece into two others therefore becomes a merge rule, ranked by that score. Text is passed to the
SentencePiece library only for normalisation.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from kerbside.llm.encoders import SentencePieceEncoder
from kerbside.llm.pair_merging import END, BpeMerges
from kerbside.llm.segments import as_strings

# Protobuf field numbers and enum values used in the model file.
_PIECES = 1
_TRAINER = 2
_KIND = 3
_BYTE_FALLBACK = 35
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE_MODEL_TYPE = 2
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_THRESHOLDS = [0x80, 0x800, 0x10000]


class SentencePieceCounter:
    """Token counter for the SentencePiece model at ``path``. Raises ``ValueError`` if the model is unsupported."""

    def __init__(self, path: str | Path):
        piece_ids = _get_mergeable_piece_ids(Path(path).read_bytes())
        self._processor = SentencePieceEncoder(path).processor
        vocab = dict(zip(self._processor.id_to_piece(piece_ids), piece_ids))
        chars = set("".join(vocab))
        if not chars <= vocab.keys():
            raise ValueError("every character of a piece must be a piece itself")

        merges, reachable = [], set(chars)
        for piece in sorted(vocab, key=len):
            for split in range(1, len(piece)):
                if piece[:split] in reachable and piece[split:] in reachable:
                    merges.append(
                        (vocab[piece[:split]], vocab[piece[split:]], vocab[piece])
                    )
                    reachable.add(piece)
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        _, ranks = np.unique(
            np.negative(self._processor.get_score(merged.tolist())), return_inverse=True
        )
        self._merges = BpeMerges(left, right, merged, ranks)

        # Lookup table from code point to piece id. The last entry covers all higher code points.
        self._alphabet = np.full(
            ord(max(chars)) + 2, self._processor.unk_id(), np.int32
        )
        self._alphabet[list(map(ord, chars))] = [vocab[char] for char in chars]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each binary text. Texts must start with the model's dummy prefix space."""
        normalised = [self._processor.normalize(text[1:]) for text in as_strings(texts)]
        ends = np.cumsum([len(text) for text in normalised], dtype=np.int64)
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), "<u4")
        symbols = self._alphabet.take(code_points, mode="clip")
        # An out-of-vocabulary character never merges and falls back to one token per UTF-8 byte.
        extra_bytes = np.searchsorted(_UTF8_WIDTH_THRESHOLDS, code_points, "right") * (
            symbols == self._processor.unk_id()
        )
        extra_tokens = np.diff(np.append(0, np.cumsum(extra_bytes))[ends], prepend=0)
        return pa.array(
            self._merges.surviving_symbols(np.insert(symbols, ends, END)) + extra_tokens
        )


def _get_mergeable_piece_ids(model: bytes) -> list[int]:
    """The ids that merging can give. The library tells neither the kind of a model nor its user-defined pieces."""
    trainer_spec = dict(
        _iter_protobuf_fields(dict(_iter_protobuf_fields(model)).get(_TRAINER, b""))
    )
    if trainer_spec.get(_KIND) != _BPE_MODEL_TYPE or not trainer_spec.get(
        _BYTE_FALLBACK
    ):
        raise ValueError(
            "only SentencePiece models of the kind BPE with byte fallback are supported"
        )
    piece_types = [
        dict(_iter_protobuf_fields(piece)).get(_KIND, _NORMAL)
        for field_number, piece in _iter_protobuf_fields(model)
        if field_number == _PIECES
    ]
    if _USER_DEFINED in piece_types or _UNUSED in piece_types:
        raise ValueError("user-defined and unused pieces are not supported")
    return [
        piece_id
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _NORMAL
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, start = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[start : start + size]
            offset = start + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    end = start + 1
    while message[end - 1] & 0x80:
        end += 1
    return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:end])), end
