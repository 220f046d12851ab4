"""Load public tokenizers from local files. They are serialised with the tasks, so only the driver needs the files."""

import os
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbside.llm.segments import Segments, as_strings, may_end_in_space

# Byte-level vocabularies map these bytes to themselves, and the remaining bytes, in order, to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
BYTE_OF_SYMBOL = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
    enumerate(_OTHER_BYTES, 0x100)
)

_SPACE_MARK = "▁"
# The tokenizer libraries have a high per-text overhead, so this many segments are concatenated into one input.
_SEGMENTS_PER_RUN = 32
_PROBE_TEXT = " It's 12 o'clock ,  or 3.45 in the É ;\n\n we   end \t here. "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder(ABC):
    """A tokenizer that encodes a text's ``Segments`` independently. ``spellings`` maps each token id to its bytes."""

    def __init__(self, spellings: list[bytes]):
        self.spellings = pa.array(spellings, pa.large_binary())
        segment_ids = self.ids_of(
            as_strings(Segments.of(pa.array([_PROBE_TEXT])).values)
        )
        if np.diff(Segments.of(self.spellings).offsets).max() > 1 or self.ids_of(
            [_PROBE_TEXT]
        ) != [sum(segment_ids, [])]:
            raise ValueError(
                "tokenizers whose tokens depend on the neighbouring words are not supported"
            )

    @staticmethod
    def load(path: str | Path) -> "Encoder":
        """Load a ``.model`` file as a SentencePiece model, and any other as a byte-level ``tokenizers`` definition."""
        return (
            SentencePieceEncoder if Path(path).suffix == ".model" else ByteLevelEncoder
        )(path)

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.spellings).to_numpy()

    def encode(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of each space-prefixed segment, or null if they do not round-trip to its bytes."""
        ids = self._encode_in_runs(segments, _SEGMENTS_PER_RUN)
        indices = np.arange(len(segments))
        # One segment that fails to round-trip invalidates its whole run, so retry that run's segments individually.
        failed = np.flatnonzero(ids.is_null())
        indices[failed] = len(ids) + np.arange(len(failed))
        return pa.concat_arrays(
            [ids, self._encode_in_runs(segments.take(failed), 1)]
        ).take(indices)

    @abstractmethod
    def ids_of(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each space-prefixed text, treating special-token strings as plain text."""

    def _encode_in_runs(self, segments: pa.Array, max_run_size: int) -> pa.ListArray:
        is_run_start = (np.arange(len(segments)) % max_run_size == 0) | np.roll(
            may_end_in_space(segments), 1
        )
        run_offsets = np.append(np.flatnonzero(is_run_start), len(segments))
        runs = _concat_by_offsets(run_offsets, segments)
        ids = pa.array(self.ids_of(as_strings(runs)), pa.list_(pa.int32()))
        round_trips = pc.equal(
            _concat_by_offsets(ids.offsets, self.spellings.take(ids.values)), runs
        )

        tokens = ids.filter(round_trips).flatten()
        is_valid = np.repeat(
            round_trips.to_numpy(zero_copy_only=False), np.diff(run_offsets)
        )
        segment_ends = np.cumsum(pc.binary_length(segments).to_numpy() * is_valid)
        offsets = np.searchsorted(
            np.cumsum(self.lengths[tokens]), np.append(0, segment_ends), side="right"
        )
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), tokens, mask=pa.array(~is_valid)
        )


class ByteLevelEncoder(Encoder):
    """An encoder for a ``tokenizers`` definition whose vocabulary uses the byte-level alphabet."""

    def __init__(self, path: str | Path):
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        if len(id_to_token) < len(vocabulary):
            raise ValueError("every token must have an id of its own")
        tokens = (
            id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 1)
        )
        super().__init__(
            [
                token.translate(BYTE_OF_SYMBOL).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        # Disable parallelism because a task has one core. Set encode_special_tokens here because pickling drops it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer.encode_special_tokens = True
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class SentencePieceEncoder(Encoder):
    """An encoder for a SentencePiece model that automatically prepends a space to every text."""

    def __init__(self, path: str | Path):
        self.processor = SentencePieceProcessor(model_file=str(path))
        super().__init__(
            [
                self._spelling(token_id)
                for token_id in range(self.processor.get_piece_size())
            ]
        )

    def ids_of(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode([text[1:] for text in texts], num_threads=1)

    def _spelling(self, token_id: int) -> bytes:
        piece = self.processor.id_to_piece(token_id)
        if self.processor.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(_SPACE_MARK, " ").encode()


def _concat_by_offsets(
    offsets: np.ndarray | pa.Array, values: pa.LargeBinaryArray
) -> pa.LargeBinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
        pa.scalar(b"", values.type),
    )
