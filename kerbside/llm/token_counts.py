"""Exact BPE token counts, using merges vectorised across pre-tokens (see ``pair_merging``).

The tokenizer library is only used for normalisation and pre-tokenisation. No shuffle is needed.
"""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kerbside.llm.encoders import BYTE_OF_SYMBOL, ByteLevelEncoder
from kerbside.llm.frames import stash_columns, once, restore_columns, chunked_arrow_udf
from kerbside.llm.pair_merging import END, BpeMerges
from kerbside.llm.piece_counts import SentencePieceCounter
from kerbside.llm.segments import SegmentCache, Segments, as_strings


def count_tokens(
    docs: DataFrame, tokenizer_path: str | Path, max_tokens: int = 2048
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > max_tokens``) for each text.

    A path ending in ``.model`` is loaded as a SentencePiece model, any other as a byte-level ``tokenizers`` definition.
    Special token strings follow each library: plain text for SentencePiece, a single token for ``tokenizers``.

    No BOS or EOS tokens are added and nothing is truncated.
    Null and empty texts have zero bytes and tokens, and invalid UTF-8 is tokenised as U+FFFD.
    Rows are counted independently, so ids, ties and duplicates have no effect. Memory use is proportional to text
    length. Other columns pass through, unless an output column of the same name replaces them.
    """
    if Path(tokenizer_path).suffix == ".model":
        counter = SentencePieceCounter(tokenizer_path)
        text = expr("concat(' ', nullif(text, ''))")
    else:
        counter = TokenCounter(tokenizer_path)
        text = col("text")
    cached_counter = SegmentCache(counter.count)

    def count_batch(texts: pa.Array) -> pa.Array:
        segments = Segments.of(texts)
        return pa.array(segments.total(cached_counter(segments.values).to_numpy()))

    with_counts = stash_columns(docs, text="string").withColumn(
        "n_tokens", once(chunked_arrow_udf(count_batch, "long")(text))
    )
    n_bytes = "bigint(coalesce(octet_length(text), 0))"
    return restore_columns(
        with_counts,
        docs,
        n_bytes=n_bytes,
        n_tokens="n_tokens",
        over_limit=f"n_tokens > {max_tokens}",
    )


class TokenCounter:
    """Counts tokens using the ``tokenizers`` definition at ``path``. Raises ``ValueError`` if it is unsupported."""

    def __init__(self, path: str | Path):
        definition = json.loads(Path(path).read_bytes())
        _check_supported(definition)
        tokenizer = ByteLevelEncoder(path).tokenizer
        model = definition["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

        added_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added_token = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")

        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        self._merges = BpeMerges(*merges.reshape(-1, 3).T)
        # Symbol-to-id lookup table: row 0 for symbols inside a pre-token, row 1 for its final symbol.
        self._alphabet = np.full((2, max(BYTE_OF_SYMBOL) + 1), END, np.int32)
        for row, suffix in zip(
            self._alphabet, ("", model.get("end_of_word_suffix") or "")
        ):
            row[list(BYTE_OF_SYMBOL)] = [
                vocab[chr(symbol) + suffix] for symbol in BYTE_OF_SYMBOL
            ]

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text in a binary array."""
        pre_tokens, offsets, added_token_counts = [], [0], []
        for text in as_strings(texts):
            spans = self._added_token.split(text)
            for span in spans:
                normalised = (
                    span
                    if self._normalizer is None
                    else self._normalizer.normalize_str(span)
                )
                pre_tokens += self._splitter.pre_tokenize_str(normalised)
            offsets.append(len(pre_tokens))
            added_token_counts.append(len(spans) - 1)
        code_units = np.frombuffer(
            "".join([f"{word}\0" for word, _ in pre_tokens]).encode("utf-16-le"), "<u2"
        )
        symbols = self._alphabet[
            (np.roll(code_units, -1) == 0).view(np.uint8), code_units
        ]
        cumulative_counts = np.concatenate(
            [[0], np.cumsum(self._merges.surviving_symbols(symbols))]
        )
        return pa.array(
            np.diff(cumulative_counts[offsets]) + np.array(added_token_counts, np.int64)
        )


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported_options = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in definition["added_tokens"]:
        unsupported_options += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if unsupported_options:
        raise ValueError(
            f"the tokenizer option {unsupported_options[0]} is not supported"
        )
