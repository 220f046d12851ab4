"""Score texts with a neural language model trained on the corpus itself.

The log-bilinear network predicts *symbols* (word classes). The most frequent words each get a dedicated symbol, and
all others are bucketed by spelling. Within a symbol, word probabilities use add-one smoothing, with one extra
pseudocount reserved for unseen words, so the probabilities of all words sum to one.

Word counts cover the whole training corpus and are stored in a DataFrame. Tasks hold only the counts of a bounded
number of common words; rare word counts come from a join. A word that was rare in training but is a hot key in the
scored texts is treated as common for those texts to avoid join skew. Words are identified by 64-bit hashes.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, rand

from kerbside.llm.frames import (
    stash_columns,
    iter_chunks,
    once,
    restore_columns,
    row_key,
    materialise_and_clean_shuffle,
    get_shuffle_partitions,
    struct_array,
    chunked_arrow_udf,
    select_and_cast,
)
from kerbside.llm.log_bilinear import BOUNDARY, LogBilinear, trigrams
from kerbside.llm.words import Words, mix64
from kerbside.scale.grouped import fits_in_one_task, max_group_rows
from kerbside.scale.joins import BROADCAST_KEYS

_END_TOKEN = 0
_LEARNING_RATE = 0.15
_COUNT_BATCH_TOKENS = 2_000_000
_FINAL_PUNCTUATION = np.array(
    [byte if chr(byte) in string.punctuation else 0 for byte in range(256)], np.uint64
)
# Network replicas are summed in fixed point with these units, so the result does not depend on aggregation order.
_UNITS = {"parameter": 2.0**-24, "square": 2.0**-8}
_SCORE_SUMS_SCHEMA = "n_tokens long, n_rare long, n_common_known long, log_counts double, log_symbols double"


@dataclass(frozen=True)
class VocabularySizes:
    """Symbol counts: ``words`` for the end token and most frequent words, ``spellings`` for bucketing all others.

    Exact normalisation needs four bytes per pair of symbols in each task: 17 MB by default, 268 MB at most.
    """

    words: int = 1536
    spellings: int = 512

    def __post_init__(self):
        if min(self.words, self.spellings) < 1 or self.words + self.spellings > 8192:
            raise ValueError(f"out of range: {self}")


@dataclass(frozen=True)
class Tokens:
    """ASCII-lowercased word tokens for a batch of texts, with an end token appended to each text."""

    hashes: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, sizes: VocabularySizes) -> "Tokens":
        """Tokenise ``texts``. A word's spelling symbol is a hash of its first two bytes and trailing punctuation."""
        words = Words.of(pc.ascii_lower(texts))
        first = words.data[words.starts]
        second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
        features = (
            _FINAL_PUNCTUATION[words.data[words.ends - 1]] << 16
            | first.astype(np.uint64) << 8
            | second
        )
        spellings = (sizes.words + mix64(features) % sizes.spellings).astype(np.int16)
        return cls(
            np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_TOKEN),
            np.insert(spellings, words.offsets[1:], BOUNDARY),
            words.offsets + np.arange(len(texts) + 1),
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


@dataclass(frozen=True)
class CommonWords:
    """Token count lookup: the end token, then words by descending count. Top entries use their index as their symbol.

    The last ``guests`` entries are included only for count lookups and keep their spelling symbols.
    """

    tokens: pd.Index
    counts: np.ndarray
    sizes: VocabularySizes
    guests: int = 0

    def with_guests(self, extra_counts: dict[int, int]) -> "CommonWords":
        """Return a copy with the given tokens and counts appended."""
        tokens = np.append(self.tokens, list(extra_counts))
        counts = np.append(self.counts, list(extra_counts.values()))
        return replace(
            self,
            tokens=pd.Index(tokens),
            counts=counts,
            guests=self.guests + len(extra_counts),
        )

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's index (-1 for rare tokens) and symbol."""
        indices = self.tokens.get_indexer(tokens.hashes)
        n_word_symbols = min(self.sizes.words, len(self.tokens) - self.guests)
        return indices, np.where(
            (indices >= 0) & (indices < n_word_symbols), indices, tokens.spellings
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shares`` holds the sum of the smoothed word counts for each symbol."""

    network: LogBilinear
    common: CommonWords
    rare: DataFrame
    shares: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of the whole text, and its per-token ``perplexity``.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, the log10 probability under
        a unigram baseline with add-one smoothing. A null or empty text is scored as just the end token. Texts are
        never truncated, empty input gives empty output, and added columns overwrite existing ones of the same name.
        """
        keyed_docs = stash_columns(docs, doc_id="long", text="string").withColumn(
            "row", row_key()
        )
        common = self._common_in(select_and_cast(docs, text="string"))
        rare_counts = keyed_docs.select("row", _explode_rare_tokens(common)).join(
            self.rare.hint("shuffle_hash"), "token", "left"
        )
        # Use means rather than sums so that duplicate rows do not change the result.
        rare_means = rare_counts.groupBy("row").agg(
            expr("avg(log10(coalesce(count, 0) + 1)) AS rare_log_count"),
            expr("avg(nvl2(count, 1, 0)) AS rare_known"),
        )
        compute_sums = partial(
            _compute_score_sums,
            self.network,
            self.network.log_normalisers(),
            common,
            self.shares,
        )
        with_sums = keyed_docs.withColumn(
            "sums", once(chunked_arrow_udf(compute_sums, _SCORE_SUMS_SCHEMA)("text"))
        ).select("*", "sums.*")

        n_known_expr = (
            "n_common_known + bigint(round(n_rare * coalesce(rare_known, 0)))"
        )
        log_counts = expr("log_counts + n_rare * coalesce(rare_log_count, 0)")
        score = log_counts + col("log_symbols")
        return restore_columns(
            with_sums.join(materialise_and_clean_shuffle(rare_means), "row", "left"),
            docs,
            n_tokens="n_tokens",
            n_known=n_known_expr,
            base_score=log_counts
            - col("n_tokens")
            * math.log10(self.train_tokens + self.distinct_tokens + 1),
            score=score,
            perplexity=F.pow(10.0, -score / col("n_tokens")),
        )

    def _common_in(self, texts: DataFrame) -> CommonWords:
        """Return the common words plus up to ``BROADCAST_KEYS`` hot tokens that would skew the rare word join.

        Hot tokens are detected from a sample, which affects where a count is looked up but never the result. Texts
        are sampled in proportion to their length, so tokens concentrated in a few long texts are not missed.
        """
        if fits_in_one_task(texts):
            return self.common
        max_rows = max_group_rows(texts.sparkSession)
        sample_prob = expr(f"least(coalesce(octet_length(text), 0) / {max_rows}, 1D)")
        sampled = texts.withColumn("chance", sample_prob).where(rand(0) < col("chance"))
        estimates = (
            sampled.select("chance", _explode_rare_tokens(self.common))
            .groupBy("token")
            .agg(expr("sum(1 / chance) n"))
        )
        hot_tokens = [
            row.token
            for row in estimates.where(col("n") > max_rows)
            .orderBy(desc("n"))
            .take(BROADCAST_KEYS)
        ]
        if not hot_tokens:
            return self.common
        train_counts = self.rare.where(col("token").isin(hot_tokens)).collect()
        return self.common.with_guests(
            dict.fromkeys(hot_tokens, 0) | dict(train_counts)
        )


def train_language_model(
    docs: DataFrame,
    sizes: VocabularySizes = VocabularySizes(),
    syncs: int = 4,
    shard_tokens: int = 2_000_000,
    max_common_words: int = 1 << 21,
) -> LanguageModel:
    """Train for one epoch on the ``text`` column. Duplicate rows count once per occurrence.

    Texts are hash-partitioned into shards of up to about ``shard_tokens`` tokens, split across ``syncs`` rounds. In
    each round, every shard trains a replica of the network and Spark averages them (McDonald, Hall and Mann, 2010).
    Ordering and noise are seeded per shard, so the model does not depend on the input partitioning.

    A word is common if its relative frequency is at least ``1 / max_common_words``, which caps the number of common
    words at ``max_common_words``. With empty input, all symbols are equally likely and every token is unknown.
    """
    texts = select_and_cast(docs, text="string")
    by_token = texts.mapInArrow(
        partial(_count_tokens, sizes), "token long, symbol short, count long"
    ).groupBy("token")
    counts = materialise_and_clean_shuffle(
        by_token.agg(F.min("symbol").alias("symbol"), F.sum("count").alias("count"))
    )
    symbol_totals = counts.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    n_tokens, n_distinct = (sum(row[i] for row in symbol_totals) for i in (1, 2))

    is_common = (col("count") >= n_tokens / max_common_words) | (
        col("token") == _END_TOKEN
    )
    common, shares = _build_vocabulary(
        counts.where(is_common).toArrow().to_pandas(), symbol_totals, sizes
    )

    encode_udf = chunked_arrow_udf(partial(_encode, common), "binary")
    shards_per_round = max(math.ceil(n_tokens / (syncs * shard_tokens)), 1)
    sharded = materialise_and_clean_shuffle(
        _assign_shards(
            texts.select(encode_udf("text").alias("symbols")), syncs, shards_per_round
        )
    )
    network = LogBilinear.untrained(shares / shares.sum())
    adagrad_sums = np.ones_like(network.parameters)
    for round_idx in range(syncs):
        shards = sharded.where(col("turn") == round_idx).repartitionById(
            min(shards_per_round, get_shuffle_partitions(docs)), "shard"
        )
        network, adagrad_sums = _train_and_average(
            shards, network, adagrad_sums, round_idx
        )
    return LanguageModel(
        network,
        common,
        counts.where(~is_common).select("token", "count"),
        shares,
        n_tokens,
        n_distinct,
    )


def _assign_shards(
    encoded: DataFrame, n_rounds: int, shards_per_round: int
) -> DataFrame:
    """Assign texts to a round (``turn``) and ``shard``, spreading duplicates evenly across all shards.

    ``times`` is the number of occurrences of the text in that shard.
    """
    n_shards = n_rounds * shards_per_round
    text_counts = encoded.groupBy("symbols").count()
    salted = text_counts.selectExpr(
        "*", f"explode(sequence(0, least(count, {n_shards}) - 1)) AS copy"
    )
    bucket_expr = f"(pmod(xxhash64(symbols), {n_shards}) + copy) % {n_shards}"
    times_expr = f"(count - copy + {n_shards - 1}) DIV {n_shards} AS times"
    return salted.selectExpr(
        "symbols",
        times_expr,
        f"int({bucket_expr} % {n_rounds}) AS turn",
        f"int({bucket_expr} DIV {n_rounds}) AS shard",
    )


def _build_vocabulary(
    common_counts: pd.DataFrame, symbol_totals: list[tuple], sizes: VocabularySizes
) -> tuple[CommonWords, np.ndarray]:
    """Return the common words and smoothed counts per symbol, moving top words from spelling to dedicated symbols."""
    shares = np.ones(sizes.words + sizes.spellings)
    for symbol, n_tokens, n_words in symbol_totals:
        shares[symbol] += n_tokens if symbol == BOUNDARY else n_tokens + n_words
    words = common_counts[common_counts["token"] != _END_TOKEN].sort_values(
        ["count", "token"], ascending=False
    )
    top_words = words[: sizes.words - 1]
    shares[1 : len(top_words) + 1] = top_words["count"] + 1
    np.subtract.at(
        shares, top_words["symbol"].to_numpy(), top_words["count"].to_numpy() + 1
    )
    tokens = np.append(_END_TOKEN, words["token"])
    counts = np.append(shares[BOUNDARY] - 1, words["count"])
    return CommonWords(pd.Index(tokens), counts, sizes), shares


def _count_tokens(
    sizes: VocabularySizes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[Tokens]) -> pa.RecordBatch:
        codes, tokens = pd.factorize(np.concatenate([part.hashes for part in buffer]))
        symbols = np.empty(len(tokens), np.int16)
        symbols[codes] = np.concatenate([part.spellings for part in buffer])
        return pa.record_batch(
            {"token": tokens, "symbol": symbols, "count": np.bincount(codes)}
        )

    buffer = []
    for chunk in iter_chunks(batches):
        buffer.append(Tokens.of(chunk["text"], sizes))
        if sum(len(part.hashes) for part in buffer) >= _COUNT_BATCH_TOKENS:
            yield aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _encode(common: CommonWords, texts: pa.Array) -> pa.Array:
    tokens = Tokens.of(texts, common.sizes)
    symbols = common.look_up(tokens)[1].astype(np.int16)
    return pa.array(
        [sequence.tobytes() for sequence in np.split(symbols, tokens.offsets[1:])[:-1]],
        pa.binary(),
    )


def _train_and_average(
    shards: DataFrame, network: LogBilinear, adagrad_sums: np.ndarray, seed: int
) -> tuple[LogBilinear, np.ndarray]:
    """Train one network replica per shard, then average their parameters and AdaGrad accumulators."""

    def train_shard(shard: pa.Table) -> pa.Table:
        replica = LogBilinear(network.unigram, network.parameters.copy())
        replica_sums = adagrad_sums.copy()
        rng = np.random.default_rng([seed, shard["shard"][0].as_py()])
        shard = shard.sort_by("symbols")
        order = rng.permutation(
            np.repeat(np.arange(len(shard)), shard["times"].to_numpy())
        )
        for chunk in iter_chunks(
            shard.take(order).combine_chunks().to_batches(), "symbols"
        ):
            examples = trigrams(
                np.frombuffer(b"".join(chunk["symbols"].to_pylist()), np.int16)
            )
            replica.learn(examples, replica_sums, _LEARNING_RATE, rng)
        results = zip(_UNITS.items(), (replica.parameters, replica_sums))
        fixed_point = {
            name: np.rint(values / unit).astype(np.int64)
            for (name, unit), values in results
        }
        return pa.table(
            {"place": np.arange(len(replica_sums), dtype=np.int32), **fixed_point}
        )

    replicas = shards.groupBy("shard").applyInArrow(
        train_shard, "place int, parameter long, square long"
    )
    mean_exprs = [
        expr(f"float(sum({name}) / count(*) * {unit}D) AS {name}")
        for name, unit in _UNITS.items()
    ]
    averaged = replicas.groupBy("place").agg(*mean_exprs).toArrow().sort_by("place")
    if not len(averaged):
        return network, adagrad_sums
    return (
        LogBilinear(network.unigram, averaged["parameter"].to_numpy()),
        averaged["square"].to_numpy(),
    )


def _explode_rare_tokens(common: CommonWords) -> Column:
    return explode(
        chunked_arrow_udf(partial(_extract_rare_tokens, common), "array<long>")("text")
    ).alias("token")


def _extract_rare_tokens(common: CommonWords, texts: pa.Array) -> pa.ListArray:
    tokens = Tokens.of(texts, common.sizes)
    rare_idx = np.flatnonzero(common.look_up(tokens)[0] < 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(rare_idx, tokens.offsets).astype(np.int32),
        tokens.hashes[rare_idx],
    )


def _compute_score_sums(
    network: LogBilinear,
    log_normalisers: np.ndarray,
    common: CommonWords,
    shares: np.ndarray,
    texts: pa.Array,
) -> pa.StructArray:
    """Compute token counts and partial log10 scores for each text.

    ``log_counts`` covers the smoothed counts of common tokens. ``log_symbols`` covers every token's symbol
    probability divided by that symbol's total smoothed count.
    """
    tokens = Tokens.of(texts, common.sizes)
    indices, symbols = common.look_up(tokens)
    log_prob_per_count = (
        network.log_probabilities(trigrams(symbols), log_normalisers)
        - np.log(shares)[symbols]
    )
    return struct_array(
        n_tokens=np.diff(tokens.offsets),
        n_rare=tokens.total((indices < 0).astype(np.int64)),
        n_common_known=tokens.total(
            ((indices >= 0) & (common.counts[indices] > 0)).astype(np.int64)
        ),
        log_counts=tokens.total(
            np.where(indices < 0, 0, np.log10(common.counts[indices] + 1))
        ),
        log_symbols=tokens.total(log_prob_per_count) / math.log(10),
    )
