"""Mine hard negatives for contrastive training: rows with a different label that score just below an anchor's positives.

Rows are hash-partitioned by id into shards and anchors into blocks, both of bounded size, so frequent labels or
vectors cannot cause skew. Each task indexes one shard in a ``HyperplaneTree`` and queries it with one block, and the
top matches are then merged across shards. The search is exact, and no vector is broadcast or collected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    xxhash64,
)

from kerbside.llm.frames import materialise_and_clean_shuffle, get_shuffle_partitions
from kerbside.llm.hyperplane_tree import HyperplaneTree

_MAX_SQUARED_NORM = 2**62
_MIN_SHARD_ROWS = 4096
# Memory overhead of a row or query on top of its vector, measured in vector components.
_ROW_COMPONENTS = 32


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. The upper bound excludes
    rows so similar that they are probably mislabelled. Each component ``x`` is quantised to ``floor(scale * x)``, which
    makes scores exact. A task holds about ``task_components`` vector components for rows and as many for queries; this
    setting does not affect the results.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: int = 256
    task_components: int = 6_000_000

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 100
        ):
            raise ValueError(
                f"{self} needs counts of at least 1 and rising percentages from 0 to 100"
            )


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets from rows with ``vec_id``, ``embedding`` and ``label``.

    A row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending id. An
    anchor's positives are the top rows with its label, excluding itself. Each positive's negatives are the top rows
    with a different label in the score range set by ``config``, which is empty if the positive scores below 0. The
    result has ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if its scaled
    vector has a norm of ``2 ** 31`` or more, since scores could then overflow 64 bits. Vectors with fewer dimensions
    are zero-padded. Rows are deduplicated by id, keeping the smallest label (as a string) and vector. Extra columns
    are ignored unless ``is_anchor`` references them, and empty input produces no triplets.
    """
    rows = materialise_and_clean_shuffle(
        _quantise_embeddings(embeddings, is_anchor, config.scale)
    )
    grid = _Grid.of(rows, config)
    anchors = rows.where("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )

    full_range = _score_range(
        lit(0), lit(-_MAX_SQUARED_NORM * 2 + 1), lit(_MAX_SQUARED_NORM * 2 - 1)
    )
    positive_queries = anchors.withColumn("windows", array(full_range))
    positives = materialise_and_clean_shuffle(
        grid.search(positive_queries, config.positives, same_label=True).select(
            "anchor_id", "vec_id", "score"
        )
    )

    min_score = -_percent_of(-col("score"), config.min_percent)
    max_score = _percent_of(col("score"), config.max_percent)
    score_ranges = collect_list(
        _score_range(col("vec_id"), min_score, max_score)
    ).alias("windows")
    negative_queries = anchors.join(
        positives.groupBy("anchor_id").agg(score_ranges), "anchor_id"
    )
    negatives = grid.search(negative_queries, config.negatives, same_label=False)

    renamed_positives = positives.toDF("anchor_id", "positive_id", "positive_score")
    renamed_negatives = negatives.toDF(
        "anchor_id", "positive_id", "negative_id", "negative_score", "rank"
    )
    triplets = renamed_negatives.join(renamed_positives, ["anchor_id", "positive_id"])
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows, deduplicate by id and quantise the vectors to integers."""
    scaled = transform(col("embedding").cast("array<double>"), lambda x: x * scale)
    rows = embeddings.select(
        col("vec_id").cast("long"), col("label").cast("string"), scaled, is_anchor
    )
    # A null, NaN or infinite component propagates to the sum, so this comparison also filters out those rows.
    norm_filter = (
        f"aggregate(scaled, 0D, (total, x) -> total + x * x) < {_MAX_SQUARED_NORM}D"
    )
    valid_rows = (
        rows.toDF("vec_id", "label", "scaled", "is_anchor")
        .dropna(subset=["vec_id", "label"])
        .where(norm_filter)
    )
    min_row = expr(
        "min(struct(label, transform(scaled, x -> floor(x)) AS vector, is_anchor)) AS row"
    )
    return valid_rows.groupBy("vec_id").agg(min_row).select("vec_id", "row.*")


def _score_range(key: Column, min_score: Column, max_score: Column) -> Column:
    return struct(key, min_score, max_score).cast(
        "struct<key: long, lowest: long, highest: long>"
    )


def _percent_of(score: Column, percent: int) -> Column:
    """Compute ``floor(score * percent / 100)`` without rounding error or overflow."""
    return floor(score.cast("decimal(20, 0)") * percent / 100).cast("long")


@dataclass(frozen=True)
class _Grid:
    """A search grid of row ``shards`` by anchor ``blocks``. A task processes one (shard, block) cell at a time."""

    rows: DataFrame
    shards: int
    blocks: int

    @classmethod
    def of(cls, rows: DataFrame, config: MiningConfig) -> "_Grid":
        num_rows, num_anchors, max_dim = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(vector))"
        ).first()
        rows_per_task = max(
            config.task_components // ((max_dim or 0) + _ROW_COMPONENTS), 1
        )
        target_parallelism = min(
            rows.sparkSession.sparkContext.defaultParallelism,
            num_rows // _MIN_SHARD_ROWS,
        )
        num_shards = max(math.ceil(num_rows / rows_per_task), target_parallelism, 1)
        return cls(
            rows,
            num_shards,
            max(math.ceil(num_anchors * config.positives / rows_per_task), 1),
        )

    def search(self, anchors: DataFrame, top_k: int, same_label: bool) -> DataFrame:
        """Find the ``top_k`` rows for each score range in each anchor's ``windows``, excluding the anchor itself.

        ``same_label`` selects whether a row's label must match or differ from the anchor's. Returns ``anchor_id``,
        the range's ``key``, and the row's ``vec_id``, ``score`` and ``rank``.
        """
        num_shards = self.shards
        num_cells = self.shards * self.blocks
        shard_id = pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
        block_start = (
            pmod(xxhash64("anchor_id"), lit(self.blocks)).cast("int") * num_shards
        )
        rows = self.rows.withColumn(
            "cell", explode(sequence(shard_id, lit(num_cells - 1), lit(num_shards)))
        )
        queries = anchors.withColumn(
            "cell", explode(sequence(block_start, block_start + num_shards - 1))
        )
        num_partitions = min(
            num_cells,
            max(
                get_shuffle_partitions(rows),
                rows.sparkSession.sparkContext.defaultParallelism,
            ),
        )
        # Re-alias the columns: both sides derive from one DataFrame, so shared columns would be ambiguous in a cogroup.
        left, right = (
            side.toDF(*side.columns).repartitionById(num_partitions, "cell")
            for side in (rows, queries)
        )

        def search_cell(shard_rows: pa.Table, anchor_block: pa.Table) -> pa.Table:
            return _search_shard(shard_rows, anchor_block, top_k, same_label)

        cogrouped = left.groupBy("cell").cogroup(right.groupBy("cell"))
        candidates = cogrouped.applyInArrow(
            search_cell, "anchor_id long, key long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("anchor_id", "key").orderBy(
            desc("score"), "vec_id"
        )
        return candidates.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= top_k
        )


def _search_shard(
    rows: pa.Table, anchors: pa.Table, top_k: int, same_label: bool
) -> pa.Table:
    output_cols = ["anchor_id", "key", "vec_id", "score"]
    if not (rows.num_rows and anchors.num_rows):
        return pa.schema(dict.fromkeys(output_cols, pa.int64())).empty_table()
    rows, score_ranges = rows.sort_by("vec_id"), anchors["windows"].combine_chunks()
    queries = anchors.drop_columns("windows").take(pc.list_parent_indices(score_ranges))
    keys, min_scores, max_scores = (
        field.to_numpy() for field in score_ranges.flatten().flatten()
    )

    combined = pa.concat_tables(
        [side.select(["label", "vector"]) for side in (rows, queries)],
        promote_options="default",
    )
    row_labels, query_labels = np.split(
        pc.rank(combined["label"], tiebreaker="dense").to_numpy(), [rows.num_rows]
    )
    row_vectors, query_vectors = np.split(
        _pad_vectors(combined["vector"].combine_chunks()), [rows.num_rows]
    )
    row_ids = rows["vec_id"].to_numpy()
    query_ids = queries["anchor_id"].to_numpy()

    def is_eligible(query_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        labels_match = query_labels[query_idx] == row_labels[row_idx]
        return (
            labels_match & (query_ids[query_idx] != row_ids[row_idx])
            if same_label
            else ~labels_match
        )

    query_idx, row_idx, scores = HyperplaneTree(row_vectors).search(
        query_vectors, min_scores, max_scores, top_k, is_eligible
    )
    return pa.table(
        [query_ids[query_idx], keys[query_idx], row_ids[row_idx], scores], output_cols
    )


def _pad_vectors(vectors: pa.ListArray) -> np.ndarray:
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()), np.int64)
    matrix[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix
