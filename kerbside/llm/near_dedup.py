"""Group near-duplicate documents using similarity sketches, LSH banding, exact verification and connected components.

Exact duplicates are merged first. A bucket (the texts that match in a band) may still hold a large part of the corpus,
so its pairs are never fully enumerated. Each member is compared with one *leader*, the member with the most bucket
collisions, which resolves a cluster of near duplicates (the ``family`` column) in linear time. Only members still in
different clusters are then compared pairwise, in tiles of bounded size where a bitmap filter prunes most pairs.
Joins on large duplicate groups, buckets or clusters are spread over many tasks to avoid skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    struct,
    when,
)

from kerbside.llm.crowds import Crowds
from kerbside.llm.frames import (
    stash_columns,
    once,
    restore_columns,
    materialise_and_clean_shuffle,
    get_shuffle_partitions,
    struct_array,
    chunked_arrow_udf,
    text_key,
    select_and_cast,
)
from kerbside.llm.shingle_sets import ShingleSets
from kerbside.llm.words import WHITE_SPACE, expand_counts, run_starts, mix64
from kerbside.scale.graphs import connected_components

TILE_SIDE = 1024

_LONGS_PER_BATCH = 1 << 17
_SIGN_BIT = "shiftleft(1L, 63)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Each band has ``band_size`` bins. The number of bands is chosen so that a pair exactly at the threshold has a
    false negative probability of at most ``miss_chance``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_size: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        in_range = 0 < self.min_percent <= 100 and 0 < self.miss_chance < 1
        if not in_range or min(self.shingle_words, self.band_size) < 1:
            raise ValueError(f"out of range: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_prob = (self.min_percent / 100) ** self.band_size
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))
        )

    def sketch(self, text: str) -> Column:
        """Return a struct of the text's ``n_shingles`` and its LSH ``buckets``, one per band."""

        def compute_buckets(texts: pa.Array) -> pa.StructArray:
            sets = ShingleSets.of(texts, self.shingle_words)
            sketches = sets.sketches(self.bands * self.band_size).reshape(
                -1, self.bands, self.band_size
            )
            buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
            for bin_idx in range(self.band_size):
                buckets = mix64(buckets + sketches[:, :, bin_idx])
            return struct_array(
                n_shingles=sets.sizes(), buckets=_to_list_array(buckets.view(np.int64))
            )

        return chunked_arrow_udf(
            compute_buckets, "n_shingles long, buckets array<long>"
        )(text)

    def outline(self, text: str) -> Column:
        """Return a struct of the ``size`` and parity ``bitmap`` of the text's shingle set, for ``plausible_pairs``."""

        def compute_bitmaps(texts: pa.Array) -> pa.StructArray:
            sets = ShingleSets.of(texts, self.shingle_words)
            return struct_array(size=sets.sizes(), bitmap=sets.parities())

        return chunked_arrow_udf(compute_bitmaps, "size long, bitmap array<long>")(text)

    def plausible_pairs(self, tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the cross-cluster pairs that pass the size and bitmap filters. Tiles must be complete and sorted."""
        tile, side, sizes = (
            tiles[name].to_numpy() for name in ("tile", "side", "size")
        )
        cluster = tiles["family"].dictionary_encode().indices.to_numpy()
        bitmaps = _Bitmaps(tiles["bitmap"])
        # Pair each row with the rows of its tile on a later side or, in a single-sided tile, in a later cluster.
        first_partner = _run_ends(tile, side, np.where(side == 0, cluster, 0))
        n_partners = _run_ends(tile) - first_partner
        batch_ids = np.cumsum(n_partners * bitmaps.longs) // _LONGS_PER_BATCH
        for rows in np.split(np.arange(len(tiles)), np.flatnonzero(np.diff(batch_ids))):
            row_idx, offsets = expand_counts(n_partners[rows])
            a = rows[row_idx]
            b = first_partner[rows][row_idx] + offsets
            max_diff = (
                (100 - self.min_percent)
                * (sizes[a] + sizes[b])
                // (100 + self.min_percent)
            )
            eligible = np.flatnonzero(
                (abs(sizes[a] - sizes[b]) <= max_diff) & (cluster[a] != cluster[b])
            )
            if len(
                candidates := eligible[
                    bitmaps.differences(a[eligible], b[eligible]) <= max_diff[eligible]
                ]
            ):
                yield pa.record_batch(
                    {
                        "a": tiles["node"].take(a[candidates]),
                        "b": tiles["node"].take(b[candidates]),
                    }
                )

    def links(self, a: str, b: str) -> Column:
        """Check whether the exact Jaccard similarity of two texts meets the threshold. Both must contain words."""

        def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            left, right = (
                ShingleSets.of(texts, self.shingle_words)
                for texts in (left_texts, right_texts)
            )
            overlap = left.intersection(right).sizes()
            return pa.array(
                100 * overlap
                >= self.min_percent * (left.sizes() + right.sizes() - overlap)
            )

        return chunked_arrow_udf(verify, "boolean")(a, b)


class _Bitmaps:
    """Parity bitmaps for a batch of rows. ``longs`` holds their lengths in 64-bit words, which are powers of two."""

    def __init__(self, bitmaps: pa.ListArray):
        self.longs = bitmaps.value_lengths().to_numpy().astype(np.int64)
        self._bitmaps, self._folded = bitmaps, {}

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the Hamming distance for each pair of rows, with both bitmaps folded to the shorter length."""
        distances = np.empty(len(a), np.int64)
        min_lengths = np.minimum(self.longs[a], self.longs[b])
        for length in np.unique(min_lengths):
            (row_idx, matrix), mask = self._at(length), min_lengths == length
            distances[mask] = np.bitwise_count(
                matrix[row_idx[a[mask]]] ^ matrix[row_idx[b[mask]]]
            ).sum(axis=1)
        return distances

    def _at(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's matrix index and the matrix of bitmaps XOR-folded to ``length``, omitting shorter ones."""
        if length not in self._folded:
            long_enough = self.longs >= length
            chunks = (
                self._bitmaps.filter(long_enough)
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(-1, length)
            )
            n_chunks = self.longs[long_enough] // length
            matrix = np.bitwise_xor.reduceat(chunks, np.cumsum(n_chunks) - n_chunks)
            self._folded[length] = np.cumsum(long_enough) - 1, matrix
        return self._folded[length]


def group_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's lowest ``doc_id``) and ``kept`` (the row has that id).

    A text that is null or has no words has an empty shingle set and matches nothing. A row with a null ``doc_id`` is
    matched normally but never supplies the component id, and is kept only if no row in its component has an id. Rows
    that share an id are each matched on their own text, and duplicate rows get identical results.
    Texts are never truncated, empty input gives empty output, and added columns overwrite any of the same name.
    """
    nodes = _deduplicate_texts(docs, resemblance)
    keyed = _add_dedup_keys(stash_columns(docs, doc_id="long", text="string"))
    components = _find_components(docs, nodes, resemblance).drop("node")
    with_components = Crowds.of(nodes, "content", "copies").join(
        keyed, components, "content", "doc_id"
    )
    component_id = _decode_doc_id("component")
    is_canonical = col("doc_id").eqNullSafe(component_id)
    return restore_columns(
        with_components,
        docs,
        n_shingles="n_shingles",
        component_id=component_id,
        kept=is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each ``group_near_duplicates`` component, breaking ties by hash."""
    canonical = _find_components(
        docs, _deduplicate_texts(docs, resemblance), resemblance
    ).where("node = component")
    canonical_docs = _add_dedup_keys(
        stash_columns(docs, doc_id="long", text="string")
    ).join(canonical, "node", "left_semi")
    return restore_columns(canonical_docs.dropDuplicates(["node"]), docs)


def _add_dedup_keys(docs: DataFrame) -> DataFrame:
    """Add ``node``, a binary row key that sorts by ``doc_id`` (nulls last), and ``content``, an exact-duplicate key."""
    sortable_id = expr(
        f"coalesce(unhex(lpad(hex(doc_id ^ {_SIGN_BIT}), 18, '0')), X'01')"
    )
    node = concat(sortable_id, text_key())
    content = when(col("text").rlike(f"[^{WHITE_SPACE}]"), text_key()).otherwise(node)
    return docs.withColumns({"node": node, "content": content})


def _decode_doc_id(node: str) -> Column:
    return expr(
        f"if({node} < X'01', bigint(conv(hex(substr({node}, 2, 8)), 16, -10)) ^ {_SIGN_BIT}, NULL)"
    )


def _deduplicate_texts(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Return one row per ``content`` with its lowest ``node``, number of ``copies``, ``n_shingles`` and ``buckets``."""
    keyed = _add_dedup_keys(select_and_cast(docs, doc_id="long", text="string"))
    by_content = keyed.withColumn("sketch", once(resemblance.sketch("text"))).groupBy(
        "content", "sketch"
    )
    deduplicated = by_content.agg(
        F.min("node").alias("node"), count("*").alias("copies")
    )
    return materialise_and_clean_shuffle(
        deduplicated.select("content", "node", "copies", "sketch.*")
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Assign each row from ``_deduplicate_texts`` to a connected component.

    Returns ``content``, ``n_shingles``, ``node`` and ``component``, the lowest node in the component.
    """
    keyed = _add_dedup_keys(select_and_cast(docs, doc_id="long", text="string"))
    node_buckets = nodes.where("n_shingles > 0").select(
        "node", explode("buckets").alias("bucket")
    )
    shared_buckets = materialise_and_clean_shuffle(
        node_buckets.groupBy("bucket").count().where("count > 1")
    )
    large_buckets = Crowds.of(shared_buckets, "bucket", "count")
    candidates = (
        large_buckets.join(
            node_buckets, shared_buckets.hint("shuffle_hash"), "bucket", "node"
        )
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"),
            F.sum(col("count") - 1).alias("company"),
        )
    )
    with_text = (
        keyed.select("node", "text")
        .join(candidates.hint("shuffle_hash"), "node")
        .dropDuplicates(["node"])
    )
    texts = materialise_and_clean_shuffle(
        with_text.withColumn("outline", resemblance.outline("text"))
    )

    members = texts.select("node", "company", explode("buckets").alias("bucket"))
    leaders = materialise_and_clean_shuffle(
        members.groupBy("bucket").agg(
            F.max(struct("company", "node"))["node"].alias("leader")
        )
    )
    with_leaders = large_buckets.join(members, leaders, "bucket", "node")
    leader_pairs = with_leaders.where("node != leader").selectExpr(
        "node AS a", "leader AS b"
    )
    leader_edges = _verified(
        leader_pairs, texts.withColumn("family", col("node")), resemblance
    )
    texts = materialise_and_clean_shuffle(
        connected_components(texts, leader_edges).withColumnRenamed(
            "component", "family"
        )
    )

    cross_cluster_edges = _verified(
        _find_cross_cluster_pairs(texts, large_buckets, resemblance), texts, resemblance
    )
    components = connected_components(
        texts.selectExpr("node AS member", "family AS node"), cross_cluster_edges
    )
    with_components = nodes.join(
        components.selectExpr("member AS node", "component"), "node", "left"
    )
    return with_components.selectExpr(
        "content", "n_shingles", "node", "coalesce(component, node) AS component"
    )


def _find_cross_cluster_pairs(
    texts: DataFrame, large_buckets: Crowds, resemblance: SimilarityConfig
) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) that share a bucket but belong to different clusters.

    A large bucket is hash-partitioned into outer blocks, for members outside its largest cluster, followed by main
    blocks for that cluster. A tile pairs an outer block with itself or any later block. When there are few outer
    members, replicating them is cheap, so the main blocks are made smaller to spread them over more tasks.
    """
    members = texts.select(
        "node", "family", "outline.*", explode("buckets").alias("bucket")
    )
    sizes = members.groupBy("bucket", "family").agg(count("*").alias("size"))
    buckets = sizes.groupBy("bucket").agg(
        F.sum("size").alias("total"), F.max(struct("size", "family")).alias("main")
    )
    min_block_size = max(TILE_SIDE // 8, 1)
    main_block_size_sql = (
        f"least(greatest(total - main.size, {min_block_size}), {TILE_SIDE})"
    )
    mixed_buckets = buckets.where("total > main.size").selectExpr(
        "bucket",
        f"if(main.size > {min_block_size}, main.family, NULL) AS set_apart",
        f"ceil((total - main.size) / {TILE_SIDE}) AS outer_blocks",
        f"if(main.size > {min_block_size}, ceil(main.size / {main_block_size_sql}), 0) AS main_blocks",
    )
    block_sql = "if(family = set_apart, outer_blocks + pmod(hash(node), main_blocks), pmod(hash(node), outer_blocks))"
    other_blocks_sql = "explode(sequence(0, outer_blocks + if(block < outer_blocks, main_blocks, 0) - 1))"
    mixed_members = large_buckets.join(
        members, materialise_and_clean_shuffle(mixed_buckets), "bucket", "node"
    )
    replicated = mixed_members.withColumn("block", expr(block_sql)).withColumn(
        "other", expr(other_blocks_sql)
    )
    tile_sql = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
    tiles = replicated.selectExpr(
        tile_sql, "int(sign(block - other)) AS side", "family", "node", "size", "bitmap"
    )

    def generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pairs
            for batch in _rebatch_by_tile(batches)
            for pairs in resemblance.plausible_pairs(batch)
        )

    # An explicit partition count stops Spark from coalescing the partitions because they are small in bytes.
    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(texts), "tile"
    ).sortWithinPartitions("tile", "side", "family")
    return sorted_tiles.mapInArrow(generate_pairs, "a binary, b binary").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        tile = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tile, tile[-1])
        yield rows[:last_tile_start]
        buffered = [rows[last_tile_start:]]
    yield from buffered


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of rows that are equal in all columns."""
    is_start = run_starts(*columns)
    return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]


def _verified(
    pairs: DataFrame, texts: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Verify candidate node pairs by exact similarity and return the cluster ids (``a``, ``b``) of each match."""
    a, b = (
        texts.selectExpr(
            f"node AS {side}", f"family AS family_{side}", f"text AS text_{side}"
        )
        for side in "ab"
    )
    pairs = materialise_and_clean_shuffle(pairs.distinct())
    hot_keys = Crowds.of(pairs.selectExpr("explode(array(a, b)) AS node"), "node")
    text_pairs = hot_keys.join(hot_keys.join(pairs, a, "a", "b"), b, "b", "a")
    compared = text_pairs.withColumn(
        "linked", once(resemblance.links("text_a", "text_b"))
    )
    return compared.where("linked").selectExpr("family_a AS a", "family_b AS b")


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )
