"""Cluster texts by shingle similarity using sketches, LSH, verification and connected components.

Similar texts that share a bucket always end up in the same group. A single bucket may hold a third
of the corpus, so the algorithm avoids enumerating all of its pairs:

1. Collapse exact duplicates into one item.
2. Compare each item with its bucket's leader, which connects most of a near-duplicate cluster.
3. Compare the outliers (items outside their bucket's largest group) with members of other groups,
   pruning items that have too many unique shingles to match.

Comparisons run in tiles of bounded size, and a text is sent once per tile. Aggregations by bucket
or fingerprint use map-side partial aggregation. Joins on those keys use materialized tables, so
adaptive query execution can split skewed keys when a table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from propensa.llm.batches import Batches, split_batches
from propensa.llm.components import connected_components
from propensa.llm.frames import (
    MIB,
    Materializer,
    broadcast_if_small,
    materialize,
    workspace,
)
from propensa.llm.sketches import Banding, shingle_set, split_words
from propensa.llm.word_hashes import (
    HASH_BATCH_BYTES,
    HashLists,
    shingle_hashes,
    word_hashes,
)
from propensa.session import shuffle_parallelism

# Approximate number of shingles on each side of a tile. A task holds one tile in memory.
TILE_SHINGLES = 500_000

# Item ids fit in this many low bits, leaving the high bits free for ranking leaders.
ITEM_BITS = 56

LINKS_PER_BATCH = 10_000
BATCH_BYTES = 4 * MIB


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate generation settings."""

    shingle_words: int
    min_percent: int
    sketch: Callable[[np.ndarray, int], np.ndarray]
    banding: Banding

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the similarity 1 to 100 percent."
            )

    def holds(
        self, overlap: int | Column, size: int | Column, other_size: int | Column
    ):
        """Check whether two sets meet the Jaccard threshold, using integer arithmetic."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def group_similar(units: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group (place, text) rows into connected components of similar texts.

    Returns a materialized DataFrame with one row per input row: place, n_words, n_shingles, and
    ``first``, the minimum place in the group. Texts shorter than one shingle only match exact
    duplicates, so they skip banding. Texts with no words are never grouped.
    """
    place_type = units.schema["place"].dataType.simpleString()
    schema = (
        f"place {place_type}, n_words bigint, size bigint, fingerprint binary, "
        "buckets array<bigint>"
    )
    with workspace(units.sparkSession) as materializer:
        sketches_df = materializer(
            units.mapInArrow(partial(_sketch_batches, similarity), schema)
        )
        items_df = materializer(
            sketches_df.where(F.col("size") > 0)
            .groupBy("fingerprint")
            .agg(
                F.min("place").alias("place"),
                F.count("*").alias("copies"),
                F.first("size").alias("size"),
                F.first("buckets").alias("buckets"),
            )
            .withColumn("item", F.monotonically_increasing_id())
        )
        roots_df = _find_component_roots(items_df, units, similarity, materializer)
        grouped_df = _with_group(
            items_df.select("item", "fingerprint", "place", "copies"), roots_df
        )
        canonical_df = materializer(
            grouped_df.groupBy("group")
            .agg(F.min("place").alias("first"), F.sum("copies").alias("n"))
            .where(F.col("n") > 1)
        )
        lookup_df = materializer(
            grouped_df.join(broadcast_if_small(canonical_df), "group")[
                "fingerprint", "first"
            ]
        )
        return materialize(
            sketches_df.join(
                broadcast_if_small(lookup_df), "fingerprint", "left"
            ).select(
                "place",
                "n_words",
                F.col("size").alias("n_shingles"),
                F.coalesce("first", "place").alias("first"),
            )
        )


def _find_component_roots(
    items_df: DataFrame,
    units: DataFrame,
    similarity: SimilarityConfig,
    materializer: Materializer,
) -> DataFrame:
    """Return the connected component roots of items linked to at least one other item."""
    followers_df = _assign_bucket_leaders(items_df, materializer)
    texts_df = _texts_with_tiles(followers_df, items_df, units, materializer)
    leader_tiles_df = texts_df.select(
        "item", F.col("item").alias("group"), F.inline("tiles"), "text"
    )
    roots_df = connected_components(
        _find_similar_pairs(leader_tiles_df, similarity), materializer
    )

    members_df = _with_group(followers_df.select("bucket", "item", "size"), roots_df)
    multi_group_df = materializer(_find_multi_group_buckets(members_df))
    max_weight = multi_group_df.agg(F.max("weight")).first()[0]
    if max_weight is None:
        return roots_df
    if max_weight > TILE_SHINGLES:
        members_df = materializer(
            _prune_large_buckets(
                materializer(members_df.join(multi_group_df, "bucket")),
                texts_df,
                similarity,
            )
        )
        multi_group_df = materializer(_find_multi_group_buckets(members_df))
    tiles_df = _build_cross_group_tiles(
        members_df.join(broadcast_if_small(multi_group_df), "bucket")
    )
    edges_df = _find_similar_pairs(
        tiles_df.join(texts_df.select("item", "text"), "item"), similarity
    )
    return connected_components(edges_df.union(roots_df), materializer)


def _assign_bucket_leaders(
    items_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return each bucket's non-leader items with its ``leader`` and ``weight`` (total shingles).

    The text with the most exact duplicates is the leader, as it is most likely the original.
    """
    banded_df = items_df.select(
        "item", "size", "copies", F.explode("buckets").alias("bucket")
    )
    rank = F.shiftleft(F.least("copies", F.lit(127)), ITEM_BITS) + F.col("item")
    leaders_df = materializer(
        banded_df.groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            F.max(rank).alias("rank"),
            F.sum("size").alias("weight"),
        )
        .where(F.col("n") > 1)
        .select("bucket", (F.col("rank") % 2**ITEM_BITS).alias("leader"), "weight")
    )
    members_df = banded_df.drop("copies").join(broadcast_if_small(leaders_df), "bucket")
    return materializer(members_df.where(F.col("item") != F.col("leader")))


def _texts_with_tiles(
    followers_df: DataFrame,
    items_df: DataFrame,
    units: DataFrame,
    materializer: Materializer,
) -> DataFrame:
    """Return the text and tiles (as leader or follower) of each item with a bucket collision."""
    tile = F.xxhash64("leader", _split_index(F.col("weight"))).alias("tile")
    assignments_df = followers_df.select(
        tile, F.posexplode(F.array("item", "leader")).alias("leads", "item")
    )
    tiles = F.collect_set(F.struct("tile", (F.col("leads") == 1).alias("asks"))).alias(
        "tiles"
    )
    candidates_df = materializer(
        assignments_df.groupBy("item")
        .agg(tiles)
        .join(items_df.select("item", "place"), "item")
    )
    texts_df = units.join(
        broadcast_if_small(candidates_df, 32 * F.size("tiles")), "place"
    )
    return materializer(texts_df.drop("place").dropDuplicates(["item"]))


def _with_group(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = rows.join(
        broadcast_if_small(roots_df).withColumnRenamed("node", "item"), "item", "left"
    )
    return joined_df.withColumn("group", F.coalesce("root", "item")).drop("root")


def _find_multi_group_buckets(members_df: DataFrame) -> DataFrame:
    """Return multi-group buckets with their shingle counts and largest group (``main``)."""
    groups_df = members_df.groupBy("bucket", "group").agg(
        F.sum("size").alias("weight"), F.min("size").alias("smallest")
    )
    buckets_df = groups_df.groupBy("bucket").agg(
        F.sum("weight").alias("weight"),
        F.min("smallest").alias("smallest"),
        F.max(F.struct("weight", "group")).alias("main"),
    )
    return buckets_df.where(F.col("main.weight") < F.col("weight"))


def _prune_large_buckets(
    members_df: DataFrame, texts_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune buckets that would span multiple tiles, using a single shingle frequency count.

    A shingle unique to one text cannot contribute to any overlap. Near-duplicates just below the
    threshold mostly differ by such shingles, so they can be ruled out without pairwise comparison.
    """
    is_large_bucket = F.col("weight") > TILE_SHINGLES
    bucket_texts_df = texts_df.join(
        members_df.where(is_large_bucket).select("item").distinct(), "item"
    )["item", "text"]
    shingles_df = bucket_texts_df.mapInArrow(
        partial(_shingle_batches, similarity), "item bigint, shingle bigint"
    )
    shingle_counts_df = shingles_df.groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("item").alias("item")
    )
    unique_counts_df = (
        shingle_counts_df.where(F.col("n") == 1)
        .groupBy("item")
        .agg(F.count("*").alias("n_private"))
    )

    max_overlap = F.col("size") - F.zeroifnull("n_private")
    can_match = similarity.holds(
        max_overlap, F.col("size"), F.greatest(max_overlap, F.col("smallest"))
    )
    candidates_df = members_df.join(unique_counts_df, "item", "left").where(
        ~is_large_bucket | can_match
    )
    return candidates_df.select("bucket", "item", "size", "group")


def _build_cross_group_tiles(members_df: DataFrame) -> DataFrame:
    """Partition each bucket into a grid of tiles, with outliers as rows and all members as columns.

    Each member is replicated to every tile in its column, and each outlier is a probe (``asks``)
    in every tile in its row.
    """
    total_weight = F.col("weight")
    outlier_weight = F.col("weight") - F.col("main.weight")

    def assign_tiles(
        weight: Column, get_coords: Callable[[Column], tuple], is_probe: bool
    ) -> Column:
        def build_tile(split_index: Column) -> Column:
            tile_id = F.xxhash64("bucket", *get_coords(split_index))
            return F.struct(tile_id.alias("tile"), F.lit(is_probe).alias("asks"))

        return F.transform(F.sequence(F.lit(0), _num_splits(weight) - 1), build_tile)

    column_tiles = assign_tiles(
        outlier_weight, lambda row: (row, _split_index(total_weight)), is_probe=False
    )
    row_tiles = assign_tiles(
        total_weight,
        lambda column: (_split_index(outlier_weight), column),
        is_probe=True,
    )
    tiles = F.when(F.col("group") == F.col("main.group"), column_tiles).otherwise(
        F.concat(column_tiles, row_tiles)
    )
    return members_df.select("item", "group", F.inline(tiles))


def _num_splits(weight: Column) -> Column:
    """Return the split count, rounded up to a power of two so a large cluster's buckets align."""
    return F.pow(2, F.ceil(F.log2(F.ceil(weight / TILE_SHINGLES)))).cast("long")


def _split_index(weight: Column) -> Column:
    """Return an item's hash partition when ``weight`` shingles are split to fit a tile side."""
    return F.pmod(F.xxhash64("item"), _num_splits(weight))


def _find_similar_pairs(tiles_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return enough edges (a, b) to connect each probe to all similar texts in its tile."""
    return (
        tiles_df.select("tile", "item", "group", "asks", F.col("text").cast("binary"))
        .repartition(shuffle_parallelism(tiles_df.sparkSession), "tile")
        .sortWithinPartitions("tile", "asks")
        .mapInArrow(partial(_compare_tiles, similarity), "a bigint, b bigint")
    )


def _sketch_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    banding = similarity.banding
    for batch in split_batches(batches, HASH_BATCH_BYTES):
        words = word_hashes(_as_bytes(batch["text"]))
        shingle_sets = shingle_hashes(words, similarity.shingle_words)
        is_banded = words.sizes >= similarity.shingle_words
        sketches = [
            similarity.sketch(shingles, banding.size)
            for shingles in compress(shingle_sets, is_banded)
        ]
        bucket_keys = banding.buckets(np.array(sketches, np.uint64))
        buckets = HashLists(bucket_keys, banding.bands * np.r_[0, np.cumsum(is_banded)])
        yield pa.record_batch(
            {
                "place": batch["place"],
                "n_words": words.sizes,
                "size": shingle_sets.sizes,
                "fingerprint": pa.array(map(xxh3_128_digest, words), pa.binary()),
                "buckets": buckets.to_arrow(),
            }
        )


def _shingle_batches(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, HASH_BATCH_BYTES):
        shingle_sets = shingle_hashes(
            word_hashes(_as_bytes(batch["text"])), similarity.shingle_words
        )
        item_ids = np.repeat(batch["item"].to_numpy(), shingle_sets.sizes)
        yield pa.record_batch(
            {"item": item_ids, "shingle": shingle_sets.values.view(np.int64)}
        )


def _compare_tiles(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, BATCH_BYTES)
    )
    # Deduplicate items within each tile. The probe row sorts last, so it is the one retained.
    tiles = (
        {row["item"]: row for row in tile}
        for _, tile in groupby(rows, itemgetter("tile"))
    )
    edges = chain.from_iterable(
        _find_tile_pairs([*tile.values()], similarity) for tile in tiles
    )
    while edge_batch := list(islice(edges, LINKS_PER_BATCH)):
        yield pa.record_batch(list(zip(*edge_batch)), names=["a", "b"])


def _find_tile_pairs(
    rows: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield pairs that pass three filters: shared-shingle bound, hashed overlap, exact overlap."""
    shingle_words = similarity.shingle_words
    hashes = shingle_hashes(word_hashes([row["text"] for row in rows]), shingle_words)
    sizes = hashes.sizes
    groups = np.array([row["group"] for row in rows])
    _, shingle_ids, counts = np.unique(
        hashes.values, return_inverse=True, return_counts=True
    )
    shingles = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    n_shared = _segment_sums(counts[shingle_ids] > 1, sizes)

    for probe in (i for i, row in enumerate(rows) if row["asks"]):
        can_match = similarity.holds(
            np.minimum(n_shared, n_shared[probe]), sizes, sizes[probe]
        )
        candidates = np.flatnonzero(can_match & (groups != groups[probe]))
        if len(candidates) == 0:
            continue
        probe_mask = np.zeros(len(counts), bool)
        probe_mask[shingles[probe]] = True
        overlaps = _segment_sums(
            probe_mask[np.concatenate([shingles[i] for i in candidates])],
            sizes[candidates],
        )
        probe_set = shingle_set(split_words(rows[probe]["text"]), shingle_words)
        for candidate in candidates[
            similarity.holds(overlaps, sizes[candidates], sizes[probe])
        ]:
            if groups[candidate] != groups[probe]:
                candidate_set = shingle_set(
                    split_words(rows[candidate]["text"]), shingle_words
                )
                if similarity.holds(
                    len(probe_set & candidate_set), len(probe_set), len(candidate_set)
                ):
                    groups[groups == groups[candidate]] = groups[probe]
                    yield rows[probe]["item"], rows[candidate]["item"]


def _segment_sums(flags: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the true flags in each consecutive segment, with segment lengths given by ``sizes``."""
    return np.add.reduceat(flags, np.cumsum(sizes) - sizes, dtype=np.int64)


def _as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()
