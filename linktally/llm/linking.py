"""Cluster items into connected components, where only items that share a bucket can be linked.

Enumerating all pairs in each bucket would take time and disk space quadratic in the size of a near-duplicate group.
Instead, buckets are split into tiles of bounded size. A task compares a tile's items until their clusters are known
and emits only a spanning forest. Items with a `reach` (an upper bound on the `bulk` of any linked item) are first
pruned from buckets where that bound rules out every link. Linking then runs in two passes:

1. Each item is compared within one tile of its largest bucket. A few pivots are replicated to all tiles of a large
   bucket to connect them, including the item with the highest reach, which is the most likely original. This clusters
   a group of near-duplicates in linear time, even if they are similar only to the original.
2. In each bucket that still contains multiple clusters, items outside the largest cluster are compared with all
   items in the bucket. This ensures that no link that could merge two clusters is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktally.graph.components import connected_components
from linktally.llm.tables import Materializer, scratch_tables
from linktally.llm.tasks import Columns, map_groups
from linktally.operators.counts import count_by
from linktally.sinks.scratch import materialized

# Takes a row index and candidate row indices within a tile, and returns which candidates are linked to that row.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]

_PIVOTS_PER_BUCKET = 8


@dataclass(frozen=True)
class Linker:
    """Clusters linked items tile by tile.

    `test_for` builds a link predicate from a tile's items. A tile holds about `tile_size` items, or twice that.
    """

    test_for: Callable[[pa.Table], LinkPredicate]
    tile_size: int

    def classes(self, df: DataFrame, items: DataFrame) -> DataFrame:
        """Assign each row of `df` to a cluster, adding class_id, class_size and is_first.

        Both inputs must be materialized. Each row of `df` has a doc_id and an `item` key. `items` has at most one row
        per item, with its `buckets` array and any columns the link predicate reads. Items missing from it have no
        links. It may also have integer `bulk` and `reach` columns, provided that no item is linked to another whose
        bulk exceeds its own reach.

        class_id is the cluster's minimum doc_id and class_size is its row count. is_first flags the rows with that
        doc_id, using the smallest item to break ties.
        """
        with scratch_tables(df.sparkSession) as store:
            labelled = store(_with_roots(df, self._roots(items, store)))
            rank = F.struct(
                F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "item"
            )
            clusters = store(
                labelled.groupBy("root").agg(
                    F.min(rank).alias("first"), F.count("*").alias("class_size")
                )
            )
            class_id = F.col("first.doc_id").alias("class_id")
            is_first = (F.col("first") == rank).alias("is_first")
            return materialized(
                labelled.join(clusters, "root").select(
                    *df.columns, class_id, "class_size", is_first
                )
            )

    def _roots(self, items: DataFrame, store: Materializer) -> DataFrame:
        """Map each linked item to its root, the smallest item in its cluster."""
        get_members = (
            _candidate_bucket_members if "reach" in items.columns else _bucket_members
        )
        members = store(get_members(items, store))
        features = items.drop("buckets", "bulk", "reach")
        roots = store(
            _find_components(self._links(self._home_tiles(members), features, store))
        )

        labelled = store(_with_roots(members.select("item", "bucket"), roots))
        unresolved = labelled.join(store(_multi_cluster_buckets(labelled)), "bucket")
        extra_links = self._links(self._stray_tiles(unresolved), features, store)
        return (
            roots
            if extra_links.isEmpty()
            else store(_find_components(roots.union(extra_links)))
        )

    def _home_tiles(self, members: DataFrame) -> DataFrame:
        largest = (
            members.groupBy("item")
            .agg(F.max(F.struct("n", "bucket")).alias("home"))
            .select("item", "home.*")
        )
        is_sampled = F.pmod(F.xxhash64("item", "bucket"), "n") < _PIVOTS_PER_BUCKET
        is_pivot = (F.col("n") > self.tile_size) & (F.col("is_hub") | is_sampled)
        pivots = members.filter(is_pivot).select(
            "item", "bucket", F.explode(self._all_parts("n"))
        )
        partitions = largest.select(
            "item", "bucket", self._own_part("n").alias("part")
        ).union(pivots)
        return partitions.select(
            "item",
            F.col("item").alias("root"),
            F.xxhash64("bucket", "part").alias("tile"),
        )

    def _stray_tiles(self, unresolved: DataFrame) -> DataFrame:
        """Assign items to tiles for the second pass.

        Tile (i, j) holds partition i of all the bucket's items and partition j of those outside its largest cluster.
        """
        row_tiles = F.transform(
            self._all_parts("strays"),
            lambda j: F.xxhash64("bucket", self._own_part("n"), j),
        )
        col_tiles = F.transform(
            self._all_parts("n"),
            lambda i: F.xxhash64("bucket", i, self._own_part("strays")),
        )
        tiles = F.when(F.col("root") == F.col("largest"), row_tiles).otherwise(
            F.array_union(row_tiles, col_tiles)
        )
        return unresolved.select("item", "root", F.explode(tiles).alias("tile"))

    def _own_part(self, size_col: str) -> Column:
        return F.pmod(F.xxhash64("item"), F.ceil(F.col(size_col) / self.tile_size))

    def _all_parts(self, size_col: str) -> Column:
        return F.sequence(F.lit(0), F.ceil(F.col(size_col) / self.tile_size) - 1)

    def _links(
        self, tiles: DataFrame, features: DataFrame, store: Materializer
    ) -> DataFrame:
        return store(
            map_groups(
                tiles.join(features, "item"),
                "tile",
                self._link_tile,
                "item BINARY, root BINARY",
            )
        )

    def _link_tile(self, tile: pa.Table) -> Iterator[Columns]:
        """Link each known cluster in the tile to its smallest reachable root, skipping comparisons within a cluster."""
        roots, labels, sizes = np.unique(
            tile["root"].to_numpy(), return_inverse=True, return_counts=True
        )
        is_linked = self.test_for(tile)
        size_order = np.argsort(sizes[labels], kind="stable")
        for pos, row_idx in enumerate(size_order[:-1]):
            remaining = size_order[pos + 1 :]
            candidates = remaining[labels[remaining] != labels[row_idx]]
            if not len(candidates):
                break
            linked_labels = np.append(
                labels[candidates[is_linked(row_idx, candidates)]], labels[row_idx]
            )
            label_map = np.arange(len(roots))
            label_map[linked_labels] = linked_labels.min()
            labels = label_map[labels]
        old_roots = tile["root"].to_numpy()
        new_roots = roots[labels]
        yield old_roots[old_roots != new_roots], new_roots[old_roots != new_roots]


def _bucket_members(items: DataFrame, store: Materializer) -> DataFrame:
    """Return (item, bucket) rows for buckets with multiple items, with the bucket size n and is_hub set to false."""
    members = items.select("item", F.explode("buckets").alias("bucket"))
    return members.join(
        store(count_by(members, "bucket").filter("n > 1")), "bucket"
    ).withColumn("is_hub", F.lit(False))


def _candidate_bucket_members(items: DataFrame, store: Materializer) -> DataFrame:
    """Like `_bucket_members`, but prune members that cannot link. is_hub flags each bucket's highest-reach item."""
    members = items.select(
        "item", "bulk", "reach", F.explode("buckets").alias("bucket")
    )
    # Add a fractional tie-breaker so items with equal reach are not all hubs. Comparisons with bulk are unaffected.
    reach = F.col("reach") + F.pmod(F.xxhash64("item"), F.lit(1 << 32)) / (1 << 32)
    bounds = F.min("bulk").alias("least_bulk"), F.max(reach).alias("most_reach")
    buckets = store(
        members.groupBy("bucket").agg(F.count("*").alias("n"), *bounds).filter("n > 1")
    )
    candidates = members.join(buckets, "bucket").filter(
        "reach >= least_bulk AND bulk <= most_reach"
    )
    return candidates.select(
        "item", "bucket", "n", (reach == F.col("most_reach")).alias("is_hub")
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.distinct()).toDF("item", "root")


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "item", "left").withColumn("root", F.coalesce("root", "item"))


def _multi_cluster_buckets(labelled: DataFrame) -> DataFrame:
    """Return buckets that contain multiple clusters, deduplicating those with identical members.

    Each row has the bucket size (n), the root of its largest cluster (largest) and the number of other items (strays).
    """
    clusters = labelled.groupBy("bucket", "root").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("item")).alias("digest")
    )
    buckets = clusters.groupBy("bucket").agg(
        F.sum("size").alias("n"),
        F.max(F.struct("size", "root"))["root"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("strays"),
        F.bit_xor("digest").alias("digest"),
    )
    bucket_groups = buckets.filter("strays > 0").groupBy(
        "digest", "n", "largest", "strays"
    )
    return bucket_groups.agg(F.min("bucket").alias("bucket")).drop("digest")
