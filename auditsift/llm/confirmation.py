"""Exact verification of near-duplicate groups within candidate clusters, using full shingle sets.

A cluster that fits in one block is verified by a single task. A larger one is partitioned into blocks, with a
few hub documents replicated to all of them. Documents that a block connects to the best-connected hub form
the cluster's core, and do not need to be compared with core documents in other blocks.

Most non-core documents fall below the similarity threshold because of their unique text. Shingles exclusive
to a document give an upper bound on its overlap with any other member, so counting them prunes it without a
comparison. Only the remaining non-core documents are compared with every block, and no task holds more than two blocks.

Many non-core documents indicate further groups in the cluster, such as copies of another version of a
template. The core is then peeled off: it is compared only with the non-core documents that pass a second
bound, and the rest of the cluster is reprocessed with new hubs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from auditsift.llm.arrays import label_connected_components
from auditsift.llm.batches import map_rows
from auditsift.llm.shingles import build_shingle_sets, find_similar_pairs
from auditsift.operators.frames import union_all
from auditsift.operators.graphs import connected_components
from auditsift.operators.joins import broadcast_if_small, lookup_join
from auditsift.workspace import save, stage

_NUM_HUBS = 8
# Fraction of a core kept for the next pass when peeling: the members most likely to match non-core documents.
_STAYING_SHARE = 0.1
# Peeling must shrink a cluster by this fraction, so the number of passes is logarithmic in its size.
_MIN_PEELED_FRACTION = 1 / 16
_MEMBER_KEYS = ["cluster", "text_hash"]
_SETTLED_SCHEMA = (
    "cluster long, node long, leader long, divided boolean, core boolean, load double, text_hash long, "
    "n_shingles long, in_pivot long, text string, beyond_hubs array<long>"
)


@dataclass(frozen=True)
class SimilarityVerifier:
    """Links documents whose shingles of ``width`` words have a Jaccard similarity of at least ``percent``.

    A block holds about ``block_documents`` documents or ``block_shingles`` shingles, whichever limit comes first.
    """

    width: int
    percent: int
    block_documents: int
    block_shingles: int = 1 << 20

    def leaders(
        self, candidates_df: DataFrame, texts_df: DataFrame, staging_dir: str
    ) -> DataFrame:
        """Map each linked ``node`` to its ``leader``, the smallest id in its component. Leaders get no row.

        ``candidates_df`` has ``doc_id``, ``text_hash``, ``n_shingles`` and ``cluster``. The first two are the join
        keys for looking up ``text`` in ``texts_df``. The result is backed by tables written under ``staging_dir``.
        """
        blocks_df, has_split_clusters = self._settle(
            candidates_df, texts_df, staging_dir
        )
        resolved_df = blocks_df.filter(
            ~col("divided") & (col("node") != col("leader"))
        ).select("node", "leader")
        if not has_split_clusters:
            return resolved_df
        link_dfs = [blocks_df.filter("divided").select("node", "leader")]
        while has_split_clusters:
            members_df = prune_candidates(
                blocks_df.filter(col("n_shingles").isNotNull()), self.percent
            )
            to_compare_df, remaining_df = peel_cores(
                members_df, self.percent, staging_dir
            )
            link_dfs.append(
                map_rows(
                    self._deal_tiles(to_compare_df),
                    self._link_tiles,
                    "node long, leader long",
                )
            )
            if remaining_df is None:
                break
            remaining_df = remaining_df.select(
                col("node").alias("doc_id"),
                "text_hash",
                "n_shingles",
                "cluster",
                "text",
            )
            blocks_df, has_split_clusters = self._settle(
                remaining_df,
                remaining_df.select("doc_id", "text_hash", "text"),
                staging_dir,
            )
            link_dfs.append(blocks_df.select("node", "leader"))
        return resolved_df.union(
            connected_components(union_all(link_dfs).toDF("source", "target"))
        )

    def _settle(
        self, candidates_df: DataFrame, texts_df: DataFrame, staging_dir: str
    ) -> tuple[DataFrame, bool]:
        """Return the links within each block, and whether any cluster spans multiple blocks."""
        blocks_df, counts = stage(
            map_rows(
                self._deal_blocks(candidates_df, texts_df),
                self._settle_blocks,
                _SETTLED_SCHEMA,
            ),
            staging_dir,
            divided=count_if("divided"),
        )
        return blocks_df, bool(counts["divided"])

    def _deal_blocks(self, candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
        load = greatest(
            col("n_shingles") / self.block_shingles, lit(1 / self.block_documents)
        )
        weighted_df = candidates_df.select(
            "doc_id", "text_hash", "cluster", least(load, lit(1.0)).alias("load")
        )
        totals_df = weighted_df.groupBy("cluster").agg(
            ceil(F.sum("load")).alias("blocks"), count("*").alias("size")
        )
        # Sample fewer hubs when documents are long, so that hubs fill at most half a block.
        hub_interval = greatest(ceil(col("size") / _NUM_HUBS), 2 * col("blocks"))
        assignments_df = lookup_join(
            weighted_df, totals_df, ["cluster"], "inner"
        ).select(
            *weighted_df.columns,
            "blocks",
            pmod("text_hash", "blocks").alias("home"),
            (pmod(xxhash64("text_hash"), hub_interval) == 0).alias("hub"),
        )
        target_blocks = when(col("hub"), sequence(lit(0), col("blocks") - 1)).otherwise(
            array("home")
        )
        return (
            texts_df.join(broadcast_if_small(assignments_df), ["doc_id", "text_hash"])
            .withColumn("block", explode(target_blocks))
            .repartition("cluster", "block")
            .sortWithinPartitions("cluster", "block", "doc_id", "text_hash")
            .select(
                "cluster",
                "block",
                "blocks",
                "doc_id",
                "home",
                "hub",
                "load",
                "text_hash",
                "text",
            )
        )

    def _settle_blocks(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for (cluster, block, n_blocks), members in groupby(
            rows, key=lambda row: row[:3]
        ):
            ids, home_blocks, is_hub, loads, hashes, texts = zip(
                *dict.fromkeys(row[3:] for row in members)
            )
            shingle_sets, is_hub = self._sets(texts), np.array(is_hub)
            left, right = find_similar_pairs(shingle_sets, self.percent)
            labels = label_connected_components(len(ids), left, right)
            # Every block sees the same hubs and hub-to-hub links, so all blocks select the same best hub.
            is_hub_link = is_hub[left] & is_hub[right]
            hub_scores = is_hub + np.bincount(
                np.r_[left[is_hub_link], right[is_hub_link]], minlength=len(ids)
            )
            best_hub = hub_scores.argmax()
            is_core = ((labels == labels[best_hub]) & is_hub.any()).tolist()
            in_neighborhood = np.isin(
                np.arange(len(ids)),
                np.r_[best_hub, left[right == best_hub], right[left == best_hub]],
            )
            hub_shingles, pivot = (
                _union(shingle_sets, mask & (n_blocks > 1))
                for mask in (is_hub, is_hub & in_neighborhood)
            )
            for idx, leader_idx in enumerate(labels.tolist()):
                content = None, None, None, None
                if n_blocks > 1 and home_blocks[idx] == block:
                    size = len(shingle_sets[idx])
                    non_hub_shingles = _set_difference(
                        shingle_sets[idx], hub_shingles
                    ).view(np.int64)
                    content = (
                        size,
                        size - len(_set_difference(shingle_sets[idx], pivot)),
                        texts[idx],
                        non_hub_shingles,
                    )
                yield cluster, ids[idx], ids[leader_idx], n_blocks > 1, is_core[
                    idx
                ], loads[idx], hashes[idx], *content

    def _deal_tiles(self, members_df: DataFrame) -> DataFrame:
        """Reassign members to blocks, non-core first, and pair each non-core block with itself and every later one."""
        block_counts_df = members_df.groupBy("cluster").agg(
            *[
                ceil(F.sum(when(condition, col("load")).otherwise(0))).alias(name)
                for name, condition in {
                    "stray_blocks": ~col("core"),
                    "core_blocks": col("core"),
                }.items()
            ]
        )
        n_non_core_blocks = col("stray_blocks")
        node_hash = xxhash64("node")
        block = when(
            col("core"), n_non_core_blocks + pmod(node_hash, "core_blocks")
        ).otherwise(pmod(node_hash, n_non_core_blocks))
        n_partners = when(col("core"), n_non_core_blocks).otherwise(
            n_non_core_blocks + col("core_blocks")
        )
        tile_keys = ["cluster", "low", "high"]
        return (
            lookup_join(
                members_df,
                broadcast_if_small(block_counts_df.filter(n_non_core_blocks > 0)),
                ["cluster"],
                "inner",
            )
            .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
            .withColumns(
                {"low": least(block, "partner"), "high": greatest(block, "partner")}
            )
            .select(*tile_keys, "leader", "text")
            .repartition(*tile_keys)
            .sortWithinPartitions(*tile_keys, "leader")
        )

    def _link_tiles(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, key=lambda row: row[:3]):
            leaders, texts = zip(*(row[3:] for row in members))
            labels = label_connected_components(
                len(leaders), *find_similar_pairs(self._sets(texts), self.percent)
            ).tolist()
            yield from {
                (leader, leaders[label])
                for leader, label in zip(leaders, labels)
                if leader != leaders[label]
            }

    def _sets(self, texts: tuple[str, ...]) -> list[np.ndarray]:
        return build_shingle_sets(pa.array(texts, pa.large_string()), self.width)


def prune_candidates(members_df: DataFrame, percent: int) -> DataFrame:
    """Drop members whose similarity to any other in their ``cluster`` has an upper bound below ``percent``.

    Each member has ``text_hash``, ``n_shingles`` and ``beyond_hubs``, its shingles that appear in no hub. The bound
    assumes that a member shares all of its non-exclusive shingles with the smallest eligible member, so some
    non-matching members may remain. The maximum possible overlap is added as ``shareable``.
    """
    exclusive_counts_df = (
        members_df.select(*_MEMBER_KEYS, explode("beyond_hubs").alias("shingle"))
        .groupBy("cluster", "shingle")
        .agg(count("*").alias("holders"), F.min("text_hash").alias("text_hash"))
        .filter(col("holders") == 1)
        .groupBy(*_MEMBER_KEYS)
        .agg(count("*").alias("exclusive"))
    )
    size = col("n_shingles")
    max_overlap = size - zeroifnull("exclusive")
    eligible_df = save(
        members_df.select(*_MEMBER_KEYS, size)
        .join(exclusive_counts_df, _MEMBER_KEYS, "left")
        .filter(100 * max_overlap >= percent * size)
    )
    min_sizes_df = eligible_df.groupBy("cluster").agg(F.min(size).alias("smallest"))
    candidates_df = lookup_join(eligible_df, min_sizes_df, ["cluster"], "inner").filter(
        (100 + percent) * max_overlap >= percent * (size + col("smallest"))
    )
    return members_df.join(
        broadcast_if_small(
            candidates_df.select(*_MEMBER_KEYS, max_overlap.alias("shareable"))
        ),
        _MEMBER_KEYS,
    )


def peel_cores(
    members_df: DataFrame, percent: int, staging_dir: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members to compare now and those to reprocess, if any. Each non-core link lies within one of the two.

    A cluster's pivot is the union of the shingles of its best hub and the hubs linked to it. A non-core and a core
    member share at most the former's shingles ``in_pivot`` plus the latter's ``shareable`` shingles outside the
    pivot, so they can match only if the non-core member's overlap score reaches the core member's required score.
    Each cluster gets a cutoff; core members at or above it are compared only with non-core members at or above it.
    """

    def sum_load(condition: Column) -> Column:
        return F.sum(when(condition, col("load")).otherwise(0))

    is_core = col("core")
    size = col("n_shingles")
    in_pivot = col("in_pivot")
    required_score = percent * size - (100 + percent) * (col("shareable") - in_pivot)
    overlap_score = (100 + percent) * in_pivot - percent * size
    meets_cutoff = when(is_core, required_score).otherwise(overlap_score) >= col("bar")
    cutoffs_df = (
        members_df.filter(is_core)
        .groupBy("cluster")
        .agg(percentile_approx(required_score, _STAYING_SHARE, 100).alias("bar"))
    )
    # Another pass costs about as much as comparing two non-core blocks with the whole cluster.
    saves_enough = sum_load(~is_core & ~meets_cutoff) > greatest(
        sum_load(~is_core & meets_cutoff), lit(2.0)
    )
    shrinks_enough = sum_load(is_core & meets_cutoff) >= _MIN_PEELED_FRACTION * F.sum(
        "load"
    )
    peeled_clusters_df, counts = stage(
        lookup_join(members_df, cutoffs_df, ["cluster"], "inner")
        .groupBy("cluster", "bar")
        .agg((saves_enough & shrinks_enough).alias("pays"))
        .filter("pays")
        .select("cluster", "bar"),
        staging_dir,
        clusters=count("*"),
    )
    if not counts["clusters"]:
        return members_df, None
    with_cutoff_df = lookup_join(members_df, peeled_clusters_df, ["cluster"])
    is_peeled = col("bar").isNotNull()
    return with_cutoff_df.filter(~is_peeled | meets_cutoff), with_cutoff_df.filter(
        is_peeled & ~(is_core & meets_cutoff)
    )


def _union(shingle_sets: list[np.ndarray], mask: np.ndarray) -> np.ndarray:
    return np.sort(
        np.concatenate([np.empty(0, np.uint64), *compress(shingle_sets, mask)])
    )


def _set_difference(values: np.ndarray, sorted_exclusions: np.ndarray) -> np.ndarray:
    return values[
        sorted_exclusions.searchsorted(values, "left")
        == sorted_exclusions.searchsorted(values, "right")
    ]
