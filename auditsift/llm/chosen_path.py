"""Candidate generation with the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join". Each tree routes
sets to branches by their MinHash tokens, so similar sets tend to land in the same node. Sets in a small
node are compared pairwise on their tokens. A large node is split again, unless its members are too
similar for splitting to separate them, in which case all of them become candidates.

A node that fits in one task is expanded to its leaves locally. A larger node is distributed across tasks and
expanded one level per Spark job. Pairs are never materialized as rows: a task returns one link per candidate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from auditsift.llm.arrays import label_connected_components, splitmix64
from auditsift.llm.batches import Batches, Columns, map_batches, text_bytes
from auditsift.operators.frames import union_all
from auditsift.operators.joins import lookup_join
from auditsift.workspace import stage

_ROOT_TOKENS = 2
_BRANCHES = 2


@dataclass(frozen=True)
class Forest:
    """Search parameters for finding pairs with a Jaccard similarity of at least ``percent``.

    ``recall`` is the probability of finding a pair exactly at that threshold; it is higher for more similar pairs.
    A node of up to ``leaf_size`` sets is a leaf, and one of up to ``task_size`` fits in a single task.
    """

    percent: int = 75
    recall: float = 0.9999
    tokens: int = 128
    leaf_size: int = 32
    task_size: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            50 < self.percent < 100
            and 0 < self.recall < 1
            and 1 < self.leaf_size <= self.task_size
        ):
            raise ValueError(
                "Need 50 < percent < 100, 0 < recall < 1 and 1 < leaf_size <= task_size."
            )
        if self.trees * _ROOT_TOKENS > self.tokens:
            raise ValueError(
                f"This recall needs at least {self.trees * _ROOT_TOKENS} tokens."
            )

    @property
    def trees(self) -> int:
        """The number of trees needed to reach the target recall.

        A pair must share the root's tokens. Below the root it follows each of two branches with probability
        ``s``, its similarity, so the miss probability is at most ``((1 - s) / s) ** 2`` regardless of tree depth.
        """
        similarity = self.percent / 100
        tree_recall = similarity**_ROOT_TOKENS * (
            1 - ((1 - similarity) / similarity) ** 2
        )
        return math.ceil(math.log(0.9 * (1 - self.recall)) / math.log(1 - tree_recall))

    @property
    def min_agreement(self) -> int:
        """The number of tokens a candidate pair must share. Uses the remaining 10% of the false negative budget."""
        similarity, n = self.percent / 100, self.tokens
        probabilities = (
            math.comb(n, k) * similarity**k * (1 - similarity) ** (n - k)
            for k in range(n)
        )
        return sum(
            miss_rate <= 0.1 * (1 - self.recall)
            for miss_rate in accumulate(probabilities)
        )

    @property
    def dense_agreement(self) -> float:
        """The mean number of shared tokens at or above which a large node stops splitting."""
        return self.tokens * self.percent / 150

    def roots(self, minhashes: np.ndarray) -> np.ndarray:
        """Return each set's root node in each tree. Trees use disjoint token positions for their roots."""
        nodes = np.arange(self.trees)[None, :]
        for level in range(_ROOT_TOKENS):
            nodes = (
                splitmix64(nodes)
                + minhashes[:, level * self.trees : (level + 1) * self.trees]
            )
        return nodes.view(np.int64)


class _Members(NamedTuple):
    """Sets assigned to tree nodes, stored contiguously by node."""

    nodes: np.ndarray
    ids: np.ndarray
    tokens: np.ndarray

    def take(self, selector: np.ndarray) -> "_Members":
        return _Members(*[values[selector] for values in self])

    def agreement(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (self.tokens[left] == self.tokens[right]).sum(axis=1, dtype=np.int32)

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and size of each member's node."""
        bounds = np.flatnonzero(np.r_[True, self.nodes[1:] != self.nodes[:-1], True])
        sizes = np.diff(bounds)
        return np.repeat(bounds[:-1], sizes), np.repeat(sizes, sizes)

    def likeness(self) -> np.ndarray:
        """Count the tokens each member shares with the next member of its node, which is effectively random."""
        (starts, sizes), indices = self.runs(), np.arange(len(self.ids))
        return self.agreement(indices, starts + (indices - starts + 1) % sizes)

    def children(self) -> "_Members":
        """Split each node on sampled token positions, creating one child per distinct token at each position."""
        indices = np.tile(np.arange(len(self.ids)), _BRANCHES)
        branches = splitmix64(
            splitmix64(self.nodes) + np.arange(_BRANCHES, dtype=np.uint64)[:, None]
        ).ravel()
        nodes = (
            splitmix64(branches) + self.tokens[indices, branches % self.tokens.shape[1]]
        ).view(np.int64)
        order = np.argsort(nodes, kind="stable")
        return self.take(indices[order])._replace(nodes=nodes[order])


def find_candidate_links(
    signatures_df: DataFrame, forest: Forest, staging_dir: str
) -> DataFrame:
    """Return ``source``-``target`` links that connect all candidate pairs, directly or transitively.

    ``signatures_df`` has ``doc_id``, ``roots``, and ``tokens`` with one byte per MinHash value. The result
    is backed by tables written under ``staging_dir``.
    """
    members_df = signatures_df.select(
        "doc_id", explode("roots").alias("node"), lit(0).alias("likeness")
    )
    is_child = col("likeness").isNotNull()
    link_dfs = []
    while True:
        node_stats_df = members_df.groupBy("node").agg(
            count("*").alias("size"),
            F.min("doc_id").alias("first"),
            (avg("likeness") >= forest.dense_agreement).alias("dense_parent"),
        )
        member_hash = xxhash64("doc_id", "node")
        partitioned_df = (
            lookup_join(
                members_df.drop("likeness"),
                node_stats_df.filter(col("size") > 1),
                ["node"],
                "inner",
            )
            .join(signatures_df.select("doc_id", "tokens"), "doc_id")
            .repartition(
                "node", pmod(member_hash, ceil(col("size") / forest.task_size))
            )
            .sortWithinPartitions("node", member_hash)
        )
        expanded_df, counts = stage(
            map_batches(
                partitioned_df,
                partial(_expand_nodes, forest),
                "doc_id long, target long, likeness int",
            ),
            staging_dir,
            descending=count_if(is_child),
        )
        link_dfs.append(
            expanded_df.filter(~is_child).select(
                col("doc_id").alias("source"), "target"
            )
        )
        if not counts["descending"]:
            return union_all(link_dfs)
        members_df = (
            expanded_df.filter(is_child)
            .withColumnRenamed("target", "node")
            .dropDuplicates(["doc_id", "node"])
        )


def _expand_nodes(forest: Forest, batches: Batches) -> Iterator[Columns]:
    """Yield columns that map each set to a linked set (null ``likeness``) or a child node (non-null ``likeness``)."""
    for batch in _rebatch_by_node(batches, forest.task_size):
        tokens = text_bytes(batch["tokens"])[0].reshape(-1, forest.tokens)
        members = _Members(batch["node"].to_numpy(), batch["doc_id"].to_numpy(), tokens)
        is_distributed = batch["size"].to_numpy() > forest.task_size
        # No task sees all of a distributed node, so every task uses the density measured at the parent.
        is_dense = is_distributed & batch["dense_parent"].to_numpy(zero_copy_only=False)
        if is_dense.any():
            yield members.ids[is_dense], batch["first"].to_numpy()[is_dense], pa.nulls(
                is_dense.sum()
            )
        if (is_distributed & ~is_dense).any():
            parents = members.take(is_distributed & ~is_dense)
            children = parents._replace(ids=np.arange(len(parents.ids))).children()
            yield parents.ids[children.ids], children.nodes, parents.likeness()[
                children.ids
            ]
        if not is_distributed.all():
            sources, targets = _link_within_nodes(members.take(~is_distributed), forest)
            yield sources, targets, pa.nulls(len(sources))


def _link_within_nodes(
    members: _Members, forest: Forest
) -> tuple[np.ndarray, np.ndarray]:
    """Expand complete nodes to their leaves and link each candidate to the smallest id in its component."""
    ids, id_indices = np.unique(members.ids, return_inverse=True)
    members = members._replace(ids=id_indices)
    labels = np.arange(len(ids))
    min_agreement = forest.min_agreement
    while len(members.ids):
        starts, sizes = members.runs()
        is_leaf = sizes <= forest.leaf_size
        is_dense = ~is_leaf & (
            np.bincount(starts, members.likeness())[starts]
            >= forest.dense_agreement * sizes
        )
        pairs = [
            (np.arange(len(ids)), labels),
            (members.ids[is_dense], members.ids[starts[is_dense]]),
        ]
        left = np.flatnonzero(is_leaf)
        for offset in range(1, forest.leaf_size):
            left = left[left + offset < starts[left] + sizes[left]]
            matches = left[members.agreement(left, left + offset) >= min_agreement]
            pairs.append((members.ids[matches], members.ids[matches + offset]))
        labels = label_connected_components(len(ids), *np.concatenate(pairs, axis=1))
        members = members.take(~is_leaf & ~is_dense).children()
    is_linked = ids != ids[labels]
    return ids[is_linked], ids[labels][is_linked]


def _rebatch_by_node(batches: Batches, task_size: int) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that a node that fits in one task is never split across batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        nodes = batch["node"].to_numpy()
        split_idx = (
            len(batch)
            if batch["size"][-1].as_py() > task_size
            else int(np.searchsorted(nodes, nodes[-1]))
        )
        carryover = [batch[split_idx:]] if split_idx < len(batch) else []
        if split_idx:
            yield batch[:split_idx]
    yield from carryover
