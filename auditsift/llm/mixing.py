"""Mix sources according to target weights, in fixed-size token blocks. Here, a token is a word.

The documents of each source are concatenated in pseudorandom order and split into blocks. Each output
shard samples how many of its slots to assign to each source. A source's slots iterate over its blocks
in the order of a keyed permutation that changes every epoch, and blocks are joined to slots by index.

Only sizes and positions are shuffled until text is requested. The same rows and seed produce the same
mix, regardless of partitioning.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from auditsift.functions.columns import bind, integer_divide
from auditsift.llm.batches import Batches, Columns, map_batches
from auditsift.llm.inputs import WORD, load_corpus_table, null_to_empty, words
from auditsift.llm.slots import ShardSlotPlan
from auditsift.operators.frames import COPIES_COLUMN, collapse_copies, explode_copies
from auditsift.operators.joins import broadcast_if_small
from auditsift.workspace import save

Weights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)

# Number of buckets for each source's prefix sum, so that no single task processes all of a large source.
_STRETCHES = 4096
# Maximum number of duplicates that one task joins to a row's text.
_COPIES_PER_TASK = 4096


@dataclass(frozen=True)
class MixSettings:
    """The mix contains ``budget`` times the corpus token count, using each source at most ``max_epochs`` times.

    The source table is collected and broadcast, so a corpus with more than ``max_sources`` is rejected.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 1024
    shard_blocks: int = 4096
    seed: int = 0
    max_sources: int = 100_000


@dataclass(frozen=True)
class Mix:
    """A planned mix of ``docs``.

    ``pieces`` has one row per document piece (its overlap with a block) and slot that samples that block.
    An unsampled piece has one row with a null slot. ``sizes`` has each distinct row with its ``copies`` count.
    """

    docs: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def report(self) -> DataFrame:
        """Return ``size``, ``source_size``, source ``target`` and sampled tokens (``taken``) per row of ``docs``."""
        report_cols = ["doc_id", "size", "source_size", "target"]
        totals_df = self.pieces.groupBy("key", "copy", "source", *report_cols).agg(
            F.sum("taken").alias("taken")
        )
        return totals_df.select(*report_cols, "taken", "source")

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot`` within it, ``source``, ``epoch``, ``block`` and ``tokens``.

        A block is partial only at the end of a source, or where a source's target is reached.
        """
        slot_cols = ["shard", "slot", "source", "epoch", "block"]

        def slice_pieces(tokens: Column) -> Column:
            return transform(
                "pieces",
                lambda piece: piece.withField("tokens", _slice_tokens(tokens, piece)),
            )

        pieces_df = self._with_documents([], *slot_cols, "offset").select(
            inline(bind(words("document.text"), slice_pieces))
        )
        sorted_pieces = sort_array(collect_list(struct("offset", "tokens")))
        return pieces_df.groupBy(*slot_cols).agg(
            flatten(sorted_pieces["tokens"]).alias("tokens")
        )

    def documents(self) -> DataFrame:
        """Return the mix with the schema of ``docs``, with one row each time a document is sampled.

        If a source's last epoch samples only some blocks of a document, each piece becomes a row
        with its own ``text``, and its own ``n_chars`` if that column exists.
        """

        def slice_pieces(spaced_words: Column) -> Column:
            return transform(
                "pieces",
                lambda piece: with_text(
                    array_join(_slice_tokens(spaced_words, piece), "")
                ),
            )

        def with_text(text: Column) -> Column:
            row = col("document").withField("text", text)
            dtypes = dict(self.docs.dtypes)
            return (
                row.withField("n_chars", length(text).cast(dtypes["n_chars"]))
                if "n_chars" in dtypes
                else row
            )

        piece_rows = bind(
            regexp_extract_all("document.text", lit(rf"{WORD}[\x20\x09-\x0D]*"), 0),
            slice_pieces,
        )
        output_rows = when(col("whole"), array("document")).otherwise(piece_rows)
        return self._with_documents(["epoch"]).select(inline(output_rows))

    def _with_documents(self, group_cols: list[str], *piece_fields: str) -> DataFrame:
        """Group each row's sampled pieces and join its ``document``, so that text is shuffled and split only once."""
        sampled_df = (
            self.pieces.filter(col("taken") > 0)
            .groupBy("key", "copy", "size", *group_cols)
            .agg(
                collect_list(struct("first", "taken", *piece_fields)).alias("pieces"),
                (F.sum("taken") == col("size")).alias("whole"),
            )
        )
        keyed_df = self.docs.select(
            _row_key().alias("key"), struct("*").alias("document")
        )
        joined_df = sampled_df.filter(col("copy") <= _COPIES_PER_TASK).join(
            keyed_df.dropDuplicates(["key"]), "key"
        )
        hot_keys_df = self.sizes.filter(col(COPIES_COLUMN) > _COPIES_PER_TASK).select(
            "key", _salt(COPIES_COLUMN).alias("salts")
        )
        if hot_keys_df.isEmpty():
            return joined_df
        salted_df = (
            keyed_df.join(broadcast_if_small(hot_keys_df), "key")
            .dropDuplicates(["key"])
            .select("key", "document", explode(sequence(lit(1), "salts")).alias("salt"))
        )
        # The join's output is far larger than its input, so Spark must not coalesce these partitions by input size.
        n_partitions = int(
            self.docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        overflow_df = sampled_df.filter(col("copy") > _COPIES_PER_TASK).withColumn(
            "salt", _salt("copy")
        )
        return joined_df.unionByName(
            overflow_df.repartition(n_partitions, "key", "salt")
            .join(salted_df, ["key", "salt"])
            .drop("salt")
        )


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> Mix:
    """Plan a mix of ``docs`` (``doc_id``, ``text``, ``source``) that meets each source's token target exactly.

    ``weights`` maps sources to weights, or is a callable that builds the mapping from the source names, sorted
    by code point with null last. Sources without a weight are excluded, and null is treated as a regular source.

    Null or empty text has size 0 and is never sampled. A long text spans as many blocks as it needs.
    Duplicate rows are counted separately, and ids may be null. Rows that match on all three columns
    are duplicates: an arbitrary one supplies the remaining columns for all of them.
    """
    spark = docs.sparkSession
    sizes_df = save(
        collapse_copies(
            docs.select(
                _row_key().alias("key"),
                "doc_id",
                col("source").cast("string"),
                size(words()).cast("long").alias("size"),
            )
        )
    ).withColumn("total", col("size") * col(COPIES_COLUMN))
    source_sizes = dict(
        sizes_df.groupBy("source").agg(F.sum("total")).take(settings.max_sources + 1)
    )
    if len(source_sizes) > settings.max_sources:
        raise ValueError(
            f"There are over {settings.max_sources} sources. Group them, or raise max_sources."
        )
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    sizes = [source_sizes[name] for name in names]
    source_weights = weights(names) if callable(weights) else weights
    targets = allocate_budget(
        sizes,
        [source_weights.get(name, 0) for name in names],
        settings.budget,
        settings.max_epochs,
    )

    sources_df = spark.createDataFrame(
        pa.table(
            {
                "name": pa.array(names, pa.string()),
                "number": pa.array(range(len(names)), pa.int32()),
                "source_size": pa.array(sizes, pa.int64()),
                "target": pa.array(map(float, targets), pa.float64()),
            }
        )
    )
    indexed_df = sizes_df.join(
        broadcast(sources_df), col("source").eqNullSafe(col("name"))
    ).drop("name")
    plan = ShardSlotPlan(
        sizes,
        list(map(round, targets)),
        settings.block_tokens,
        settings.shard_blocks,
        settings.seed,
    )
    n_sampled = greatest(
        least("length", coalesce("slot_tokens", lit(0)) - col("offset")), lit(0)
    )
    pieces_df = _pack_blocks(indexed_df, settings).join(
        _slots(spark, plan), ["number", "block"], "left"
    )
    return Mix(docs, sizes_df, pieces_df.withColumn("taken", n_sampled))


def allocate_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Allocate token targets by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("A weight can't be negative.")
    weights, targets = list(map(Fraction, weights)), [Fraction(0)] * len(sizes)
    remaining_tokens = Fraction(budget) * sum(sizes)
    remaining_weight = sum(weights)
    # Sources reach their cap in this order, so a single pass is enough.
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[i] = min(
            remaining_tokens * weights[i] / remaining_weight,
            Fraction(max_epochs * sizes[i]),
        )
        remaining_tokens = remaining_tokens - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def rotating_weights(names: list[str | None]) -> dict[str | None, int]:
    """Assign weights of 1, 2 and 3 to the sources in round-robin order."""
    return {name: 1 + position % 3 for position, name in enumerate(names)}


def _row_key() -> Column:
    """Build a string join key. A saved struct key would be cast in the join, causing an extra shuffle of the text."""
    return concat_ws(":", F.hex(xxhash64(null_to_empty(), "source")), "doc_id")


def _salt(copy_col: str) -> Column:
    return integer_divide(col(copy_col) - 1, _COPIES_PER_TASK)


def _slice_tokens(tokens: Column, piece: Column) -> Column:
    return F.slice(tokens, (piece["first"] + 1).cast("int"), piece["taken"].cast("int"))


def _pack_blocks(df: DataFrame, settings: MixSettings) -> DataFrame:
    """Return a row per document and ``block``, mapping ``length`` tokens from index ``first`` to a block ``offset``."""

    def exclusive_cumsum(size_col: str, window: Window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(size_col)

    bucket_cols = ["number", "stretch"]
    block_size = settings.block_tokens
    df = df.withColumn(
        "stretch", pmod(xxhash64("key", lit(settings.seed)), lit(_STRETCHES))
    )
    offsets_df = (
        df.groupBy(*bucket_cols)
        .agg(F.sum("total").alias("total"))
        .select(
            *bucket_cols,
            exclusive_cumsum(
                "total", Window.partitionBy("number").orderBy("stretch")
            ).alias("base"),
        )
    )
    local_offset = exclusive_cumsum(
        "total", Window.partitionBy(*bucket_cols).orderBy("key")
    )
    joined_df = (
        df.join(offsets_df, bucket_cols)
        .withColumn("base", col("base") + local_offset)
        .drop("stretch", "total")
    )
    start = col("start")
    end = col("start") + col("size")
    block_start = col("block") * block_size
    block_ids = sequence(
        integer_divide(start, block_size),
        integer_divide(greatest(end - 1, start), block_size),
    )
    return (
        explode_copies(joined_df, "copy")
        .withColumn("start", col("base") + (col("copy") - 1) * col("size"))
        .withColumn("block", explode(block_ids))
        .withColumns(
            {
                "first": greatest(block_start - start, lit(0)),
                "offset": greatest(start - block_start, lit(0)),
                "length": least(end, block_start + block_size)
                - greatest(start, block_start),
            }
        )
        .drop(COPIES_COLUMN, "base", "start")
    )


def _slots(spark: SparkSession, plan: ShardSlotPlan) -> DataFrame:
    def generate_slots(batches: Batches) -> Iterator[Columns]:
        return (
            plan.shard_slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    n_partitions = max(
        min(plan.shards, int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )
    # Materialise the slots, or Spark would underestimate their size from the shard range and broadcast them.
    return save(
        map_batches(
            spark.range(plan.shards, numPartitions=n_partitions),
            generate_slots,
            "shard long, slot long, number int, epoch long, block long, slot_tokens long",
        )
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, using round-robin source weights of 1, 2 and 3."""
    return mix_sources(
        load_corpus_table(spark, data_dir, "documents"), rotating_weights
    ).report()
