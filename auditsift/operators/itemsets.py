"""Level-wise (Apriori-style) frequent itemset mining with a maximum itemset size.

Spark's FP-growth has no size limit, so twenty items that always co-occur produce a million itemsets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    posexplode,
    product,
    size,
    sort_array,
)

from auditsift.operators.frames import COPIES_COLUMN, collapse_copies, union_all
from auditsift.operators.joins import broadcast_if_small
from auditsift.workspace import checkpoint, checkpoint_with_metrics


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, support_divisor: int, max_size: int
) -> DataFrame:
    """Return ``itemset``, ``basket_count`` and ``lift`` for frequent itemsets of up to ``max_size`` items.

    ``baskets`` must have ``items``, an array of distinct strings. An itemset is frequent if it occurs in
    at least ``min_baskets`` baskets and at least ``1 / support_divisor`` of all baskets. Baskets are pruned
    to their frequent items, duplicates are collapsed into weighted rows, and only frequent itemsets are
    extended. Candidates are aggregated map-side, so only counts are shuffled.
    """
    weighted, metrics = checkpoint_with_metrics(
        collapse_copies(baskets.select(sort_array("items").alias("items"))),
        baskets=F.sum(COPIES_COLUMN),
    )
    num_baskets = metrics["baskets"] or 1
    support = col("basket_count")

    def count_frequent(occurrences: DataFrame) -> DataFrame:
        counts = occurrences.groupBy("itemset").agg(
            F.sum(COPIES_COLUMN).alias("basket_count")
        )
        return broadcast_if_small(
            counts.filter(
                (support >= min_baskets) & (support * support_divisor >= num_baskets)
            )
        )

    levels = [
        count_frequent(
            weighted.withColumn("item", explode("items")).withColumn(
                "itemset", array("item")
            )
        )
    ]
    item_support = levels[0].select(
        col("itemset")[0].alias("item"), (support / num_baskets).alias("share")
    )
    # The number of frequent items is at most ``support_divisor`` times the average basket size.
    frequent_items = item_support.agg(collect_list("item")).scalar()
    occurrences = checkpoint(
        weighted.withColumn("rest", array_intersect("items", frequent_items))
        .groupBy("rest")
        .agg(F.sum(COPIES_COLUMN).alias(COPIES_COLUMN))
        .withColumn("itemset", array().cast("array<string>"))
    )
    while len(levels) < max_size:
        occurrences = _extend_itemsets(occurrences).join(
            levels[-1], "itemset", "left_semi"
        )
        levels.append(count_frequent(_extend_itemsets(occurrences)))

    return (
        union_all(levels)
        .withColumn("item", explode("itemset"))
        .join(item_support, "item")
        .groupBy("itemset", support)
        .agg((support / num_baskets / product("share")).alias("lift"))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate every one-item extension of each ``itemset`` from ``rest``, the basket items that sort after it."""
    return occurrences.select("*", posexplode("rest").alias("position", "item")).select(
        array_append("itemset", col("item")).alias("itemset"),
        F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        COPIES_COLUMN,
    )
