"""Format conversations as training text with a loss mask, using any chat template."""

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import chain, count, groupby, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, lower, struct

from auditsift.functions.columns import integer_divide
from auditsift.llm.batches import map_rows
from auditsift.llm.chat_templates import TAGGED_TURNS, Message, Template, locate_turns
from auditsift.llm.inputs import null_to_empty

_MASK_SCHEMA = "array<struct<start: long, end: long>>"
_EXAMPLE_SCHEMA = (
    "conv_id long, first_turn long, part int, text string, "
    "turns array<struct<role: string, start: long, end: long, content_start: long, content_end: long>>, "
    f"loss_mask {_MASK_SCHEMA}, rewrites_history boolean, whole boolean"
)
_FORMATTED_SCHEMA = f"formatted struct<text: string, loss_mask: {_MASK_SCHEMA}, rewrites_history: boolean>"
_DIGESTS_SCHEMA = (
    "digests struct<n_turns: long, turns_sha256: binary, loss_chars: long, loss_sha256: binary, "
    "formatted_chars: long, rewrites_history: boolean>"
)


def format_conversations(
    turns_df: DataFrame,
    template: Template = TAGGED_TURNS,
    trained_roles: Collection[str] = ("assistant",),
    max_turns: int = 64,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has its ``text``, the spans of its ``turns``, a ``loss_mask`` covering the content of the
    ``trained_roles``, and a flag for whether the template ``rewrites_history`` on it. Offsets are code points.

    A conversation is split into a new example at every multiple of ``max_turns`` and after that many rows.
    Its examples are ordered by ``first_turn`` (nulls last), then ``part``. Splitting bounds the quadratic
    cost of rendering prefixes and distributes a very long conversation across tasks. An example is
    ``whole`` if it is the only one for its conversation and every ``turn`` is non-null and below ``max_turns``.

    A null role or text is treated as empty, and texts are never truncated. Rows with a null turn sort
    last. Ties on turn are broken by role, then text, and duplicate rows are kept.
    Rows with a null id form one conversation.
    """

    def format_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, bucket), group in groupby(rows, key=lambda row: row[:2]):
            lookahead = list(islice(group, max_turns + 1))
            is_whole = (
                bucket == 0
                and len(lookahead) <= max_turns
                and not any(row[2] for row in lookahead)
            )
            turns = (row[3:] for row in chain(lookahead, group) if not row[2])
            for part in count():
                if not (chunk := list(islice(turns, max_turns))):
                    break
                messages = [
                    Message(role, template.escape(text)) for _, role, text in chunk
                ]
                text, spans, rewrites_history = locate_turns(template.render, messages)
                turn_spans = [
                    (message.role, *span) for message, span in zip(messages, spans)
                ]
                loss_mask = [
                    (start, end)
                    for role, _, _, start, end in turn_spans
                    if role in trained_roles
                ]
                yield conv_id, chunk[0][
                    0
                ], part, text, turn_spans, loss_mask, rewrites_history, is_whole

    typed_df = turns_df.select(
        col("conv_id").cast("long"), col("turn").cast("long"), "role", "text"
    )
    bucket = integer_divide(col("turn"), max_turns)
    # A marker row in a conversation's first bucket signals that other buckets exist, which avoids a join.
    markers_df = typed_df.filter(~bucket.eqNullSafe(0)).select(
        "conv_id", lit(0).alias("turn"), lit(True).alias("notice")
    )
    sorted_df = (
        typed_df.unionByName(markers_df.distinct(), allowMissingColumns=True)
        .withColumn("stretch", bucket)
        .repartition("conv_id", "stretch")
        .sortWithinPartitions(*map(asc_nulls_last, ["conv_id", "turn", "role", "text"]))
        .select(
            "conv_id",
            "stretch",
            "notice",
            "turn",
            null_to_empty("role").alias("role"),
            null_to_empty().alias("text"),
        )
    )
    return map_rows(sorted_df, format_partition, _EXAMPLE_SCHEMA)


def compute_round_trip_digests(
    examples_df: DataFrame, template: Template = TAGGED_TURNS
) -> DataFrame:
    """Compute each conversation's digests from only its formatted text and mask, to validate against the source.

    ``turns_sha256`` covers the role, a line feed, the text and a line feed of each turn. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text selected by the loss mask.

    A ``whole`` example is hashed before the shuffle. SHA-256 is sequential, so the examples of any other
    conversation are shuffled to a single task and streamed through it one at a time.
    """

    def hash_whole_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *key, is_whole, formatted in rows:
            yield (
                (*key, None, _compute_digests([formatted], template))
                if is_whole
                else (*key, formatted, None)
            )

    def hash_split_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, precomputed), parts in groupby(rows, key=lambda row: row[:2]):
            yield conv_id, precomputed or _compute_digests(
                (row[2] for row in parts), template
            )

    formatted = struct("text", "loss_mask", "rewrites_history").alias("formatted")
    partially_hashed_df = map_rows(
        examples_df.select("conv_id", "first_turn", "part", "whole", formatted),
        hash_whole_examples,
        f"conv_id long, first_turn long, part int, {_FORMATTED_SCHEMA}, {_DIGESTS_SCHEMA}",
    )
    sorted_df = partially_hashed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("first_turn"), "part"
    )
    return (
        map_rows(
            sorted_df.select("conv_id", "digests", "formatted"),
            hash_split_conversations,
            f"conv_id long, {_DIGESTS_SCHEMA}",
        )
        .select("conv_id", "digests.*")
        .withColumns(
            {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
        )
    )


def _compute_digests(examples: Iterable[dict], template: Template) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for example in examples:
        text = example["text"]
        messages = template.parse(text)
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]])
            for span in example["loss_mask"]
        )
        turns_hash.update(
            "".join(
                f"{role}\n{template.unescape(content)}\n" for role, content in messages
            ).encode()
        )
        loss_hash.update(loss_text.encode())
        totals["n_turns"] += len(messages)
        totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(text)
        totals["rewrites_history"] |= example["rewrites_history"]
    return {
        **totals,
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }
