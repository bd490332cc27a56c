"""Mix sources according to target weights, producing shards of fixed-length blocks.

Each source's documents are concatenated in pseudorandom order and split into blocks of words. Every shard samples
how many blocks it takes from each source. A source's draws are numbered across shards, a keyed permutation maps each
number to a block, and the blocks are joined by index. Each step is deterministic given the seed, so reruns and task
retries produce the same result. Planning uses only word counts, so text is not shuffled until it is packed.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.batches import per_text
from martwright.llm.tables import deduplicate_by_id
from martwright.llm.words import WORD_PATTERN, is_not_blank, splitmix64, split_words
from martwright.operators.joins import lookup
from martwright.operators.shaping import create_summary_df
from martwright.operators.skew import get_shuffle_partitions, repartition_small_input
from martwright.session import materialize

# Capped because the weights table is broadcast and every shard samples from all of it.
MAX_SOURCES = 100_000
DOCUMENT_SEPARATOR = "\n\n"
SLOT_COLUMNS = ["shard", "slot", "source_no", "epoch", "block", "block_words"]


class MixPlan(NamedTuple):
    # One row per document: doc_id, source, size, source_size and target. Sizes and targets are in words.
    documents: DataFrame
    # One row per document span in a block: shard, slot, source, epoch, position, doc_id, first_word and words.
    spans: DataFrame


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float],
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the word count of ``documents``, allocated to sources by ``weights``.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others. Each source
    meets its target to the nearest word, and uses all its words once before repeating any. Blocks contain
    ``block_words`` words, except for the last block of a source's epoch. Words are whitespace-delimited.

    Null is a valid source, and a source without a weight contributes nothing. Null texts and texts without words have
    size 0 and appear in no block. Rows with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_by_id``), other columns are ignored, and empty input gives an empty mix.
    """
    if len(weights) > MAX_SOURCES or any(weight < 0 for weight in weights.values()):
        raise ValueError(
            f"A mix takes up to {MAX_SOURCES} weights, none of them negative"
        )
    spark = documents.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    texts = repartition_small_input(
        deduplicate_by_id(documents.select("doc_id", "source", "text"))
    )
    document_sizes = materialize(
        texts.select("doc_id", "source", word_count.alias("size")), "document-sizes"
    )
    source_totals = materialize(
        document_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    )

    source_names = sorted(weights, key=lambda name: (name is None, name))
    weighted_sources = create_summary_df(
        spark, [[name] for name in source_names], "source string"
    )
    size_by_source = dict(
        lookup(
            source_totals, weighted_sources, "source", "semi", nulls_match=True
        ).collect()
    )
    sizes = np.array([size_by_source.get(name, 0) for name in source_names], np.int64)
    budget = total_share * (source_totals.agg(F.sum("source_size")).first()[0] or 0)
    targets = allocate_capped_targets(
        budget,
        np.array([weights[name] for name in source_names], float),
        max_epochs * sizes,
    )
    source_targets = create_summary_df(
        spark,
        zip(source_names, range(len(source_names)), targets.tolist()),
        "source string, source_no bigint, target double",
    )

    sources = materialize(
        lookup(
            source_totals, source_targets, "source", "left", nulls_match=True
        ).fillna(0.0, "target"),
        "sources",
    )
    enriched_documents = lookup(document_sizes, sources, "source", nulls_match=True)
    block_spans = _split_into_blocks(
        enriched_documents.where("size > 0 AND target > 0"), block_words, seed
    )
    slots = _assign_slots(
        spark, sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    span_words = F.least("words", F.col("block_words") - F.col("position")).alias(
        "words"
    )
    # Force a sort-merge join: Spark estimates the slots' size from the small shard id range and would broadcast them.
    spans = (
        slots.hint("merge")
        .join(block_spans, ["source_no", "block"])
        .where("position < block_words")
    )
    return MixPlan(
        enriched_documents.drop("source_no"),
        spans.select(
            "shard",
            "slot",
            "source",
            "epoch",
            "position",
            "doc_id",
            "first_word",
            span_words,
        ),
    )


def add_span_texts(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each span's ``text``, preserving inner whitespace. Output is partitioned by shard and sorted within it."""
    spans_by_document = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct(*spans.columns)).alias("spans")
    )
    texts = deduplicate_by_id(documents.select("doc_id", "text")).join(
        spans_by_document, "doc_id"
    )

    def extract_span_texts(
        batch: list[str], span_lists: list[list[dict]]
    ) -> list[list[str]]:
        words = split_words(batch, is_not_blank)
        return [
            [
                text[
                    words.start[
                        (word_index := word_offset + span["first_word"])
                    ] : words.end[word_index + span["words"] - 1]
                ]
                for span in document_spans
            ]
            for text, word_offset, document_spans in zip(
                batch, words.bounds, span_lists
            )
        ]

    extracted = texts.select(
        "spans",
        per_text(extract_span_texts, "array<string>", "text", "spans").alias("text"),
    )
    span_texts = extracted.select(F.inline(F.arrays_zip("spans", "text"))).select(
        "spans.*", "text"
    )
    return span_texts.repartition("shard").sortWithinPartitions(
        "shard", "slot", "position"
    )


def pack_blocks(span_texts: DataFrame) -> DataFrame:
    """Pack the output of ``add_span_texts`` into blocks with ``doc_ids``, ``words`` and ``text``.

    Documents within a block are separated by a blank line.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("position", "doc_id", "text")))
    blocks = span_texts.groupBy("shard", "slot", "source").agg(
        sorted_spans.alias("pieces"), F.sum("words").alias("words")
    )
    text = F.array_join("pieces.text", DOCUMENT_SEPARATOR).alias("text")
    packed = blocks.select(
        "shard",
        "slot",
        "source",
        F.col("pieces.doc_id").alias("doc_ids"),
        "words",
        text,
    )
    return packed.sortWithinPartitions("shard", "slot")


def allocate_capped_targets(
    budget: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` by weight, redistributing the excess until no target exceeds its cap."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def sample_shard_counts(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of blocks per source assigned to all preceding shards, and to this shard.

    The quotas are recursively split between two halves of the shard range by a multinomial draw. This lets a task
    compute any shard independently, while the counts across shards sum exactly to the quotas.
    """
    low = 0
    high = -(-int(quotas.sum()) // shard_blocks)
    offsets, counts = np.zeros_like(quotas), quotas
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = np.zeros_like(quotas)
        # Draws that exceed a source's quota are resampled from the other sources.
        while shortfall := (middle - low) * shard_blocks - lower_counts.sum():
            remaining = counts - lower_counts
            lower_counts += np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            high, counts = middle, lower_counts
        else:
            low = middle
            offsets = offsets + lower_counts
            counts = counts - lower_counts
    return offsets, counts


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by ``key``.

    Uses a Feistel network over the next power of four, reapplied until the result is in range (cycle walking).
    """
    result = index.astype(np.uint64)
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                splitmix64(right ^ key[pending], round_index) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending] >= size[pending]]
    return result.astype(np.int64)


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source into blocks: one row per document and ``block``, with its offset in the block as ``position``.

    Running sums are computed within hash-range buckets and then across buckets, so no task holds a whole source.
    """
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    bucket = F.shiftright(sort_key, 62 - get_shuffle_partitions(documents).bit_length())
    bucketed = documents.select(
        "doc_id",
        "source",
        "source_no",
        "size",
        sort_key.alias("order"),
        bucket.alias("slice_no"),
    )
    bucket_sizes = bucketed.groupBy("source_no", "slice_no").agg(
        F.sum("size").alias("size")
    )
    bucket_offset = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("slice_no")
    ) - F.col("size")
    running_size = F.sum("size").over(
        Window.partitionBy("source_no", "slice_no").orderBy("order", "doc_id")
    )
    with_offsets = bucketed.join(
        bucket_sizes.select("source_no", "slice_no", bucket_offset.alias("before")),
        ["source_no", "slice_no"],
    )
    with_offsets = with_offsets.withColumn(
        "end", F.col("before") + running_size
    ).withColumn("start", F.col("end") - F.col("size"))

    blocks = F.sequence(
        F.expr(f"start DIV {block_words}"), F.expr(f"(end - 1) DIV {block_words}")
    )
    block_start = F.col("block") * block_words
    start = F.greatest("start", block_start)
    end = F.least("end", block_start + block_words)
    return with_offsets.withColumn("block", F.explode(blocks)).select(
        "source_no",
        "source",
        "block",
        "doc_id",
        (start - block_start).alias("position"),
        (start - F.col("start")).alias("first_word"),
        (end - start).alias("words"),
    )


def _assign_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return one row per shard and slot, with its assigned block and the number of words to take from that block."""
    blocks_per_epoch = -(-sizes // block_words)
    full_epochs, remaining_words = np.divmod(targets, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch + -(-remaining_words // block_words)

    def build_shard_slots(shard: int) -> pa.RecordBatch:
        offsets, counts = sample_shard_counts(quotas, shard, shard_blocks, seed)
        source = np.arange(len(counts)).repeat(counts)
        draw_index = (
            np.arange(len(source)) + (offsets + counts - counts.cumsum())[source]
        )
        epoch, block = np.divmod(draw_index, blocks_per_epoch[source])
        word_limit = np.minimum(
            targets[source] - epoch * sizes[source] - block * block_words, block_words
        )

        # Keep a source's partial block last, so that an incomplete epoch draws only from full blocks.
        full_blocks = sizes[source] // block_words
        is_full = block < full_blocks
        key = splitmix64((source << 32 | epoch).astype(np.uint64), seed)
        block[is_full] = permute(block[is_full], full_blocks[is_full], key[is_full])
        slot = np.random.default_rng([seed, shard]).permutation(len(source))
        return pa.record_batch(
            [np.full(len(source), shard), slot, source, epoch, block, word_limit],
            names=SLOT_COLUMNS,
        )

    def build_partition_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(build_shard_slots, batch["id"].to_pylist())

    num_shards = -(-int(quotas.sum()) // shard_blocks)
    shard_ids = spark.range(
        0,
        num_shards,
        numPartitions=max(min(num_shards, spark.sparkContext.defaultParallelism), 1),
    )
    return shard_ids.mapInArrow(
        build_partition_slots, ", ".join(f"{name} bigint" for name in SLOT_COLUMNS)
    )
