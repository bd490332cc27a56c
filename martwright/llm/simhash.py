"""Near-duplicate grouping with SimHash and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r only if some value lies within ceil(r / 2) bits of both. Each distinct
fingerprint therefore emits all its variants within half the radius, the variants are shuffled, and collisions produce
candidate pairs.

At radius 4 that is 2,081 variants per fingerprint, far more data than the text itself. To reduce shuffle size, variants
are bucketed by a hash that is linear under XOR. A fingerprint's variants then fall into only a few buckets, a single
row is shuffled per fingerprint and bucket, and the receiving task expands that row into its variants.
"""

from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import per_text
from martwright.llm.tables import deduplicate_by_id, exclude_ids
from martwright.llm.words import duplicates, find_known_hashes
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup
from martwright.operators.skew import get_shuffle_partitions, repartition_small_input
from martwright.session import materialize, materialize_with_count

SEED = 42
# The Hamming ball grows about 20x for every two additional bits of distance.
MAX_HAMMING_DISTANCE = 6
VARIANTS_PER_BUCKET = 1 << 21


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint in which a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Text is split on whitespace and A-Z is lowercased. A text shorter than one shingle is treated as a single shingle.
    Null texts and texts with no words have fingerprint 0.
    """
    return per_text(
        lambda texts: [_compute_simhash(text, shingle_words) for text in texts],
        "bigint",
        text,
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in the document's connected component.

    Documents are linked when their full-text fingerprints differ by at most ``max_distance`` bits. Null texts and texts
    with no words are linked like any other, using fingerprint 0. Rows with a null id are dropped, rows that share an id
    are deduplicated (see ``deduplicate_by_id``), other columns are ignored, and empty input gives empty output. Exact
    duplicates collapse into one fingerprint before pairing, so their number does not affect its cost.
    """
    texts = repartition_small_input(
        deduplicate_by_id(documents.select("doc_id", "text"))
    )
    fingerprints = materialize(
        texts.select("doc_id", simhash("text", shingle_words).alias("fingerprint")),
        "simhashes",
    )
    first_ids = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("bigint").alias("first_id")
    )
    distinct_df, num_distinct = materialize_with_count(first_ids, "distinct-simhashes")

    components = connected_components(
        distinct_df.select("first_id"),
        find_near_duplicate_edges(distinct_df, num_distinct, max_distance),
    )
    joined = distinct_df.join(
        components.where("component_id != first_id"), "first_id", "left"
    )
    groups = joined.select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return lookup(fingerprints, materialize(groups, "simhash-groups"), "fingerprint")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns."""
    documents = deduplicate_by_id(documents)
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    return exclude_ids(documents, groups.where("doc_id != component_id"))


def find_near_duplicate_edges(
    distinct_df: DataFrame, num_distinct: int, max_distance: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between ``first_id`` values that connect all fingerprints within ``max_distance``.

    ``distinct_df`` holds ``num_distinct`` distinct fingerprints. Those that share a variant are linked to a single hub
    rather than pairwise, which preserves the connected components.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"The distance must be 0 to {MAX_HAMMING_DISTANCE} bits")
    flip_masks = _hamming_ball((max_distance + 1) // 2)
    bucket_bits = min(
        max((num_distinct * len(flip_masks) // VARIANTS_PER_BUCKET).bit_length(), 4), 32
    )
    mask_deltas = _xor_fold(flip_masks, bucket_bits)
    masks_by_delta = {
        delta: flip_masks[mask_deltas == delta]
        for delta in np.unique(mask_deltas).tolist()
    }

    def find_bucket_edges(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("first_id")
        fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
        row_deltas = _xor_fold(fingerprints, bucket_bits) ^ rows[
            "bucket"
        ].to_numpy().view(np.uint64)
        delta_groups = [
            (np.flatnonzero(row_deltas == delta), masks_by_delta[delta])
            for delta in np.unique(row_deltas).tolist()
        ]
        variants = np.concatenate(
            [
                (fingerprints[row_idx, None] ^ masks).ravel()
                for row_idx, masks in delta_groups
            ]
        )
        fingerprint_idx = np.concatenate(
            [
                row_idx.astype(np.int32).repeat(len(masks))
                for row_idx, masks in delta_groups
            ]
        )
        pairs = _verify_candidate_pairs(
            fingerprints, variants, fingerprint_idx, max_distance
        )
        return pa.table(
            [rows["first_id"].take(indices) for indices in pairs], names=["a", "b"]
        )

    base_hash = reduce(
        Column.bitwiseXOR,
        [
            F.shiftrightunsigned("fingerprint", shift)
            for shift in range(0, 64, bucket_bits)
        ],
    )
    exploded = repartition_small_input(distinct_df).withColumn(
        "move", F.explode(F.lit(np.array(list(masks_by_delta), np.int64)))
    )
    bucket = base_hash.bitwiseAND((1 << bucket_bits) - 1).bitwiseXOR(F.col("move"))
    # Set the partition count explicitly: the rows are small but expensive to process, so AQE would coalesce the partitions.
    bucketed = exploded.select(
        bucket.alias("bucket"), *distinct_df.columns
    ).repartition(get_shuffle_partitions(distinct_df), "bucket")
    return bucketed.groupBy("bucket").applyInArrow(
        find_bucket_edges, "a bigint, b bigint"
    )


def _verify_candidate_pairs(
    fingerprints: np.ndarray,
    variants: np.ndarray,
    fingerprint_idx: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct index pairs into ``fingerprints`` that share a variant and are within ``max_distance``."""
    collisions, variant_ids = find_known_hashes(variants, duplicates(variants))
    fingerprint_idx = fingerprint_idx[collisions].astype(np.int64)

    # Prefer a hub within floor(max_distance / 2) of the variant, since it is within max_distance of all the others.
    is_far = (
        np.bitwise_count(fingerprints[fingerprint_idx] ^ variants[collisions])
        > max_distance // 2
    )
    order = np.lexsort([fingerprint_idx, is_far, variant_ids])
    fingerprint_idx = fingerprint_idx[order]
    variant_ids = variant_ids[order]
    hub_idx = fingerprint_idx[np.searchsorted(variant_ids, variant_ids)]
    a, b = np.divmod(
        np.unique(fingerprint_idx * len(fingerprints) + hub_idx), len(fingerprints)
    )
    is_match = (a != b) & (
        np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
    )
    return a[is_match], b[is_match]


def _hamming_ball(radius: int) -> np.ndarray:
    """Return every 64-bit value with at most ``radius`` bits set."""
    bit_masks = [1 << position for position in range(64)]
    return np.array(
        [
            sum(subset)
            for size in range(radius + 1)
            for subset in combinations(bit_masks, size)
        ],
        np.uint64,
    )


def _xor_fold(values: np.ndarray, num_bits: int) -> np.ndarray:
    """XOR-fold each value to ``num_bits`` bits. Every input bit contributes, so near duplicates spread across buckets."""
    return np.bitwise_xor.reduce(
        [values >> shift for shift in range(0, 64, num_bits)]
    ) & ((1 << num_bits) - 1)


def _compute_simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
