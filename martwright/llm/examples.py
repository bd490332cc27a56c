"""Draw a size-bounded sample of labelled texts for training a classifier."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.session import materialize_with_count


class Example(NamedTuple):
    doc_id: int
    text: str
    label: bool


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int = 20_000,
    max_bytes: int = 32 << 20,
) -> list[Example]:
    """Sample up to ``max_examples`` distinct texts, ``max_bytes`` in total at most, whose ``label`` column is 0 or 1.

    Texts are taken untruncated and in hash order, so the sample is independent of ids and partitioning. Duplicate
    texts count once and get their majority label (1 on a tie). Null text is treated as empty. Rows without an id or
    a label are excluded, as are texts larger than a tenth of ``max_bytes``.
    """
    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    texts = documents.select(
        "doc_id", text.alias("text"), F.xxhash64(text).alias("hash")
    )
    valid_labels = labels.select(
        "doc_id", F.col(label).try_cast("double").alias("label")
    ).where("label IN (0, 1)")
    labelled_sizes = texts.select(
        "doc_id", "hash", F.octet_length("text").alias("bytes")
    ).join(valid_labels, "doc_id")
    deduplicated = labelled_sizes.groupBy("hash").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("bytes").alias("bytes"),
        (F.avg("label") >= 0.5).alias("label"),
    )
    eligible, count = materialize_with_count(
        deduplicated.where(F.col("bytes") <= max_bytes // 10), "labelled-texts"
    )
    # Hashes are uniform, so the smallest fall well below this cutoff. Without it, every task would send its own top N.
    hash_cutoff = 2.0**64 * (2 * max_examples + 1000) / max(count, 1) - 2.0**63
    candidates = (
        eligible.where(F.col("hash") <= hash_cutoff).orderBy("hash").limit(max_examples)
    )
    selected = candidates.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy("hash"))
    ).where(F.col("bytes") <= max_bytes)
    sample = texts.join(F.broadcast(selected), ["doc_id", "hash"]).dropDuplicates(
        ["hash"]
    )
    return [
        Example(*fields)
        for _, *fields in sorted(sample.select("hash", *Example._fields).collect())
    ]
