"""Build a training mix from raw documents: filter toxic, duplicate and contaminated text, then mix the sources.

Each stage takes the session, the previous stage's output and the input table directory. Every stage except the last
preserves the input schema.

Null and empty texts pass every filter, except that they are near-duplicates of each other, and contribute nothing to
the mix. From the second stage on, rows with a null id are dropped and the rest are deduplicated by id. Empty input
produces no blocks.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.decontamination import drop_contaminated
from martwright.llm.mixing import pack_blocks, add_span_texts
from martwright.llm.simhash import drop_near_duplicates
from martwright.llm.substrings import remove_repeats
from martwright.llm.tables import read_corpus
from martwright.llm.toxicity import score_toxicity
from martwright.session import build_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents, using a classifier trained on the labelled documents in ``sf_dir``."""
    model = queries.train_toxicity_model(spark, docs, sf_dir)
    scored_df = score_toxicity(docs.select("text", _pack_non_text_columns()), model)
    return _unpack_with_text(scored_df.where(F.col("score") < queries.TOXIC_FROM))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_MAX_DISTANCE
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that also occur in an earlier document, and drop documents that become empty."""
    deduped_df = remove_repeats(
        docs.select("doc_id", "text", _pack_non_text_columns())
    ).where("removed_words = 0 OR text != ''")
    n_chars = F.when(F.col("removed_words") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    return _unpack_with_text(
        deduped_df.withColumn("others", F.col("others").withField("n_chars", n_chars))
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the weighted mix's text in training order, with one row per document span in each block of a shard."""
    return add_span_texts(docs, queries.build_weighted_mix(docs).spans)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


def _pack_non_text_columns() -> Column:
    """Pack the row into a struct with its text nulled, so columns added by an operator cannot overwrite its fields."""
    return F.struct("*").withField("text", F.lit(None).cast("string")).alias("others")


def _unpack_with_text(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("others").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder that holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder to write the mix to")
    parser.add_argument(
        "--blocks",
        action="store_true",
        help="write a row per block instead of one per piece",
    )
    options = parser.parse_args()
    spans_df = run(build_session(), options.data)
    (pack_blocks(spans_df) if options.blocks else spans_df).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
