"""Queries that run the operators with production settings on a directory of documents, labels, benchmark items and pages."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import find_leaks
from martwright.llm.examples import Example, sample_examples
from martwright.llm.licenses import scan_licenses
from martwright.llm.mixing import MAX_SOURCES, MixPlan, mix_sources
from martwright.llm.quality import fit_quality, score_quality
from martwright.llm.simhash import find_near_duplicate_groups
from martwright.llm.substrings import remove_repeats
from martwright.llm.tables import read_corpus
from martwright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from martwright.llm.url_filter import ALLOW, BLOCK, filter_urls
from martwright.llm.warc import resolve_revisits, read_warc, write_warc
from martwright.operators.shaping import create_summary_df
from martwright.session import materialize, make_scratch_path

URL_RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]
# Holdout splits excluded from training, as (divisor, remainder) applied to the CRC-32 of the document id.
TOXICITY_HOLDOUT, QUALITY_HOLDOUT = (3, 1), (5, 0)
TOXIC_FROM, GOOD_FROM = 0.7, 0.3
SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE = 4, 4
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE, MIX_MAX_EPOCHS = 1.5, 2


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its host and path."""
    rules = create_summary_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_corpus(spark, data_dir, "pages"), rules)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled neighbours that support it."""
    documents = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train_toxicity_model(spark, documents, data_dir))
    return scored.select(
        *_prediction_columns(TOXICITY_HOLDOUT, TOXIC_FROM), "neighbours"
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document, with its source's size and target."""
    mix = build_weighted_mix(read_corpus(spark, data_dir, "documents"))
    sampled_word_counts = mix.spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    document_stats = mix.documents.join(sampled_word_counts, "doc_id", "left").fillna(
        0, "taken"
    )
    return document_stats.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate group."""
    documents = read_corpus(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(
        documents, SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return the size and digest of each record's resolved payload."""
    warc_dir = make_scratch_path(spark, "warc")
    write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    payload_columns = {
        "payload_bytes": F.octet_length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        read_warc(spark, warc_dir)
        .withColumns(payload_columns)
        .drop("payload", "url", "date")
    )
    resolved = resolve_revisits(
        materialize(records, "warc-digests"), list(payload_columns)
    )
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices and licence texts in each document."""
    return scan_licenses(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the passages in each document that match a benchmark item, verbatim or with substituted values."""
    return find_leaks(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high-quality text."""
    model = fit_quality(
        _load_training_examples(spark, data_dir, "quality", QUALITY_HOLDOUT)
    )
    scored = score_quality(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), model
    )
    return scored.select(*_prediction_columns(QUALITY_HOLDOUT, GOOD_FROM))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that duplicate text from an earlier document."""
    deduplicated = remove_repeats(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        (F.col("removed_words") > 0).alias("has_repeats"),
        "removed_words",
        "repeats",
        "text",
    )


def train_toxicity_model(
    spark: SparkSession, corpus: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, using word frequencies from ``corpus``."""
    return fit_toxicity(
        corpus, _load_training_examples(spark, data_dir, "toxic", TOXICITY_HOLDOUT)
    )


def build_weighted_mix(documents: DataFrame) -> MixPlan:
    """Build a mix plan weighted by ``SOURCE_WEIGHTS``. Fails if there are more than ``MAX_SOURCES`` sources."""
    sources = (
        documents.select("source")
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    weights = {
        source: weight for [source], weight in zip(sources, cycle(SOURCE_WEIGHTS))
    }
    return mix_sources(documents, weights, MIX_SHARE, MIX_MAX_EPOCHS)


def _is_held_out(holdout: tuple[int, int]) -> Column:
    divisor, remainder = holdout
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str, holdout: tuple[int, int]
) -> list[Example]:
    labels = read_corpus(spark, data_dir, "labels").where(~_is_held_out(holdout))
    return sample_examples(read_corpus(spark, data_dir, "documents"), labels, label_col)


def _prediction_columns(holdout: tuple[int, int], threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        _is_held_out(holdout).alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]
