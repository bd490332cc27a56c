"""Enforce the app store's foreign key constraints, which Parquet tables do not support natively."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.profiling import count_rows
from martwright.operators.quality import orphans
from martwright.operators.shaping import stack, create_summary_df
from martwright.plans.appstore.tables import (
    FOREIGN_KEYS,
    ForeignKey,
    Store,
    read_appstore_tables,
    stored,
)
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.warehouse import Warehouse

VIOLATIONS_TABLE = "quarantine.foreign_key_violations"
REPORT_TABLE = "audit.foreign_keys"

_RELATIONSHIP_COLUMNS = ["child_table", "child_column", "parent_table"]


def find_violating_rows(store: Store, fk: ForeignKey) -> DataFrame:
    """Return the rows that violate a foreign key as JSON, with the relationship columns and the ``missing_key``."""
    child_df = store[fk.child_table]
    return orphans(
        child_df, fk.child_column, store[fk.parent_table], fk.parent_column
    ).select(
        *[F.lit(getattr(fk, field)).alias(field) for field in _RELATIONSHIP_COLUMNS],
        F.col(fk.child_column).alias("missing_key"),
        F.to_json(F.struct(*child_df.columns)).alias("row"),
    )


def summarize_violations(store: Store, violations_df: DataFrame) -> DataFrame:
    """Return one row per declared foreign key, with its violation counts and whether it ``passed``."""
    foreign_keys_df = create_summary_df(
        violations_df.sparkSession,
        FOREIGN_KEYS,
        ", ".join(f"{field} string" for field in ForeignKey._fields),
    )
    row_counts_df = count_rows(
        {fk.child_table: store[fk.child_table] for fk in FOREIGN_KEYS}
    )
    violation_counts_df = violations_df.groupBy(_RELATIONSHIP_COLUMNS).agg(
        F.count("*").alias("violations"),
        F.count_distinct("missing_key").alias("missing_keys"),
    )
    return (
        foreign_keys_df.select(_RELATIONSHIP_COLUMNS)
        .join(row_counts_df.toDF("child_table", "child_rows"), "child_table")
        .join(violation_counts_df, _RELATIONSHIP_COLUMNS, "left")
        .fillna(0)
        .withColumn("passed", F.col("violations") == 0)
    )


def publish_sound_tables(draft: Draft, store: Store) -> Counts:
    """Publish tables with no foreign key violations and return row counts. The others keep their previous version."""
    draft.write(
        replace(
            VIOLATIONS_TABLE,
            stack(find_violating_rows(store, fk) for fk in FOREIGN_KEYS),
        )
    )
    summary_df = summarize_violations(store, draft.read(VIOLATIONS_TABLE))
    results = summary_df.collect()
    failed_tables = {result.child_table for result in results if not result.passed}
    return draft.write(
        replace(
            REPORT_TABLE,
            create_summary_df(draft.spark, results, summary_df.schema.toDDL()),
        ),
        *[
            replace(stored(name), df)
            for name, df in store.items()
            if name not in failed_tables
        ],
    )


def enforce_app_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the six foreign keys, publish the tables that pass, and return the report."""
    warehouse = Warehouse.scratch(spark, "foreign_keys")
    warehouse.apply(publish_sound_tables, read_appstore_tables(spark, data_dir))
    return warehouse.read(REPORT_TABLE)
