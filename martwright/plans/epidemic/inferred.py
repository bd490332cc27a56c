"""Load report files with schema inference, taking column names from a header and types from all values."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.delimited import (
    field_value,
    split_fields,
    without_byte_order_mark,
)
from martwright.functions.text import identifier
from martwright.functions.times import epoch_seconds
from martwright.operators.parsing import TYPE_PARSERS
from martwright.operators.quality import reconcile_row_counts
from martwright.operators.shaping import stack, create_summary_df
from martwright.operators.skew import repartition_small_input
from martwright.plans.epidemic.staging import season_of
from martwright.session import make_scratch_path
from martwright.sources.delimited import make_unique_column_names
from martwright.sources.draft import Counts, Draft, replace
from martwright.sources.lines import read_lines
from martwright.sources.tables import read_table
from martwright.sources.warehouse import Warehouse

INFERRED_COLUMNS = "staging.inferred_columns"
REJECTED_LINES = "quarantine.inferred_lines"

# The seasons whose files share the same schema.
SEASONS = ("summer2020", "fall2020", "winter2021", "spring2021")
# Minimum percentage of a column's non-null values that must parse to infer a type. Lines that fail are quarantined.
MIN_TYPE_MATCH_PERCENT = 90
_COLUMNS_SCHEMA = "season string, field_no int, column_name string, inferred_type string, stored_name string"
_REJECTED_SCHEMA = (
    "season string, file_name string, line_no bigint, line string, reason string"
)


class _Field(NamedTuple):
    season: str
    field_no: int
    column_name: str
    inferred_type: str
    stored_name: str

    @property
    def text(self) -> Column:
        return F.get("fields", self.field_no - 1)

    @property
    def value(self) -> Column:
        return (
            TYPE_PARSERS[self.inferred_type](self.text)
            if self.inferred_type in TYPE_PARSERS
            else self.text
        )


def get_season_table_name(season: str) -> str:
    return f"staging.inferred_{season}"


def load_lines(
    draft: Draft, lines: DataFrame, seasons: Sequence[str] = SEASONS
) -> Counts:
    """Overwrite ``staging.inferred_<season>`` from numbered lines and quarantine malformed lines.

    Column names come from each season's first file with a valid header. If there is none, the season gets no table
    and its lines are quarantined. The inferred schemas are written to ``staging.inferred_columns``.
    """
    tokenized = _split_lines(lines, seasons)
    is_header = F.col("line_no") == 1
    valid_header = F.when(is_header & (F.col("line") != ""), F.col("fields"))
    column_names = F.transform(
        valid_header, lambda header: identifier(F.coalesce(header, F.lit("")))
    )
    season_stats = tokenized.groupBy("season").agg(
        F.count("*").alias("lines"),
        F.count_if(is_header).alias("headers"),
        F.min_by(
            column_names, F.when(valid_header.isNotNull(), F.col("file_name"))
        ).alias("names"),
    )
    season_stats = season_stats.collect()
    fields = _infer_fields(
        tokenized.where(~is_header),
        {row.season: row.names for row in season_stats if row.names},
    )

    writes = []
    rejected_dfs = [create_summary_df(draft.spark, [], _REJECTED_SCHEMA)]
    for row in season_stats:
        season_fields = [field for field in fields if field.season == row.season]
        validated = tokenized.where(
            (F.col("season") == row.season) & ~is_header
        ).withColumn("reason", _rejection_reason(season_fields))
        rejected_dfs.append(validated.where(F.col("reason").isNotNull()).drop("fields"))
        if season_fields:
            typed = validated.where(F.isnull("reason")).select(
                [field.value.alias(field.stored_name) for field in season_fields]
            )
            writes.append(replace(get_season_table_name(row.season), typed))
    for season in seasons:
        draft.tables.pop(get_season_table_name(season), None)
    row_counts = draft.write(
        *writes,
        replace(REJECTED_LINES, stack(rejected_dfs)),
        replace(
            INFERRED_COLUMNS, create_summary_df(draft.spark, fields, _COLUMNS_SCHEMA)
        ),
    )

    rejected_counts = dict(
        draft.read(REJECTED_LINES).groupBy("season").count().collect()
    )
    for season, line_count, header_count, _ in season_stats:
        outcomes = {
            "loaded": row_counts.get(get_season_table_name(season), 0),
            "rejected": rejected_counts.get(season, 0),
        }
        reconcile_row_counts(
            f"lines of {season}", line_count, headers=header_count, **outcomes
        )
    return row_counts


def load_folder(draft: Draft, folder: str, seasons: Sequence[str] = SEASONS) -> Counts:
    """Run ``load_lines`` on the CSV files under ``folder``."""
    return load_lines(draft, read_lines(draft.spark, folder), seasons)


def profile_inferred_tables(warehouse: Warehouse) -> DataFrame:
    """Return each stored column's inferred type, row, null and distinct counts, and numeric range."""
    column_metadata = warehouse.read(INFERRED_COLUMNS)
    fields = list(map(_Field._make, column_metadata.collect()))

    def to_cell_struct(field: _Field) -> Column:
        value = F.col(field.stored_name)
        number = {"string": F.lit(None), "timestamp": epoch_seconds(value)}.get(
            field.inferred_type, value
        )
        text = F.lit(None) if field.inferred_type == "double" else value
        return F.struct(
            F.lit(field.field_no), text.cast("string"), number.cast("double")
        )

    cell_schema = "field_no int, text string, number double"
    unpivoted_dfs = [
        create_summary_df(warehouse.spark, [], f"season string, {cell_schema}")
    ]
    for season in {field.season for field in fields}:
        cells = F.array(
            [to_cell_struct(field) for field in fields if field.season == season]
        ).cast(f"array<struct<{cell_schema}>>")
        unpivoted_dfs.append(
            warehouse.read(get_season_table_name(season)).select(
                F.lit(season).alias("season"), F.inline(cells)
            )
        )
    is_null = F.isnull("text") & F.isnull("number")
    value_counts = (
        stack(unpivoted_dfs).groupBy("season", "field_no", "text", "number").count()
    )
    column_stats = value_counts.groupBy("season", "field_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    column_profiles = column_metadata.drop("stored_name").join(
        column_stats, ["season", "field_no"], "left"
    )
    return column_profiles.fillna(0, ["row_count", "null_count", "distinct_count"])


def load_inferred_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files for ``SEASONS`` with schema inference and profile the stored columns."""
    warehouse = Warehouse.scratch(spark, "inferred")
    warehouse.apply(load_lines, read_table(spark, data_dir, "report_lines"))
    return profile_inferred_tables(warehouse)


def _split_lines(lines: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Split lines into ``fields`` and materialize them, partitioned by ``season``, so each is split only once."""
    line = F.when(F.col("line_no") == 1, without_byte_order_mark("line")).otherwise(
        F.col("line")
    )
    with_season = repartition_small_input(lines).withColumns(
        {"line": line, "season": season_of(F.col("file_name"))}
    )
    fields = F.transform(split_fields(F.col("line")), field_value).alias("fields")
    tokenized = with_season.where(F.col("season").isin(*seasons)).select(
        "file_name", "line_no", "line", fields, "season"
    )
    scratch_path = make_scratch_path(lines.sparkSession, "split-lines")
    tokenized.write.parquet(scratch_path, partitionBy="season")
    return lines.sparkSession.read.schema(tokenized.schema).parquet(scratch_path)


def _infer_fields(data_lines: DataFrame, headers: dict[str, list[str]]) -> list[_Field]:
    field_count = F.coalesce(
        *[
            F.when(F.col("season") == season, len(names))
            for season, names in headers.items()
        ],
        F.lit(-1),
    )
    values = data_lines.where(F.size("fields") == field_count).select(
        "season", F.posexplode("fields")
    )
    threshold = MIN_TYPE_MATCH_PERCENT * F.nullif(F.count("col"), F.lit(0))
    candidate_types = [
        F.when(100 * F.count(parse(F.col("col"))) >= threshold, name)
        for name, parse in TYPE_PARSERS.items()
    ]
    inferred_types = {
        row[:2]: row[2]
        for row in values.groupBy("season", "pos")
        .agg(F.coalesce(*candidate_types))
        .collect()
    }
    return [
        _Field(
            season,
            pos + 1,
            name,
            inferred_types.get((season, pos)) or "string",
            stored_name,
        )
        for season, names in headers.items()
        for pos, (name, stored_name) in enumerate(
            zip(names, make_unique_column_names(names))
        )
    ]


def _rejection_reason(fields: Sequence[_Field]) -> Column:
    if not fields:
        return F.lit("no_header")
    type_mismatches = F.array(
        [field.text.isNotNull() & field.value.isNull() for field in fields]
    )
    return (
        F.when(F.col("line") == "", "empty")
        .when(F.isnull("fields"), "bad_quotes")
        .when(F.size("fields") > len(fields), "too_long")
        .when(F.size("fields") < len(fields), "too_short")
        .when(F.array_contains(type_mismatches, True), "misfit")
    )
