"""Seasonal rankings of countries and places, computed from the staged reports.

Reports are not deduplicated. Groups with a null aggregate sort last, and ties are broken by name in ascending order.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.times import timestamp_ntz_literal
from martwright.operators.means import exact_means
from martwright.operators.ranking import top_k
from martwright.sources.tables import read_table

COUNTRY_KEY = ["country_region"]
PLACE_KEY = ["country_region", "lat", "long_"]


def _read_seasons(spark: SparkSession, data_dir: str, *seasons: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_reports").where(
        F.col("season").isin(*seasons)
    )


def _season_start_filter(season: str, start: datetime) -> Column:
    """Return a predicate that keeps rows of ``season`` from ``start`` onward, and all rows of other seasons."""
    return (F.col("season") != season) | (
        F.col("last_update_ts") >= timestamp_ntz_literal(start)
    )


def rank_by_mean(
    reports: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    k: int,
    highest: bool,
) -> DataFrame:
    """Return the ``k`` groups with the highest or lowest mean of the first measure, with the mean of every measure."""
    sort_direction = F.desc_nulls_last if highest else F.asc_nulls_last
    order_by = [
        sort_direction(f"avg_{measures[0]}"),
        *map(F.asc_nulls_last, group_cols),
    ]
    return top_k(exact_means(reports, group_cols, measures), order_by, k)


def rank_by_max(
    reports: DataFrame, group_cols: Sequence[str], measures: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` groups by the maximum of each measure, compared in the given order."""
    max_values = reports.groupBy(*group_cols).agg(
        *[F.max(name).alias(f"max_{name}") for name in measures]
    )
    return top_k(
        max_values,
        [
            *(F.desc_nulls_last(f"max_{m}") for m in measures),
            *map(F.asc_nulls_last, group_cols),
        ],
        k,
    )


def highest_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by mean fatality ratio in summer 2020 reports with incidence of at least 25."""
    reports = _read_seasons(spark, data_dir, "summer2020").where(
        F.col("incidence_rate") >= 25
    )
    return rank_by_mean(reports, COUNTRY_KEY, ["case_fatality_ratio"], 15, highest=True)


def highest_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 places by mean recoveries in fall 2020 reports with incidence of at least 2000."""
    reports = _read_seasons(spark, data_dir, "fall2020").where(
        F.col("incident_rate") >= 2000
    )
    return rank_by_mean(reports, PLACE_KEY, ["recovered"], 10, highest=True)


def peak_deaths_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by peak recoveries, then deaths, in winter and spring 2020 reports over 1500 deaths."""
    reports = _read_seasons(spark, data_dir, "winter2020", "spring2020").where(
        F.col("deaths") > 1500
    )
    ranked = rank_by_max(reports, COUNTRY_KEY, ["recovered", "deaths"], 10)
    return ranked.select("rank_no", *COUNTRY_KEY, "max_deaths", "max_recovered")


def peak_active(
    spark: SparkSession, data_dir: str, countries: Sequence[str] = ("US", "India")
) -> DataFrame:
    """Return each given country's highest active case count in a single summer or fall 2020 report."""
    reports = _read_seasons(spark, data_dir, "summer2020", "fall2020").where(
        F.col("country_region").isin(*countries)
    )
    return rank_by_max(reports, COUNTRY_KEY, ["active"], len(countries))


def lowest_fatality_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom 10 countries by mean of positive fatality ratios, from 24 June through fall 2020."""
    reports = _read_seasons(spark, data_dir, "summer2020", "fall2020").where(
        _season_start_filter("summer2020", datetime(2020, 6, 24))
        & (F.col("case_fatality_ratio") > 0)
    )
    return rank_by_mean(
        reports, COUNTRY_KEY, ["case_fatality_ratio"], 10, highest=False
    )


def lowest_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom 10 countries by mean of positive incidence rates in winter and spring 2020."""
    reports = _read_seasons(spark, data_dir, "winter2020", "spring2020").where(
        F.col("incident_rate") > 0
    )
    return rank_by_mean(reports, COUNTRY_KEY, ["incident_rate"], 10, highest=False)


def lowest_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom 10 countries by mean cases in winter and spring 2021 reports with cases but no deaths."""
    reports = _read_seasons(spark, data_dir, "winter2021", "spring2021").where(
        (F.col("confirmed") > 0) & (F.col("deaths") == 0)
    )
    return rank_by_mean(reports, COUNTRY_KEY, ["confirmed"], 10, highest=False)


def lowest_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom 5 countries by mean of positive fatality ratios in winter and spring 2021."""
    reports = _read_seasons(spark, data_dir, "winter2021", "spring2021").where(
        F.col("case_fatality_ratio") > 0
    )
    return rank_by_mean(reports, COUNTRY_KEY, ["case_fatality_ratio"], 5, highest=False)


def highest_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 places by mean deaths, from 21 January through spring 2021."""
    reports = _read_seasons(spark, data_dir, "winter2021", "spring2021").where(
        _season_start_filter("winter2021", datetime(2021, 1, 21))
    )
    return rank_by_mean(reports, PLACE_KEY, ["deaths"], 15, highest=True)


def fatality_and_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by mean fatality ratio in spring 2021 reports with active cases and a ratio >= 3.5."""
    reports = _read_seasons(spark, data_dir, "spring2021").where(
        (F.col("case_fatality_ratio") >= 3.5) & (F.col("active") > 0)
    )
    return rank_by_mean(
        reports, COUNTRY_KEY, ["case_fatality_ratio", "active"], 10, highest=True
    )
