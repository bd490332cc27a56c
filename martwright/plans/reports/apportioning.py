"""Eight reports, each of which multiplies a subset of the national census percentages by a scalar from the case mart.

Reports are defined in Spark SQL so that one definition serves as both a query and a catalog view. If a factor is
missing, all of the report's estimates are null. A report's percentages need not sum to 100.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.skew import measured
from martwright.plans.census.profiles import classify_lines, select_profile_rows
from martwright.plans.epidemic.mart import with_month
from martwright.plans.reports.factors import (
    date_filter_sql,
    population_sql,
    last_report_time_sql,
    mean_product_sql,
    product_sql,
    total,
)
from martwright.plans.resolution.merging import resolve_mart
from martwright.sources.tables import read_table

PERCENT = 0.01
# Texas's share of the US population, in percent.
TEXAS_PERCENT = 8.74


@dataclass(frozen=True)
class Report:
    """A report that computes ``column`` as ``percent / 100 * whole`` for the national rows of ``profile``.

    ``shares`` is the SQL predicate that selects those rows. A ``resolved`` report expects the mart with duplicate
    locations merged. ``{time}`` in ``whole`` is a placeholder for the result of the ``snapshot`` subquery.
    """

    column: str
    profile: str
    shares: str
    whole: str
    order: str = "label"
    resolved: bool = False
    snapshot: str = ""

    @property
    def sql(self) -> str:
        """The report's SQL template, with brace placeholders for its three tables."""
        total_sql = self.whole.replace("{time}", self.snapshot)
        return f"""
            SELECT label, percent, double(percent) / 100 * {total_sql} AS {self.column}
            FROM {{profiles}}
            WHERE area = 'US' AND profile = '{self.profile}' AND {self.shares}
            ORDER BY {self.order}
        """

    def run(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Run the report on the ``profiles``, ``cases`` and ``locations`` DataFrames.

        The snapshot timestamp is computed once up front, so that only facts at that timestamp are read and resolved.
        """
        spark = tables["cases"].sparkSession
        tables = {**tables, "cases": with_month(tables["cases"])}
        snapshot_time = (
            self.snapshot
            and spark.sql(f"SELECT string({self.snapshot})", **tables).collect()[0][0]
        )
        time_literal = (
            f"TIMESTAMP_NTZ '{snapshot_time}'"
            if snapshot_time
            else "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        return spark.sql(replace(self, snapshot=time_literal).sql, **tables)


# Incidence is per 100,000 people, so this factor converts a mean incidence to a number of people.
_PEOPLE_PER_INCIDENCE = product_sql(
    population_sql("demographics", "Total population"), "1e-5"
)
_LAST_US_TIME = last_report_time_sql(date_filter_sql("2021-04-14"))
_LAST_TEXAS_TIME = last_report_time_sql(places="country = 'US' AND state = 'Texas'")
_EARLY_2021 = date_filter_sql("2021-01-01", "2021-04-14")

AFFECTED_BY_RENT_BURDEN = Report(
    column="estimated_affected",
    profile="housing",
    shares="subcategory = 'gross rent as a percentage of household income' AND percent IS NOT NULL",
    whole=product_sql(
        mean_product_sql("{time}", "incident_rate"), _PEOPLE_PER_INCIDENCE
    ),
    snapshot=_LAST_US_TIME,
)
DEATHS_BY_RACE = Report(
    column="projected_deaths",
    profile="demographics",
    shares="subcategory IN ('one race', 'two or more races') AND subcategory2 IS NULL",
    whole=product_sql(
        mean_product_sql("{time}", "case_fatality_ratio", "incident_rate"),
        PERCENT,
        _PEOPLE_PER_INCIDENCE,
    ),
    snapshot=_LAST_US_TIME,
)
ACTIVE_BY_ETHNICITY = Report(
    column="estimated_active",
    profile="demographics",
    shares="subcategory IN ('Hispanic or Latino', 'Not Hispanic or Latino') AND subcategory2 IS NULL",
    whole=total("active", date_filter_sql("2021-01-10")),
)
CONFIRMED_BY_INCOME = Report(
    column="estimated_confirmed",
    profile="economics",
    shares="category = 'employment' AND subcategory = 'income'",
    whole=product_sql(
        total("confirmed", _EARLY_2021),
        population_sql("economics", "Workers 16 years and over"),
    ),
    order="estimated_confirmed DESC, label",
)
DEATHS_BY_ANCESTRY = Report(
    column="estimated_deaths",
    profile="social",
    shares="subcategory = 'ancestry'",
    whole=product_sql(total("deaths", date_filter_sql("2020-12-31")), 100),
)
STATE_AFFECTED_BY_RENT = Report(
    column="estimated_affected",
    profile="housing",
    shares="subcategory = 'gross rent' AND percent IS NOT NULL",
    whole=product_sql(
        mean_product_sql("{time}", "incident_rate"),
        _PEOPLE_PER_INCIDENCE,
        TEXAS_PERCENT,
        PERCENT,
    ),
    snapshot=_LAST_TEXAS_TIME,
    resolved=True,
)
CONFIRMED_BY_EDUCATION = Report(
    column="estimated_confirmed",
    profile="social",
    shares="subcategory IN ('School Enrollment', 'Educational Attainment') AND percent IS NOT NULL",
    whole=total("confirmed", date_filter_sql("2021-01-01", "2021-01-31")),
    order="estimated_confirmed, label",
    resolved=True,
)
DEATHS_BY_AGE = Report(
    column="estimated_deaths",
    profile="demographics",
    shares="subcategory = 'age' AND subcategory2 IS NULL AND percent IS NOT NULL",
    whole=total("deaths", _EARLY_2021),
    order="estimated_deaths DESC, label",
    resolved=True,
)


def _run_report(report: Report, spark: SparkSession, data_dir: str) -> DataFrame:
    locations = read_table(spark, data_dir, "locations")
    cases = read_table(spark, data_dir, "cases")
    if report.resolved:
        locations, cases = resolve_mart(locations, cases)
    lines = measured(
        read_table(spark, data_dir, "census_profiles").where("area = 'US'")
    )
    rules = read_table(spark, data_dir, "profile_rules")
    return report.run(
        {
            "profiles": select_profile_rows(classify_lines(lines, rules)),
            "cases": cases,
            "locations": locations,
        }
    )


def affected_by_rent_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the US population affected as of 14 April 2021, by share of income spent on rent."""
    return _run_report(AFFECTED_BY_RENT_BURDEN, spark, data_dir)


def deaths_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project US deaths by race from the mean incidence and case fatality ratio on 14 April 2021."""
    return _run_report(DEATHS_BY_RACE, spark, data_dir)


def active_by_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active US cases on 10 January 2021 by ethnicity."""
    return _run_report(ACTIVE_BY_ETHNICITY, spark, data_dir)


def confirmed_by_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confirmed US cases in early 2021 by income. Weighting by worker count makes it an index, not a count."""
    return _run_report(CONFIRMED_BY_INCOME, spark, data_dir)


def deaths_by_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate US deaths as of 31 December 2020 by ancestry. Weights are 0-100, so values are 100 times the count."""
    return _run_report(DEATHS_BY_ANCESTRY, spark, data_dir)


def state_affected_by_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the affected Texas population at its latest snapshot by gross rent, after deduplicating locations."""
    return _run_report(STATE_AFFECTED_BY_RENT, spark, data_dir)


def confirmed_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate confirmed US cases in January 2021 by school enrollment and attainment, after deduplicating locations."""
    return _run_report(CONFIRMED_BY_EDUCATION, spark, data_dir)


def deaths_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate US deaths from 1 January to 14 April 2021 by age, after deduplicating locations."""
    return _run_report(DEATHS_BY_AGE, spark, data_dir)
