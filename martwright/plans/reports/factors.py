"""Spark SQL scalar subqueries for the factors that reports multiply.

``{cases}``, ``{locations}`` and ``{profiles}`` are table placeholders. The ``fact_filter`` and ``places`` arguments
are SQL predicates on ``{cases}`` and ``{locations}`` respectively. A factor is null if no rows match.

Facts are partitioned by ``month``. Spark cannot infer the partition from a timestamp, so every time predicate also
filters on ``month`` to enable partition pruning.
"""

IN_US = "country = 'US'"


def product_sql(*factors: str | float) -> str:
    return " * ".join(map(str, factors))


def month_sql(timestamp: str) -> str:
    return f"trunc(date({timestamp}), 'month')"


def date_filter_sql(start_date: str, end_date: str | None = None) -> str:
    """Build a predicate for the facts on ``start_date``, or from ``start_date`` through ``end_date`` inclusive."""
    start = f"TIMESTAMP_NTZ '{start_date}'"
    end = f"TIMESTAMP_NTZ '{end_date or start_date}'"
    partition_filter = f"month BETWEEN {month_sql(start)} AND {month_sql(end)}"
    return f"{partition_filter} AND last_update >= {start} AND last_update < {end} + INTERVAL 1 DAY"


def total(measure: str, fact_filter: str, places: str = IN_US) -> str:
    """Build a subquery that sums ``measure`` over all matching snapshots, even though snapshots are cumulative.

    The sum is a double because it may overflow a 64-bit integer.
    """
    return _aggregate_per_location_sql(
        f"sum(double({measure})) AS part", fact_filter, places, combined="sum(part)"
    )


def last_report_time_sql(fact_filter: str = "true", places: str = IN_US) -> str:
    """Build a subquery for the latest ``last_update`` among the facts that match both predicates."""
    return _aggregate_per_location_sql(
        "max(last_update) AS part", fact_filter, places, combined="max(part)"
    )


def mean_product_sql(timestamp: str, *measures: str, places: str | None = None) -> str:
    """Build a subquery for the product of the measures' means at ``timestamp``.

    Without ``places``, all facts at that timestamp are included, even those with no matching location.
    """
    fact_filter = f"month = {month_sql(timestamp)} AND last_update = {timestamp}"
    if places is None:
        return f"(SELECT {product_sql(*[f'avg({name})' for name in measures])} FROM {{cases}} WHERE {fact_filter})"
    partial_aggs = ", ".join(
        f"sum({name}) AS {name}_sum, count({name}) AS {name}_count" for name in measures
    )
    means = [f"try_divide(sum({name}_sum), sum({name}_count))" for name in measures]
    return _aggregate_per_location_sql(
        partial_aggs, fact_filter, places, combined=product_sql(*means)
    )


def population_sql(profile: str, label: str) -> str:
    """Build a subquery for the maximum national estimate with the given profile and label."""
    return f"""(
        SELECT double(max(estimate)) FROM {{profiles}}
        WHERE area = 'US' AND profile = '{profile}' AND label = '{label}'
    )"""


def _aggregate_per_location_sql(
    partial_aggs: str, fact_filter: str, places: str, combined: str
) -> str:
    """Build a subquery that pre-aggregates facts to one row per location, so that a hot key cannot skew the join."""
    return f"""(
        SELECT {combined}
        FROM (SELECT location_id AS id, {partial_aggs} FROM {{cases}} WHERE {fact_filter} GROUP BY location_id)
        LEFT SEMI JOIN (SELECT id FROM {{locations}} WHERE {places}) USING (id)
    )"""
