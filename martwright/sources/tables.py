"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "report_lines": "file_name string, line_no bigint, line string",
    "daily_reports": (
        "season string, file_date date, fips bigint, admin2 string, province_state string, "
        "country_region string, last_update string, last_update_ts timestamp_ntz, latitude double, "
        "longitude double, lat double, long_ double, confirmed bigint, deaths bigint, recovered bigint, "
        "active bigint, combined_key string, incident_rate double, incidence_rate double, "
        "case_fatality_ratio double"
    ),
    "locations": (
        "id bigint, fips bigint, admin2 string, city string, state string, country string, "
        "latitude double, longitude double, combined_key string"
    ),
    "cases": (
        "location_id bigint, last_update timestamp_ntz, confirmed bigint, deaths bigint, recovered bigint, "
        "active bigint, incident_rate double, case_fatality_ratio double"
    ),
    "census_profiles": (
        "area string, profile string, line_no bigint, label string, estimate string, error_margin string, "
        "percent string, error_margin_percent string"
    ),
    "profile_rules": (
        "rule_no bigint, profile string, action string, new_value string, if_label string, "
        "if_subcategory string, if_estimate decimal(38,9), if_error_margin decimal(38,9), "
        "if_percent decimal(38,9), estimate_not decimal(38,9), percent_missing boolean"
    ),
    "apps": (
        "id string, url string, title string, developer string, developer_link string, icon string, "
        "rating double, reviews_count bigint"
    ),
    "app_reviews": "app_id string, author string, rating bigint, posted_at date",
    "pricing_plans": "id string, app_id string, title string, price double",
    "app_details": (
        "detail_no bigint, source_table string, app_id string, category_id string, pricing_plan_id string, "
        "title string, description string, feature string"
    ),
    "food_products": "product_id string, doc string",
    "listings": (
        "listing_id bigint, name string, property_type string, price double, availability_365 int, "
        "bedrooms int, host_id bigint, host_location string, neighborhood_id string, "
        "neighborhood_name string, amenities array<string>, "
        "reviews array<struct<review_id: bigint, user_id: bigint, user_name: string>>"
    ),
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or directory) with its declared schema, avoiding schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
