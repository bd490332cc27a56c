"""URL allowlists and blocklists, applied with sort-merge range joins using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.ranges import match_prefixes
from martwright.session import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# This byte never occurs in UTF-8, so the path keys of one host cannot overlap those of another.
HOST_TERMINATOR = b"\xfd"


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Match each page's ``url`` against ``rules``, which have ``host``, ``path`` and ``verdict`` (allow or block).

    Returns ``page_id``, ``host``, ``path``, the winning ``rule`` (its host and path concatenated), and ``verdict``. A
    rule matches its host and all subdomains if the rule's path is a prefix of the URL's. The longest rule wins, with
    ties broken by the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased. A null URL, or one without ``://``, has an empty host
    and path. Pages are deduplicated on id (including null), host and path, and their other columns are ignored. A
    rule with a null path covers its whole host, a rule without a host or a valid verdict is ignored, and a rule listed
    as both allow and block resolves to block. With no rules, every page gets the default.

    A host suffix and a path prefix cannot be expressed as a single range, so matching takes two passes. The first finds
    the rule hosts that match each URL's host or a parent domain, and the second the longest matching path for each.
    """
    rules = _build_keyed_rules(rules)
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))

    urls_by_host = urls.select(
        _reversed_host_key(F.col("host")).alias("key"), F.struct("*").alias("row")
    )
    rule_hosts = rules.select(
        F.col("host_key").alias("key"), F.col("host_key").alias("value")
    ).distinct()
    host_prefixes = match_prefixes(urls_by_host, rule_hosts)
    host_matches = materialize(
        host_prefixes.select("row", F.explode_outer("stack").alias("host_key")),
        "listed-hosts",
    )

    urls_by_path = host_matches.where("host_key IS NOT NULL").select(
        _path_key(F.col("row.path")).alias("key"), "row"
    )
    rule_paths = rules.select(_path_key(F.col("path")).alias("key"), "value")
    path_matches = match_prefixes(urls_by_path, rule_paths).select(
        "row", F.array_max("stack").alias("best")
    )
    unmatched = host_matches.where("host_key IS NULL").select("row")
    best_matches = (
        path_matches.unionByName(unmatched, allowMissingColumns=True)
        .groupBy("row")
        .agg(F.max("best").alias("best"))
    )
    return best_matches.select(
        "row.*",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _build_keyed_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate the valid rules by host and path. The rule with the greater ``value`` takes precedence in matching."""
    valid_rules = rules.where(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    deduplicated = valid_rules.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    ).agg(
        F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )
    rule = F.concat("host", "path")
    value = F.struct(
        F.length(rule), F.length("host"), rule.alias("rule"), "verdict"
    ).alias("value")
    return materialize(
        deduplicated.select(
            _reversed_host_key(F.col("host")).alias("host_key"), "path", value
        ),
        "rules",
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def _reversed_host_key(host: Column) -> Column:
    """``www.example.org`` as ``org.example.www.``, which the keys of its subdomains, and no others, begin with."""
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    ).cast("binary")


def _path_key(path: Column) -> Column:
    return F.concat("host_key", F.lit(HOST_TERMINATOR), path.cast("binary"))
