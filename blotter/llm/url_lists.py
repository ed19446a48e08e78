"""Load URL filter rules from text files and report per-rule usage on a crawl.

A filter list has one rule per line:

    ! a comment, as is a line that starts with # or [
    example.com                 a site, including its subdomains
    example.com/shop/           a path prefix within a site
    0.0.0.0 a.test b.test       sites in hosts file format
    ||example.org/*/ads^        anything else is a pattern
    @@example.com/shop/help     an exception: it allows what the rest of the line would block
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    explode,
    lit,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from blotter.llm.frames import materialize
from blotter.llm.url_filters import (
    ALLOW,
    BLOCK,
    MAX_UNINDEXED,
    extract_address,
    find_candidate_rules,
    index_rules,
    pattern_rules,
    precedence,
    site_rules,
)

_EXCEPTION = "@@"
_HOSTS_ENTRY = r"\A(?:0\.0\.0\.0|127\.0\.0\.1|::1?)\s+([^#]*)"
_SITE = r"\A[^\s/?#*^|.=&]+\.[^\s/?#*^|=&]+(?:/[^\s?#*^|]*)?\z"
# Element-hiding rules and rules that depend on request context cannot be evaluated from an address alone.
_BROWSER_ONLY_PATTERN = r"[#$]"


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse the `value` column into rules for `url_filters`, skipping null, blank and browser-only lines."""
    line = col("line")
    trimmed = lines.select(btrim("value", lit(" \t\r\ufeff")).alias("line")).filter(
        line.rlike(r"\A[^!#\[]")
    )
    hosts = regexp_extract_all(regexp_extract(line, _HOSTS_ENTRY, 1), lit(r"\S+"), 0)
    texts = when(line.rlike(_HOSTS_ENTRY), hosts).otherwise(
        array(regexp_replace(line, rf"\A{_EXCEPTION}", ""))
    )
    verdict = when(line.startswith(_EXCEPTION), ALLOW).otherwise(BLOCK)
    text = col("text")
    raw_rules = trimmed.select(
        verdict.alias("verdict"), explode(texts).alias("text")
    ).filter(~text.rlike(_BROWSER_ONLY_PATTERN))
    host = substring_index(text, "/", 1).alias("host")
    path = regexp_extract(text, "/.*", 0).alias("path")
    sites = raw_rules.filter(text.rlike(_SITE)).select("verdict", host, path)
    patterns = raw_rules.filter(~text.rlike(_SITE)).select(
        "verdict", text.alias("pattern")
    )
    return site_rules(sites).union(pattern_rules(patterns))


def read_rules(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read rules from filter lists. Reading and parsing run on the executors, so lists can be arbitrarily large."""
    return parse_rules(spark.read.text(paths))


def rule_usage(
    pages: DataFrame, rules: DataFrame, max_unindexed: int = MAX_UNINDEXED
) -> DataFrame:
    """Report each distinct rule's usage on `pages`: `rule, verdict, is_site, token, n_tried, n_fitting, n_decided`.

    A rule is indexed by `token` and evaluated on the `n_tried` distinct addresses that contain it. It matches
    `n_fitting` pages and determines the verdict for `n_decided` of them. A rule is unused if it matches none,
    shadowed if it decides none, and expensive if it is evaluated far more often than it matches. A rule that is
    never evaluated has a null token.

    A null URL is an empty address, duplicate rows count separately, and other columns are ignored. If `pages` is
    empty, all counts are 0.
    """
    addresses = materialize(pages.groupBy(extract_address()).count())
    index = index_rules(rules, addresses, max_unindexed)
    key_cols = ["rule", "verdict", "is_site"]
    matches = (
        find_candidate_rules(addresses, index)
        .filter(rlike("address", "regex"))
        .select("address", *key_cols)
    )
    matches = materialize(matches.join(addresses, "address"))
    best_matches = matches.groupBy("address").agg(
        max_by(struct(*key_cols, "count"), precedence()).alias("winner")
    )
    metrics = {
        "n_tried": index.drop("regex"),
        "n_fitting": matches,
        "n_decided": best_matches.select("winner.*"),
    }
    usage = rules.select(key_cols)
    for metric, metric_df in metrics.items():
        usage = usage.unionByName(
            metric_df.withColumnRenamed("count", metric), allowMissingColumns=True
        )
    totals = (zeroifnull(F.sum(metric)).alias(metric) for metric in metrics)
    return usage.groupBy(key_cols).agg(F.max("token").alias("token"), *totals)
