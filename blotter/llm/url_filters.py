"""Allow or block URLs against a large rule set without evaluating every rule on every URL.

A *token* is a maximal run of ASCII letters and digits. Each rule lists the tokens an address must contain to match,
and is indexed by the one that occurs in the fewest addresses. Joining on an address's tokens yields a small set of
candidate rules, and only their regexes are evaluated. Rules and addresses are both DataFrames, so a blocklist with
millions of sites is an ordinary join.
"""

import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from blotter.llm.corpus import wrap_with_key, scan
from blotter.llm.frames import materialize
from blotter.operators.skew import lookup, salted_join

ALLOW, BLOCK = "allow", "block"
# Rules without a whole token are evaluated against every address, so their number is capped.
MAX_UNINDEXED = 32

# Default site rules: (verdict, host including its subdomains, path prefix).
SITES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
# Default pattern rules: gambling, adult and spam keywords, non-content pages, downloads, and one exception.
PATTERNS = (
    *(
        (BLOCK, f"^{word}^")
        for word in (
            "casino",
            "poker",
            "betting",
            "porn",
            "xxx",
            "escort",
            "viagra",
            "warez",
        )
    ),
    (BLOCK, "^payday^*loan"),
    *(
        (BLOCK, page)
        for page in (
            "/wp-login.php",
            "/wp-admin/",
            "/cart^",
            "/checkout^",
            "^sessionid=",
            "^replytocom=",
        )
    ),
    *((BLOCK, f"/*.{extension}|") for extension in ("exe", "apk", "iso", "torrent")),
    (ALLOW, "||edu/*/research/"),
)

_TOKEN = "[a-z0-9]+"
# A pattern token is whole if it is bounded on both sides by a literal character, a separator or an anchor.
_WHOLE_TOKEN = "(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"
_SEPARATOR = r"(?:\A|[^A-Za-z0-9]|\z)"
_ANY_SUBDOMAIN = r"(?:[^/?#]*?\.)??"


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokens(text: Column | str, token_regex: str = _TOKEN) -> Column:
    return array_distinct(regexp_extract_all(_ascii_lower(text), lit(token_regex), 0))


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return coalesce(
        regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group_index), lit("")
    )


def extract_host(url: Column | str = "url") -> Column:
    """Extract the ASCII-lowercased text after the first `://` up to a `/`, `?` or `#`; empty if there is none."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str = "url") -> Column:
    return _extract_url_part(url, 2)


def extract_address(url: Column | str = "url") -> Column:
    """Extract the address that rules are matched against: host, path and query."""
    return concat(
        extract_host(url), extract_path(url), _extract_url_part(url, 3)
    ).alias("address")


def _escape_regex(text: Column, unescaped_chars: str = "") -> Column:
    """Escape `text` for use in a regex, leaving `unescaped_chars` for the caller to translate."""
    return regexp_replace(text, rf"[\p{{Punct}}&&[^_{unescaped_chars}]]", r"\\$0")


def site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from `verdict, host, path`. Each matches its path prefix on its host and all subdomains.

    Hosts ignore ASCII case; paths are case-sensitive. A null path is treated as empty and matches every path.
    """
    host = _ascii_lower("host")
    path = coalesce("path", lit(""))
    regex = concat(
        lit(rf"\A{_ANY_SUBDOMAIN}"),
        _escape_regex(host),
        lit("(?![^/?])"),
        _escape_regex(path),
    )
    is_valid = host.rlike(r"\A[^/?#]+\z") & path.rlike(r"\A(/[^?#]*)?\z")
    return sites.select(
        concat(host, path).alias("rule"),
        "verdict",
        lit(True).alias("is_site"),
        when(is_valid, regex).alias("regex"),
        array_union(_tokens(host), _tokens(path, _WHOLE_TOKEN)).alias("tokens"),
    )


def pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from `verdict, pattern`. Patterns match anywhere in an address and ignore ASCII case.

    `*` matches any text. `^` matches any character other than an ASCII letter or digit, or either end of the address.
    A leading `||` anchors the pattern to the start of the host or one of its labels, and a leading `|` to the start
    of the address. A trailing `|` anchors it to the end.
    """
    pattern = col("pattern")
    body = regexp_replace(regexp_replace(pattern, r"\A\|\|?", ""), r"\|\z", "")
    segments = split(
        replace(_escape_regex(body, "*^"), lit("^"), lit(_SEPARATOR)), r"\*"
    )
    start = (
        when(pattern.startswith("||"), _ANY_SUBDOMAIN)
        .when(pattern.startswith("|"), "")
        .otherwise(".*?")
    )
    end = when(pattern.rlike(r"(?s)\A\|{0,2}+.*\|\z"), r"\z").otherwise("")
    # Atomic groups commit each segment to its first match, which prevents catastrophic backtracking.
    regex = concat(
        lit(r"(?is)\A(?>"), start, array_join(segments, ")(?>.*?"), end, lit(")")
    )
    return patterns.select(
        pattern.alias("rule"),
        "verdict",
        lit(False).alias("is_site"),
        when(body != "", regex).alias("regex"),
        _tokens(pattern, _WHOLE_TOKEN).alias("tokens"),
    )


def build_rules(
    spark: SparkSession,
    sites: Iterable[tuple] = SITES,
    patterns: Iterable[tuple] = PATTERNS,
) -> DataFrame:
    """Build a rules DataFrame from small lists of (verdict, host, path) and (verdict, pattern) tuples."""

    def create_df(rows: Iterable[tuple], *columns: str) -> DataFrame:
        schema = pa.schema(dict.fromkeys(columns, pa.string()))
        return spark.createDataFrame(
            pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
        )

    site_rules_df = site_rules(create_df(sites, "verdict", "host", "path"))
    return site_rules_df.union(pattern_rules(create_df(patterns, "verdict", "pattern")))


def _validate_rules(rules: DataFrame, max_unindexed: int) -> DataFrame:
    rules = materialize(rules.distinct())
    if invalid := rules.filter(
        col("regex").isNull() | ~col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    ).first():
        raise ValueError(f"not a rule: {invalid.verdict!r} for {invalid.rule!r}")
    if (n_unindexed := rules.filter(size("tokens") == 0).count()) > max_unindexed:
        raise ValueError(
            f"{n_unindexed} rules have no whole token and would be tried on every address"
        )
    return rules


def _postings(addresses: DataFrame) -> DataFrame:
    """Explode each address into its tokens, plus an empty token that is the join key for rules without any."""
    return addresses.select(
        "address", explode(array_append(_tokens("address"), "")).alias("token")
    )


def index_rules(
    rules: DataFrame, addresses: DataFrame, max_unindexed: int = MAX_UNINDEXED
) -> DataFrame:
    """Index each rule by its rarest `token`, with the `count` of `addresses` that contain it.

    A rule with a token that occurs in no address cannot match and is dropped.
    """
    rules = _validate_rules(rules, max_unindexed)
    rule_tokens = (
        rules.withColumn("token", explode_outer("tokens"))
        .drop("tokens")
        .fillna("", "token")
    )
    # Aggregate before joining to the rules, so even the most frequent token is only one row per task.
    counts = _postings(addresses).groupBy("token").count()
    counts = materialize(
        counts.join(
            materialize(rule_tokens.select("token").distinct()), "token", "left_semi"
        )
    )
    rarest = F.min(struct(zeroifnull("count").alias("count"), "token")).alias("rarest")
    columns = rules.drop("tokens").columns
    indexed_rules = (
        lookup(rule_tokens, counts, ["token"], "rule", "left")
        .groupBy(*columns)
        .agg(rarest)
    )
    return materialize(indexed_rules.select(*columns, "rarest.*").filter("count > 0"))


def find_candidate_rules(addresses: DataFrame, index: DataFrame) -> DataFrame:
    """Join each address to the rules indexed by any of its tokens."""
    counts = index.select("token", "count").distinct()
    return lookup(
        _postings(addresses), index.drop("count"), ["token"], "address", counts=counts
    )


def precedence() -> Column:
    """Return a struct that ranks the rules matching an address. The maximum determines the verdict."""
    allows = (col("verdict") == ALLOW).alias("allows")
    return struct("is_site", length("rule").alias("length"), allows, "rule")


def _with_verdicts(
    pages: DataFrame, rules: DataFrame, default: str, max_unindexed: int
) -> DataFrame:
    """Return each page as a `row` struct, with its `best` matching rule (if any) and its `verdict`."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"not a verdict: {default!r}")
    addresses = materialize(pages.groupBy(extract_address()).count())
    matches = find_candidate_rules(
        addresses, index_rules(rules, addresses, max_unindexed)
    ).filter(rlike("address", "regex"))
    best_matches = materialize(
        matches.groupBy("address").agg(F.max(precedence()).alias("best"))
    )
    verdict = (
        when(col("best").isNull(), default)
        .when(col("best.allows"), ALLOW)
        .otherwise(BLOCK)
    )
    # Duplicate rows hash identically, so include the input partition ID in the salt to spread a hot key.
    salt = struct(
        spark_partition_id(), *(["row.page_id"] if "page_id" in pages.columns else [])
    )
    joined = salted_join(
        wrap_with_key(pages, extract_address()),
        best_matches,
        ["address"],
        salt,
        "left",
        counts=addresses,
    )
    return joined.withColumn("verdict", verdict)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_unindexed: int = MAX_UNINDEXED,
) -> DataFrame:
    """Classify each row of `pages`, returning `page_id, host, path`, the site `rule`, `verdict` and `pattern`.

    Site rules take precedence over patterns, so `pattern` is set only if no site rule matches. Within a rule type,
    the longest rule wins, then an allow rule, then the lexicographically last. Unmatched pages get `default`.

    A null URL, or one without `://`, has an empty address. Long URLs are not truncated. Null IDs and duplicate rows
    are classified as usual, other columns are ignored, and empty input gives empty output. Rules are deduplicated.
    Raises ValueError if a rule has null or empty text or an unknown verdict, or if more than `max_unindexed` rules
    have no token.
    """
    is_site = col("best.is_site")
    rule = col("best.rule")
    return _with_verdicts(
        pages.select("page_id", "url"), rules, default, max_unindexed
    ).select(
        "row.page_id",
        extract_host("row.url").alias("host"),
        extract_path("row.url").alias("path"),
        when(is_site, rule).alias("rule"),
        "verdict",
        when(~is_site, rule).alias("pattern"),
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_unindexed: int = MAX_UNINDEXED,
) -> DataFrame:
    """Filter `pages` to rows whose `url` is allowed, preserving all columns."""
    return (
        _with_verdicts(pages, rules, default, max_unindexed)
        .filter(col("verdict") == ALLOW)
        .select("row.*")
    )


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every page with the default site rules, falling back to the default patterns."""
    return classify_urls(scan(spark, folder, "pages"), build_rules(spark))
