"""Test token-indexed URL filtering against brute-force rule matching. All URLs are synthetic."""

import random
import re
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, rlike, when

from blotter.llm import url_filters
from blotter.llm.corpus import scan
from blotter.llm.sql import SITE_VERDICTS_SQL
from blotter.llm.url_filters import (
    ALLOW,
    BLOCK,
    PATTERNS,
    SITES,
    classify_urls,
    build_rules,
)
from tests.helpers import (
    NO_BROADCAST_NO_AQE_CONF,
    assert_matches_sql,
    assert_rows,
    configured,
    make_df,
    rows,
)
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    SingleTableSet,
    with_conflicting_columns,
)


def pages(spark, urls):
    df = with_conflicting_columns(
        make_df(spark, "page_id long, url string", list(urls))
    )
    return df.withColumns({name: lit(name) for name in ("address", "verdict", "best")})


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def matches_url_pattern(pattern: str, address: str, host: str) -> bool:
    """Return whether the pattern matches the address, comparing character by character."""
    anchor, body = re.fullmatch(
        r"(\|{0,2})(.*)", ascii_lower(pattern), re.DOTALL
    ).groups()
    has_end_anchor, body, text = (
        body.endswith("|"),
        body.removesuffix("|"),
        ascii_lower(address),
    )

    @cache
    def matches_from(pattern_pos: int, text_pos: int) -> bool:
        if pattern_pos == len(body):
            return text_pos == len(text) or not has_end_anchor
        pattern_char = body[pattern_pos]
        char = text[text_pos : text_pos + 1]
        if pattern_char == "*":
            return any(
                matches_from(pattern_pos + 1, next_pos)
                for next_pos in range(text_pos, len(text) + 1)
            )
        if (
            pattern_char == "^"
            and text_pos in (0, len(text))
            and matches_from(pattern_pos + 1, text_pos)
        ):
            return True
        is_match = (
            bool(char) and not (char.isascii() and char.isalnum())
            if pattern_char == "^"
            else char == pattern_char
        )
        return is_match and matches_from(pattern_pos + 1, text_pos + 1)

    label_offsets = [0, *(i + 1 for i, char in enumerate(host) if char == ".")]
    return any(
        matches_from(0, start)
        for start in {"||": label_offsets, "|": [0], "": range(len(text) + 1)}[anchor]
    )


def expected_filter_row(page_id, url, sites=SITES, patterns=PATTERNS) -> tuple:
    raw_address = (url or "").partition("://")[2].partition("#")[0]
    host, slash, path = raw_address.partition("?")[0].partition("/")
    host, path = ascii_lower(host), slash + path
    site_matches = [
        (
            len(site + path_prefix),
            verdict == ALLOW,
            ascii_lower(site) + path_prefix,
            verdict,
        )
        for verdict, site, path_prefix in sites
        if f".{host}".endswith(f".{ascii_lower(site)}") and path.startswith(path_prefix)
    ]
    address = host + raw_address[len(host) :]
    pattern_matches = [
        (len(pattern), verdict == ALLOW, pattern, verdict)
        for verdict, pattern in patterns
        if matches_url_pattern(pattern, address, host)
    ]
    *_, rule, verdict = max(site_matches or pattern_matches, default=(None, ALLOW))
    return (
        page_id,
        host,
        path,
        rule if site_matches else None,
        verdict,
        None if site_matches else rule,
    )


def test_index_returns_all_matching_rules(spark):
    rng = random.Random(0)

    def random_string(parts: str, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(1, max_parts)))

    urls = [
        f"x://{random_string('a B ab . . -', 5)}{random_string('/ / a b Ab . ? é | #', 6)}"
        for _ in range(300)
    ]
    bodies = (random_string("a b AB . / ^ ^ * é ?", 5) for _ in urls)
    anchored = (
        rng.choice(["", "", "|", "||"]) + body + rng.choice(["", "|"])
        for body in bodies
    )
    patterns = [(rng.choice([ALLOW, BLOCK]), pattern) for pattern in anchored]
    sites = [
        (rng.choice([ALLOW, BLOCK]), random_string("a B .", 3), path)
        for path in ["", "/", "/a", "/Ab", "/b/"] * 6
    ]
    pages_df = pages(spark, enumerate(urls))
    rules_df = build_rules(spark, sites, patterns)
    expected = [expected_filter_row(*page, sites, patterns) for page in enumerate(urls)]
    assert_rows(classify_urls(pages_df, rules_df, max_unindexed=300), expected)

    addresses_df = pages_df.select(url_filters.extract_address()).distinct()
    candidates_df = url_filters.find_candidate_rules(
        addresses_df,
        url_filters.index_rules(rules_df.filter("NOT is_site"), addresses_df, 300),
    )
    pairs = (
        (address, pattern)
        for (address,) in rows(addresses_df)
        for _, pattern in patterns
    )
    expected_matches = {
        (address, pattern)
        for address, pattern in pairs
        if matches_url_pattern(pattern, address, re.split("[/?]", address)[0])
    }
    assert (
        set(
            rows(
                candidates_df.filter(rlike("address", "regex")).select(
                    "address", "rule"
                )
            )
        )
        == expected_matches
    )


def test_indexes_rules_by_rarest_token_with_skewed_urls_and_no_broadcast(spark):
    urls = [f"https://www.site{max(i, 1000)}.com/news/" for i in range(3000)]
    sites = [(BLOCK, f"www.site{i}.com", "/news/") for i in range(0, 6000, 2)]
    pages_df = pages(spark, enumerate(urls))
    rules_df = build_rules(spark, sites, [])
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        addresses_df = pages_df.select(url_filters.extract_address()).distinct()
        candidates_df = url_filters.find_candidate_rules(
            addresses_df, url_filters.index_rules(rules_df, addresses_df)
        )
        assert_rows(
            candidates_df.select("token"), [(f"site{i}",) for i in range(1000, 3000, 2)]
        )
        allowed_df = url_filters.drop_blocked(pages_df, rules_df)
        expected = [
            (i, urls[i], *CONFLICTING_COLUMNS, "address", "verdict", "best")
            for i in range(1001, 3000, 2)
        ]
        assert_rows(allowed_df, expected)


def test_classifies_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net",
            "http://net/",
            "http://a.net?x=/",
            "http://a.net#/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/x",
            "http://example.net/EN/",
            "http://badexample.net/en/",
            "http://É.ORG/fr/",
        ),
        *(
            "http://example.com/de",
            "http://example.com:80/de/",
            "http://a.org/x/example.com/de/",
            "a://b://c.net/",
        ),
        *(
            "http://casino.example.net/en/",
            "http://casino.example.com/",
            "http://a.edu/b/research/poker",
        ),
        *(
            "http://a\n.net/\n",
            "http://a.com/x.exe#top",
            "http://a.com/x.exe?y",
            f"http://a.com/{'ab/' * 3000}XXX",
        ),
    ]
    input_rows = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    result_df = classify_urls(pages(spark, input_rows), build_rules(spark, SITES * 2))
    assert_rows(result_df, [expected_filter_row(*page) for page in input_rows])
    site_verdicts_df = result_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    ).drop("pattern")
    assert_matches_sql(
        site_verdicts_df,
        SingleTableSet("pages", pages(spark, input_rows)),
        SITE_VERDICTS_SQL,
    )


def test_wildcards_avoid_catastrophic_backtracking_on_long_url(spark):
    pages_df = pages(spark, [(1, f"http://x.com/{'a/' * 200_000}")])
    result_df = classify_urls(
        pages_df, build_rules(spark, [], [(ALLOW, "/a/*a*a*a*a*a*b")]), default=BLOCK
    )
    assert rows(result_df.select("verdict", "pattern")) == [(BLOCK, None)]


@pytest.mark.parametrize(
    ("sites", "patterns"),
    [
        ([(BLOCK, None, "/")], []),
        ([(BLOCK, "a", "b")], []),
        ([], [(None, "^a^")]),
        ([], [(BLOCK, "*a*"), (BLOCK, "b")]),
    ],
)
def test_rejects_invalid_rules(spark, sites, patterns):
    with pytest.raises(ValueError, match="rule"):
        classify_urls(
            pages(spark, []), build_rules(spark, sites, patterns), max_unindexed=1
        )


def test_empty_pages_or_rules(spark):
    assert rows(classify_urls(pages(spark, []), build_rules(spark))) == []
    assert rows(
        classify_urls(pages(spark, [(1, "a://b")]), build_rules(spark, [], []))
    ) == [(1, "b", "", None, ALLOW, None)]


def test_crawl_verdicts_match_reference(spark, table_set):
    data_dir = table_set("sf0.1").folder
    expected = [
        expected_filter_row(*page)
        for page in rows(scan(spark, data_dir, "pages").select("page_id", "url"))
    ]
    assert_rows(url_filters.run_url_verdicts(spark, data_dir), expected)
