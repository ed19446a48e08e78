"""Test rule list parsing, and check rule usage counts against brute-force matching. All URLs are synthetic."""

import gzip

from blotter.llm.url_filters import ALLOW, BLOCK, build_rules
from blotter.llm.url_lists import parse_rules, read_rules, rule_usage
from tests.helpers import assert_rows, make_df, rows
from tests.llm.test_url_filters import expected_filter_row, pages


def test_parses_rules_from_filter_list(spark, tmp_path):
    lines = [
        *(
            "\ufeff! a comment",
            "[a title]",
            "# another",
            "",
            "  ",
            "a.test##.banner",
            "||a.test^$third-party",
        ),
        *(
            " Example.com\t",
            "example.org/Shop/",
            "@@example.org/Shop/help",
            "0.0.0.0  a.test\tb.test # two sites",
        ),
        *("||example.net/*/ads^", "@@/research/", "^casino^", "example.com/?id="),
    ]
    (list_path := tmp_path / "list.txt.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    sites = [(BLOCK, host, "") for host in ("example.com", "a.test", "b.test")]
    sites += [(BLOCK, "example.org", "/Shop/"), (ALLOW, "example.org", "/Shop/help")]
    patterns = [
        (BLOCK, pattern)
        for pattern in ("||example.net/*/ads^", "^casino^", "example.com/?id=")
    ]
    assert_rows(
        read_rules(spark, str(list_path)),
        rows(build_rules(spark, sites, [*patterns, (ALLOW, "/research/")])),
    )
    assert (
        rows(parse_rules(make_df(spark, "value string, line int", [(None, 1)]))) == []
    )


def test_usage_counts_matched_and_decided_pages_per_rule(spark):
    hosts = ("a.net", "example.net", "casino.org", "casino.net")
    paths = ("", "/", "/en/x", "/poker")
    urls = [
        None,
        *(f"http://{host}{path}" for host in hosts for path in paths),
        *["http://example.net/en/"] * 9,
    ]
    sites = [
        (BLOCK, "net", "/"),
        (ALLOW, "example.net", "/en/"),
        (BLOCK, "example.net", "/en/"),
        (BLOCK, "c.io", ""),
    ]
    patterns = [(BLOCK, "^casino^"), (BLOCK, "^poker^")]

    def count_decided_pages(rule: str, verdict: str, *rule_lists: list) -> int:
        outcomes = (expected_filter_row(0, url, *rule_lists)[3:] for url in urls)
        return sum(
            (site or pattern, page_verdict) == (rule, verdict)
            for site, page_verdict, pattern in outcomes
        )

    single_rule_cases = [
        (host + path, verdict, [(verdict, host, path)], [])
        for verdict, host, path in sites
    ]
    single_rule_cases += [
        (pattern, verdict, [], [(verdict, pattern)]) for verdict, pattern in patterns
    ]
    expected = [
        (
            *case[:2],
            count_decided_pages(*case),
            count_decided_pages(*case[:2], sites, patterns),
        )
        for case in single_rule_cases
    ]
    usage_df = rule_usage(
        pages(spark, enumerate(urls)), build_rules(spark, sites * 2, patterns)
    )
    assert_rows(usage_df.select("rule", "verdict", "n_fitting", "n_decided"), expected)
    assert {("^casino^", "casino", 8), ("c.io", None, 0)} < set(
        rows(usage_df.select("rule", "token", "n_tried"))
    )


def test_usage_counts_are_zero_for_empty_input(spark):
    usage_df = rule_usage(
        pages(spark, []), build_rules(spark, [(BLOCK, "net", "/")], [])
    )
    assert rows(usage_df) == [("net/", BLOCK, True, None, 0, 0, 0)]
