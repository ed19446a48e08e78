"""Test the secret-scanning automata against Python's `re` module. All credentials in this file are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import secret_scan
from blotter.llm.automaton import LANE_BYTES, compile_patterns
from tests.helpers import assert_rows, rows
from tests.llm.texts import documents, random_text

# Maps each secret kind to its regex and the minimum length of the captured value.
REFERENCE_REGEXES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]+)", 32),
}
FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "apikey",
    "toKen",
    "AKIA",
    "AB12CD",
    "0123456789abcdef",
    *"=:  \"'é😀\n",
]
REGEX_ATOMS = st.sampled_from(["a", "b", "[^a]", ".", "(?i:C)", r"\w"])
REGEX_TEMPLATES = st.sampled_from(
    ["{}{}", "(?:{}|{})", "(?:{})*{}", "(?:{})+", "(?:{})?", "(?:{}){{2,3}}"]
)
PATTERNS = st.recursive(
    REGEX_ATOMS,
    lambda inner: st.builds(str.format, REGEX_TEMPLATES, inner, inner),
    max_leaves=5,
)


def secrets(text: str | None) -> list[dict]:
    spans = (
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, min_length) in REFERENCE_REGEXES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return sorted(spans, key=lambda span: span["start"])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("abc\n", max_size=8))
def test_automata_agree_with_regular_expressions(patterns, text):
    reverse_dfa = compile_patterns(patterns, anywhere=True, backwards=True)
    accept_masks = reverse_dfa.accepts[
        reverse_dfa.states(text.encode()[::-1])[::-1]
    ].tolist()
    for pattern_index, pattern in enumerate(patterns):
        expected_starts = [
            bool(re.match(pattern, text[offset:])) for offset in range(len(text))
        ]
        assert [
            bool(mask >> pattern_index & 1) for mask in accept_masks
        ] == expected_starts
        match_ends = [
            end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
        ]
        assert compile_patterns([pattern]).longest_match(text.encode(), 0) == max(
            match_ends, default=0
        )


def test_automata_are_minimal():
    assert (
        len(compile_patterns(["(?:a|b)*abb"]).moves) == 5
        and len(compile_patterns(["(?:aa)*a?|a*a*"]).moves) == 2
    )


@pytest.mark.parametrize("secret", [r"(a)\1", "^a", "a+?", "a(", "a*"])
def test_rejects_invalid_or_unsupported_patterns(secret):
    with pytest.raises(ValueError):
        secret_scan.compile_rules([secret_scan.Rule("bad", secret)])


def test_edge_case_rows_and_overlapping_matches(spark):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(300)
    ]
    long_texts = [
        f"secret{' ' * 5 * LANE_BYTES}=abcdefgh",
        f"{random_text(1, 300_000)} token=abcdefgh",
        "f" * 50_000,
    ]
    edge_cases = [
        None,
        "",
        "token:token:abcdefgh",
        "token=",
        "abcdefgh",
        "f" * 31,
        "f" * 32,
    ]
    docs = [
        *enumerate(edge_cases + long_texts + fuzzed_texts),
        (None, "f" * 32),
        (6, "f" * 32),
    ]
    expected = [(doc_id, secrets(text)) for doc_id, text in docs]
    assert {
        span["kind"] for _, spans in expected for span in spans
    } == REFERENCE_REGEXES.keys()
    assert_rows(secret_scan.find_secrets(documents(spark, docs)), expected)


def test_additional_rules_add_spans_and_preserve_base_matches(spark):
    text = f"token=ghp_{'X' * 36} xoxb-{'1' * 20} -----BEGIN RSA PRIVATE KEY----- ftp://me:pw@host http://host:80/@x"
    [(_, spans)] = rows(secret_scan.find_secrets(documents(spark, [(1, text)])))
    assert [span["kind"] for span in spans] == [
        "assign",
        "github",
        "slack",
        "private_key",
        "url_login",
    ]


def test_empty_input(spark):
    assert rows(secret_scan.find_secrets(documents(spark, []))) == []


def test_report_matches_reference_on_corpus(spark, table_set):
    corpus, expected = table_set("sf0.01"), []
    for doc in corpus.rows("documents"):
        spans = secrets(doc.text)
        serialized_spans = ",".join(
            "{kind}:{start}:{end}".format(**span) for span in spans
        )
        counts = (
            sum(span["kind"] == kind for span in spans) for kind in REFERENCE_REGEXES
        )
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(
        secret_scan.run_secret_report(spark, corpus.folder).drop("spans"), expected
    )
