"""Detect credentials in text using a single automaton for all rules.

The combined automaton scans the text once in reverse to find every byte offset where a match starts, at a cost
independent of the number of rules. Only those few candidates are then matched forwards.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from blotter.llm.automaton import SEPARATOR, Automaton, compile_patterns
from blotter.llm.batches import flatten_bytes, text_slices
from blotter.llm.corpus import scan, utf8
from blotter.runtime import repartition_if_small

SCAN_BYTES = 1 << 20
SECRETS_SCHEMA = "doc_id long, secrets array<struct<kind string, start long, end long>>"


@dataclass(frozen=True)
class Rule:
    """A detection rule: the prefix pattern `lead` followed by a `secret` match of at least `min_length` bytes."""

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""


BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# The base rules plus other publicly documented token and key formats.
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)


@dataclass(frozen=True)
class Scanner:
    """Compiled rules. The automata have a bounded number of states and are serialized with each task."""

    rules: Sequence[Rule]
    starts: Automaton
    matches: list[Automaton]
    leads: list[Automaton]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """Return sorted (start, rule index, end) for each rule's leftmost-longest matches that meet `min_length`."""
        states = self.starts.states(data[::-1])[::-1]
        starts = np.flatnonzero((self.starts.accepts != 0).take(states))
        rule_masks = self.starts.accepts[states[starts]]
        spans = []
        for rule_idx, rule in enumerate(self.rules):
            end = 0
            for start in starts[rule_masks & np.uint64(1 << rule_idx) != 0].tolist():
                if start >= end:
                    end = self.matches[rule_idx].longest_match(data, start)
                    if (
                        end - self.leads[rule_idx].longest_match(data, start)
                        >= rule.min_length
                    ):
                        spans.append((start, rule_idx, end))
        return sorted(spans)

    def scan_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        kinds = pa.array([rule.kind for rule in self.rules], pa.string())
        for batch in text_slices(batches, SCAN_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            start, rule_idx, end = (
                np.array(self.spans(data.tobytes()), np.int64).reshape(-1, 3).T
            )
            bounds = np.stack(
                [offsets[np.searchsorted(offsets, start, "right") - 1], start, end]
            )
            doc_start, char_start, char_end = bounds - np.searchsorted(
                np.flatnonzero(data & 0xC0 == 0x80), bounds
            )
            fields = {
                "kind": kinds.take(rule_idx),
                "start": char_start - doc_start,
                "end": char_end - doc_start,
            }
            spans = pa.record_batch(fields).to_struct_array()
            secrets = pa.ListArray.from_arrays(np.searchsorted(start, offsets), spans)
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": secrets})


def compile_rules(rules: Sequence[Rule]) -> Scanner:
    patterns = [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
    starts = compile_patterns(patterns, anywhere=True, backwards=True)
    if starts.accepts[starts.start]:
        raise ValueError("no rule may match the empty text")
    matchers = [compile_patterns([pattern]) for pattern in patterns]
    return Scanner(
        rules, starts, matchers, [compile_patterns([rule.lead]) for rule in rules]
    )


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's `doc_id` and `secrets`, an array of (`kind`, `start`, `end`) sorted by start, then by rule.

    Offsets are in code points, and spans include the rule's `lead` prefix. Matches of the same rule never overlap,
    and a match that is too short still consumes its text. Null and empty texts have no secrets; long texts are
    scanned in full. Ids are passed through, so they may be null or duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    delimited = concat(utf8(), lit(bytes([SEPARATOR]))).alias("text")
    texts = repartition_if_small(docs.select("doc_id", "text")).select(
        col("doc_id").cast("long"), delimited
    )
    return texts.mapInArrow(compile_rules(rules).scan_batches, SECRETS_SCHEMA)


def _format_spans(secrets: Column) -> Column:
    return array_join(
        transform(
            secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def run_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match counts and span digest for the base rules, plus all rules' spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(scan(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )
