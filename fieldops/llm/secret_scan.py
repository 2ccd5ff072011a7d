"""Detect credentials in text using a combined deterministic finite automaton (DFA).

All rules are compiled into a single DFA that scans the bytes once, in reverse, and marks every position
where a match of any rule starts. Each rule's anchored DFA then scans forward from only those few
positions to find where the match ends.
"""

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.arrays import to_list_array
from fieldops.llm.automaton import (
    SEPARATOR,
    compile_anchored_automaton,
    compile_reverse_automaton,
)
from fieldops.llm.tables import read_documents
from fieldops.llm.tasks import map_column
from fieldops.llm.words import slice_by_bytes, text_bytes, fill_null_texts


class Rule(NamedTuple):
    """A detection rule: leftmost-longest matches of ``pattern``, which must also fully match ``confirm`` if set."""

    kind: str
    pattern: str
    confirm: str | None = None


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]"""

# Password assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN + "+", _ASSIGNMENT_PATTERN + "{12,}"),
    Rule("access", "AKIA[A-Z0-9]+", ".{18,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", ".{40,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", ".{20,}"),
    Rule("stripe", "[sr]k_live_[A-Za-z0-9]+", ".{24,}"),
    Rule("google", "AIza[A-Za-z0-9_-]+", ".{39}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("bearer", "Bearer [A-Za-z0-9+/_.=-]+", ".{39,}"),
    Rule("url_login", "://[A-Za-z0-9_.-]+:[A-Za-z0-9%+_.=-]+@"),
    Rule(
        "private_key",
        "-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n]+-----END [A-Z ]+-----)?",
    ),
)
RULES = BASE_RULES + FORMAT_RULES

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Scanner:
    """Scans text for secrets using a compiled set of rules."""

    def __init__(self, rules: Sequence[Rule]):
        self._kinds = [rule.kind for rule in rules]
        self._starts = compile_reverse_automaton([rule.pattern for rule in rules])
        self._ends = [compile_anchored_automaton(rule.pattern) for rule in rules]
        self._confirms = [
            rule.confirm and compile_anchored_automaton(rule.confirm) for rule in rules
        ]

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, rule_id, end)`` for each match, with positions as byte offsets."""
        states = self._starts.states(data[::-1])[::-1]
        positions = np.flatnonzero((self._starts.accepts > 0)[states])
        rule_masks = self._starts.accepts[states[positions]]
        for rule_id, (automaton, validator) in enumerate(
            zip(self._ends, self._confirms, strict=True)
        ):
            end = 0
            for start in positions[rule_masks >> rule_id & 1 > 0].tolist():
                if start >= end:
                    end = automaton.longest_match(data.data, start)
                    if (
                        not validator
                        or validator.longest_match(data.data[:end], start) == end
                    ):
                        yield start, rule_id, end

    def spans(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(fill_null_texts(texts))
        data = np.insert(data, offsets[1:], SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        starts, rule_ids, ends = (
            np.array(sorted(self._matches(data)), np.int64).reshape(-1, 3).T
        )
        text_starts = offsets[np.searchsorted(offsets, starts, "right") - 1]
        continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
        base, start, end = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (text_starts, starts, ends)
        )
        fields = [
            pa.array(self._kinds, pa.string()).take(rule_ids),
            start - base,
            end - base,
        ]
        return to_list_array(
            pa.StructArray.from_arrays(fields, ["kind", "start", "end"]),
            np.searchsorted(starts, offsets),
        )


_get_scanner = functools.lru_cache(maxsize=4)(Scanner)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each match in ``text``. Requires no shuffle.

    Offsets are in code points, with ``end`` exclusive. Matches are ordered by start, then by rule. Matches
    of the same rule never overlap, but matches of different rules may. Texts are never truncated.

    Null and empty texts get an empty array. Duplicate rows are each scanned, and empty input gives empty output.
    Other columns pass through unchanged, including nulls; an existing ``secrets`` column is overwritten.
    """
    scanner = _get_scanner(tuple(rules))

    def scan_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scanner.spans(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    return docs.withColumn(
        "secrets", map_column(docs.sparkSession, scan_texts, "text", _SPANS_TYPE)
    )


def _filter_secrets_by_rules(*rules: Rule) -> Column:
    return F.filter(
        "secrets", lambda span: span["kind"].isin([rule.kind for rule in rules])
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secret spans, with match counts and a SHA-256 span digest for the base rules."""
    return find_secrets(read_documents(spark, input_dir)).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_rules(rule))
            .cast("bigint")
            .alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(_format_spans(_filter_secrets_by_rules(*BASE_RULES)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
    )
