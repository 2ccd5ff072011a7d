"""Tests for the secret scanner's combined automaton against Python's ``re`` module. All credentials are fake."""

import random
import re

import pyarrow as pa
import pytest

from fieldops.errors import SetupError
from fieldops.llm.automaton import compile_anchored_automaton
from fieldops.llm.secret_scan import (
    BASE_RULES,
    RULES,
    Rule,
    Scanner,
    find_secrets,
    secret_scan,
)
from tests.llm.brute_force import base_secrets, sha256
from tests.llm.samples import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import load_table, collect_sorted_rows


def scan(rules, texts):
    return [
        [tuple(span.values()) for span in spans]
        for spans in Scanner(rules).spans(pa.array(texts)).to_pylist()
    ]


def test_base_rules_match_regex_reference():
    rng = random.Random(3)
    fragments = [
        *"=: '\"\néſK\U0001f600_",
        "toKen",
        "secret",
        "API_key",
        "passwd",
        "AKIA",
        "ABCDEF7",
        "0123abcd",
    ]
    texts = [
        "".join(
            rng.choices(fragments + ["token=", "AKIA9999999"], k=rng.randint(0, 400))
        )
        for _ in range(400)
    ]
    texts += [
        "token=secret: abcdefghijklmnop",
        "password" + " " * 3000 + "=" + "f" * 5000,
    ]
    texts += ["a" * 15, "a" * 16, *EDGE_CASE_TEXTS]
    actual = scan(BASE_RULES, texts)
    assert actual == list(map(base_secrets, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_combined_custom_rules_match_regex_reference():
    patterns = ["a(bc)*d?", "(?i)b{2,3}", "[^ab]c+", "(ab|c)+d", "d.a"]
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdB\n", k=700)) for _ in range(20)]
    for text, spans in zip(
        texts, scan([Rule(pattern, pattern) for pattern in patterns], texts)
    ):
        expected = [
            (pattern, *match.span())
            for pattern in patterns
            for match in re.finditer(pattern, text)
        ]
        assert spans == sorted(expected, key=lambda span: span[1])


def test_automata_are_minimal():
    # The minimal DFA for this pattern has four states, plus the dead state.
    assert len(compile_anchored_automaton("(a|b)*abb").transitions) == 5
    assert len(compile_anchored_automaton("aa*|a+a|a").transitions) == 3


@pytest.mark.parametrize("pattern", ["a*", r"\bkey", "a+?", "(a)\\1", "é", "(?s)."])
def test_rejects_unsupported_patterns(pattern):
    with pytest.raises(SetupError):
        compile_anchored_automaton(pattern)


def test_detects_known_credential_formats_alongside_base_rules():
    texts = [
        "token: ghp_" + "Z" * 36,
        "ghp_short",
        "see db://made:up@host",
        "-----BEGIN RSA PRIVATE KEY-----",
    ]
    expected = [
        [("assign", 0, 47), ("github", 7, 47)],
        [],
        [("url_login", 6, 17)],
        [("private_key", 0, 31)],
    ]
    assert scan(RULES, texts) == expected


def test_scan_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "é " + "0f" * 8)] * 2]
    docs = with_conflicting_columns(table(spark, rows))
    actual = [
        (row.doc_id, row.key, list(map(tuple, row.secrets)))
        for row in find_secrets(docs).collect()
    ]
    assert actual == [(doc_id, "extra", base_secrets(text)) for doc_id, text in rows]
    assert find_secrets(docs.limit(0)).isEmpty()


def test_job_counts_and_hashes_base_rule_spans(spark, medium_dir):
    expected = []
    for doc in load_table(medium_dir, "documents").to_pylist():
        spans = base_secrets(doc["text"])
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        expected.append(
            (
                doc["doc_id"],
                *counts,
                sha256(",".join(":".join(map(str, span)) for span in spans)),
            )
        )
    assert collect_sorted_rows(secret_scan(spark, medium_dir).drop("spans")) == sorted(
        expected
    )
