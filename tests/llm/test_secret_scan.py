"""Test the indexed secret scan against a brute-force scan. All credentials here are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterloom.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from meterloom.llm.trigram_index import (
    MATCH_ALL,
    AllOf,
    build_index,
    derive_query,
    find_candidates,
)
from meterloom.workspace import materialize
from tests.comparison import assert_rows, get_query_plan, collect_rows
from tests.llm.corpus import documents, build_edge_case_rows

# Synthetic test data: none of these are real credentials.
FRAGMENTS = [
    "password",
    "PassWd",
    "secret",
    "TOKEN",
    "api_key",
    "apikey",
    "toKen",
    "=",
    ":",
    " = ",
    '"',
    "'",
    " ",
    "\n",
    "é😀",
    "abc",
    "abcdef",
    "0123456789ab",
    "AKIA",
    "ABCDEFGH",
    "12345678",
    "AKIA" + "X" * 15,
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 10,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    "Bearer " + "x" * 20,
    "https://user:made-up@example.org",
    "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "-----BEGIN RSA PRIVATE KEY-----\n",
    "\n-----END RSA PRIVATE KEY-----",
]


def find_reference_spans(text, rules=RULES):
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    ]
    return [
        {"kind": rules[i].kind, "start": start, "end": end}
        for start, i, end in sorted(matches)
    ]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(400)]
    texts += ["token=token: abcdefgh", "é token=abcdef " * 3000]
    return [
        *build_edge_case_rows(),
        *enumerate(texts, -500),
        (None, "secret: abcdef"),
        (0, "passwd=abcdef"),
    ]


def test_indexed_scan_finds_all_spans(spark, small_tasks, rows):
    secrets_df = find_secrets(documents(spark, rows))
    expected = [(doc_id, find_reference_spans(text)) for doc_id, text in rows]
    assert sorted(collect_rows(secrets_df), key=repr) == sorted(expected, key=repr)
    assert {span["kind"] for _, spans in expected for span in spans} == {
        r.kind for r in RULES
    }
    assert not any(node in get_query_plan(secrets_df) for node in ("Python", "Arrow"))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, rows):
    def redact(text):
        parts, cursor = [], 0
        for span in find_reference_spans(text):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], "[SECRET]"]
            cursor = max(cursor, span["end"])
        return text and "".join(parts) + text[cursor:]

    docs_df = documents(spark, rows)
    result_df = redact_secrets(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", "text"), [(i, redact(text)) for i, text in rows]
    )


def test_materialized_index_supports_new_rules_and_prunes_candidates(spark):
    rows = [
        (1, "Grey KEY"),
        (2, "gray key"),
        (3, "green key"),
        (4, "key, gre, rey"),
        (64, "grey"),
    ]
    docs_df = documents(spark, rows)
    rule = Rule("colour", "(?i)gr[ae]y.*key")
    index_df = materialize(build_index(docs_df))
    candidates_df = find_candidates(index_df, [derive_query(rule.pattern)])
    assert_rows(candidates_df, [(doc_id, [True]) for doc_id in (1, 2, 4)])
    assert_rows(
        find_secrets(docs_df, [rule], index_df),
        [(i, find_reference_spans(t, [rule])) for i, t in rows],
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [rule.kind for rule in RULES if derive_query(rule.pattern) == MATCH_ALL] == [
        "hex"
    ]
    assert derive_query("AKIA[A-Z]+") == AllOf(frozenset({"aki", "kia"}))
    full_scan_patterns = [
        "abc|d",
        "(abc)*",
        "ab?c",
        r"\p{L}abc",
        "[a[b]]cde",
        r"ab\vcd",
        "a.c",
        "é.é",
    ]
    assert all(derive_query(pattern) == MATCH_ALL for pattern in full_scan_patterns)


@pytest.mark.parametrize(
    "pattern",
    [
        "a(bc|d+e)?fgh",
        "(ab){2,5}c",
        "x(a|b.c){2}yz[0-2]",
        "(?i)ab[^c]def|ghi+?j",
        "(abc+)?de{4}f",
    ],
)
@given(data=st.data())
@settings(max_examples=40, deadline=None, database=None)
def test_every_match_satisfies_the_derived_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert derive_query(pattern) != MATCH_ALL and matches_query(
        text, derive_query(pattern)
    )
