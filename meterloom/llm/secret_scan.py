"""Detect and redact credentials in text using only built-in Spark functions.

Each rule's regex runs only on the candidate documents returned by the trigram index. A rule with no
required trigrams runs on every document. The result is identical to a full scan with every rule.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.arrays import let, prefix_scan
from meterloom.llm.batches import sanitize_text
from meterloom.llm.sharing import broadcast_if_small
from meterloom.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    derive_query,
    find_candidates,
)
from meterloom.operators.columns import with_computed
from meterloom.workspace import materialize

_NO_SPANS = "CAST(array() AS array<struct<start: int, rule: int, end: int>>)"


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has
    fewer than ``least_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# Assignments to credential-like names, cloud access key IDs, and long runs of hex digits.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        least_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)bearer [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and its secret ``spans`` (``kind``, ``start``, ``end``).

    Spans are zero-based, end-exclusive code point ranges, sorted by start and then by rule.
    ``index`` is an optional materialized ``build_index`` result for the same documents. Null or
    empty text has no spans. Duplicate rows are scanned separately, and rows with a null ID are
    checked against every rule. Long texts are scanned in full, other columns are ignored, and empty
    input returns no rows.
    """
    kinds = F.lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        kind = kinds[span.rule].alias("kind")
        return F.struct(kind, span.start.alias("start"), span.end.alias("end"))

    scanned = _with_spans(docs.select("doc_id", "text"), rules, index, F.length)
    return scanned.select("doc_id", F.transform("spans", label_span).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

    Overlapping spans are merged into one placeholder, and ``length_column``, if given, is set to
    the redacted length. Rows with no secrets or with null text are unchanged.
    """
    spans, empty = F.col("spans"), F.lit("")

    def redact_text(data: Column, max_ends: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.substring(data, prev_end + 1, span.start - prev_end).cast("string")
            return F.when(
                span.start >= prev_end, F.concat(gap, F.lit(placeholder))
            ).otherwise(empty)

        tail = F.substr(data, F.array_max(max_ends) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), tail)

    def with_text(text: Column) -> Column:
        row = F.col("row").withField("text", text)
        if length_column is None:
            return row
        length_type = docs.schema[length_column].dataType
        return row.withField(length_column, F.length(text).cast(length_type))

    # Byte offsets allow slicing each segment without rescanning from the start of the text.
    data = sanitize_text("row.text").cast("binary")
    max_ends = prefix_scan(spans["end"], F.greatest)
    text = let(
        data, lambda data: let(max_ends, lambda max_ends: redact_text(data, max_ends))
    )
    scanned = _with_spans(docs, rules, index, F.octet_length)
    result = F.when(F.size(spans) > 0, let(text, with_text)).otherwise(F.col("row"))
    return scanned.select(F.inline(F.array(result)))


def _with_spans(
    docs: DataFrame,
    rules: Sequence[Rule],
    index: DataFrame | None,
    length_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return ``doc_id``, the input ``row`` struct and sorted ``spans`` in ``length_fn`` units."""
    df = docs.select(F.col("doc_id").cast("long"), F.struct(docs["*"]).alias("row"))
    queries = {rule: derive_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != MATCH_ALL]
    if indexed_rules:
        postings = build_index(docs) if index is None else index
        candidates = materialize(
            find_candidates(postings, [queries[rule] for rule in indexed_rules])
        )
        df = df.join(broadcast_if_small(candidates), "doc_id", "left")

    def apply_rule(rule_id: int, rule: Rule) -> Column:
        spans = _find_rule_spans(F.col("text"), rule, rule_id, length_fn)
        if rule in indexed_rules:
            spans = F.when(
                F.col("satisfied")[indexed_rules.index(rule)] | F.isnull("doc_id"),
                spans,
            )
        return F.coalesce(spans, F.expr(_NO_SPANS))

    all_spans = F.sort_array(
        F.concat(*[apply_rule(*entry) for entry in enumerate(rules)])
    )
    return with_computed(
        with_computed(df, "text", sanitize_text("row.text")), "spans", all_spans
    )


def _find_rule_spans(
    text: Column, rule: Rule, rule_id: int, length_fn: Callable[[Column], Column]
) -> Column:
    """Return the spans matched by ``rule``, or null if its pattern does not match.

    End offsets are the cumulative sum of gap and match lengths.
    """
    pattern = F.lit(rule.pattern)

    def build_span(end: Column, size: Column) -> Column:
        return F.struct(
            (end - size).alias("start"), F.lit(rule_id).alias("rule"), end.alias("end")
        )

    def null_if_too_short(span: Column, group: Column) -> Column:
        return F.when(F.length(group) >= rule.least_length, span)

    def locate_matches(sizes: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(sizes))
        ends = prefix_scan(
            F.zip_with(gaps, sizes, lambda gap, size: length_fn(gap) + size),
            operator.add,
        )
        spans = F.zip_with(ends, sizes, build_span)
        if (rule.group, rule.least_length) != (0, 1):
            groups = F.regexp_extract_all(text, pattern, rule.group)
            spans = F.array_compact(F.zip_with(spans, groups, null_if_too_short))
        return F.when(F.size(sizes) > 0, spans)

    return let(
        F.transform(F.regexp_extract_all(text, pattern, 0), lambda m: length_fn(m)),
        locate_matches,
    )
