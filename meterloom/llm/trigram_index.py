"""An inverted trigram index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A posting consists of a
trigram, a block of 64 consecutive document ids and a bitmap of the documents containing it. Common
trigrams are therefore distributed across blocks, and intersecting postings is a bitwise AND.
Trigrams are three bytes of lowercased text, so one index supports both case-sensitive and
case-insensitive rules.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _constants as nodes

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import sanitize_text
from meterloom.operators.columns import with_computed

_BLOCK_BITS = 6
# A subpattern that matches more strings than this is not selective enough to look up.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class AllOf:
    """A conjunction (AND) of subqueries. An empty conjunction matches every text."""

    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """A disjunction (OR) of subqueries."""

    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())


def derive_query(pattern: str) -> Query:
    """Derive a Boolean trigram query satisfied by every text containing a match for ``pattern``.

    Returns ``MATCH_ALL`` if the pattern has no required trigrams, or if it contains syntax that
    Python's regex parser (used here) interprets differently from Spark's.
    """
    if re.search(
        r"\[[^\]]*(\[|&&)|\\[v0]|\(\?[a-z]*[ux]", re.sub(r"\\[^v0]", "_", pattern)
    ):
        return MATCH_ALL
    try:
        return _analyse_sequence(re._parser.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def _all_of(subqueries: Iterable[Query]) -> Query:
    operands = frozenset().union(
        *(q.parts if isinstance(q, AllOf) else [q] for q in subqueries)
    )
    return next(iter(operands)) if len(operands) == 1 else AllOf(operands)


def _any_of(subqueries: Iterable[Query]) -> Query:
    operands = frozenset().union(
        *(q.parts if isinstance(q, AnyOf) else [q] for q in subqueries)
    )
    if MATCH_ALL in operands:
        return MATCH_ALL
    return next(iter(operands)) if len(operands) == 1 else AnyOf(operands)


def _contains_any_query(strings: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _unroll_repeats(items: Iterable[tuple]) -> Iterator[tuple]:
    """Unroll repeats. Variable-length ones become a required prefix, a wildcard and a suffix."""
    for opcode, argument in items:
        if opcode not in (nodes.MAX_REPEAT, nodes.MIN_REPEAT, nodes.POSSESSIVE_REPEAT):
            yield opcode, argument
        elif argument[:2] == (0, 1):
            yield nodes.BRANCH, (None, [[], argument[2]])
        else:
            min_count, max_count, body = argument
            required = list(body) * min(min_count, 3)
            yield from (
                required
                if min_count == max_count <= 3
                else [*required, (nodes.ANY, None), *required]
            )


def _analyse_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return a node sequence's exact strings (None if unknown or too many) and trigram query."""
    exact_strings, is_exact, subqueries = {""}, True, []
    for opcode, argument in _unroll_repeats(items):
        node_strings, node_query = _analyse_node(opcode, argument)
        if (
            node_strings
            and len(exact_strings) * len(node_strings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_strings
            }
        else:
            subqueries += [_contains_any_query(exact_strings), node_query]
            exact_strings, is_exact = node_strings or {""}, False
    return exact_strings if is_exact else None, _all_of(
        [*subqueries, _contains_any_query(exact_strings)]
    )


def _analyse_node(opcode: int, argument) -> tuple[set[str] | None, Query]:
    match opcode:
        case nodes.LITERAL if argument < 0x80:
            return {chr(argument).lower()}, MATCH_ALL
        case nodes.RANGE if argument[1] < min(0x80, argument[0] + _MAX_EXACT_STRINGS):
            return {
                chr(code).lower() for code in range(argument[0], argument[1] + 1)
            }, MATCH_ALL
        case nodes.AT | nodes.ASSERT | nodes.ASSERT_NOT:
            return {""}, MATCH_ALL
        case nodes.SUBPATTERN:
            return _analyse_sequence(argument[-1])
        case nodes.IN:
            return _analyse_alternation([[member] for member in argument])
        case nodes.BRANCH:
            return _analyse_alternation(argument[1])
    return None, MATCH_ALL


def _analyse_alternation(
    branches: Iterable[Iterable[tuple]],
) -> tuple[set[str] | None, Query]:
    exact_sets, subqueries = zip(*map(_analyse_sequence, branches))
    return set().union(*exact_sets) if all(exact_sets) else None, _any_of(subqueries)


def trigrams_of(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_of, query.parts))
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build postings for every trigram: ``trigram``, ``block`` and the ``members`` bitmap.

    Save the index sorted by trigram to reuse it for later rules. If it is queried directly instead,
    Spark pushes the filter below the aggregation and builds only the requested postings. Rows with
    a null id are not indexed, and rows with the same id share a bit.
    """
    doc_id = F.col("doc_id").cast("long")
    data = F.col("data")
    doc_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(doc_id, 64).cast("int")
    )
    texts = docs.filter(doc_id.isNotNull() & (F.octet_length("text") > 0)).select(
        F.shiftright(doc_id, _BLOCK_BITS).alias("block"),
        doc_mask.alias("member"),
        F.lower(sanitize_text()).cast("binary").alias("data"),
    )
    positions = F.explode(
        F.sequence(F.lit(1), F.greatest(F.length(data) - 2, F.lit(1)))
    )
    trigram = F.substring(data, F.col("place"), 3).cast("string").alias("trigram")
    occurrences = texts.withColumn("place", positions).select(
        trigram, "block", "member"
    )
    return occurrences.groupBy("trigram", "block").agg(
        F.bit_or("member").alias("members")
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with one flag per query in ``satisfied``.

    ``queries`` must be non-empty and must not contain ``MATCH_ALL``.
    """

    def build_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.col("postings")[query], F.lit(0))
        bitwise_op = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
        return reduce(bitwise_op, map(build_bitmap, query.parts))

    filtered_index = index.filter(
        F.col("trigram").isin(sorted(set().union(*map(trigrams_of, queries))))
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members"))).alias(
        "postings"
    )
    blocks = filtered_index.groupBy("block").agg(postings)
    bit_positions = F.explode(F.sequence(F.lit(0), F.lit((1 << _BLOCK_BITS) - 1)))
    bitmaps_df = with_computed(blocks, "answers", F.array(*map(build_bitmap, queries)))
    flagged_df = bitmaps_df.withColumn("bit", bit_positions).select(
        (F.shiftleft("block", _BLOCK_BITS) + F.col("bit")).alias("doc_id"),
        F.transform("answers", lambda bitmap: F.getbit(bitmap, "bit") == 1).alias(
            "satisfied"
        ),
    )
    return flagged_df.filter(F.array_contains("satisfied", True))
