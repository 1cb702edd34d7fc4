"""Order MinHash fingerprints (Marçais et al., 2019), computed with built-in Spark functions.

Each k-mer in a text is tagged with its occurrence number, so repeats count. For each of several
random permutations, the first few tagged k-mers are selected, restored to text order, and hashed as
a tuple. Two texts match in an entry only if they contain those k-mers in the same order, so
insertions, deletions and rearrangements all reduce the fraction of matching entries.

A permutation is a hash ring read from a given starting point, and each ring has several starting
points. One sort therefore serves many permutations, each of which still samples k-mers uniformly.
All computation is row-local, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.arrays import let, lower_bound
from meterloom.llm.batches import sanitize_text
from meterloom.operators.columns import with_computed

# Patterns for splitting a text into the symbols that make up its k-mers.
WORD_SPLIT_PATTERN = r"\s+"
CHARACTER_SPLIT_PATTERN = ""

_ENTRY_DIGITS = 8
# A sort key packs a hash into its upper 32 bits and a text position into its lower 32 bits.
_POSITION_MASK = (1 << 32) - 1
_HASH_MASK = ~_POSITION_MASK


@dataclass(frozen=True)
class Settings:
    """Settings for a fingerprint of ``rings * starts`` entries, each hashing ``tuple_size`` k-mers.

    For scripts without spaces, set ``separator`` to ``CHARACTER_SPLIT_PATTERN`` and increase ``k``.
    """

    separator: str = WORD_SPLIT_PATTERN
    k: int = 2
    tuple_size: int = 2
    rings: int = 4
    starts: int = 16


def with_fingerprint(
    docs: DataFrame,
    text: Column | str = "text",
    output_col: str = "fingerprint",
    settings: Settings = Settings(),
) -> DataFrame:
    """Add the hex fingerprint of ``text`` as ``output_col``, replacing any column of that name.

    The fingerprint depends only on the text, so identical texts and duplicate rows get the same
    value. A text with fewer than ``k`` symbols is a single k-mer, and a null text is treated as
    empty. Long texts are not truncated. All rows and all other columns are preserved, regardless
    of column names or nulls.
    """
    df = docs.select(
        F.struct(docs["*"]).alias("row"), sanitize_text(text).alias("text")
    )
    df = with_computed(df, "symbols", F.split("text", settings.separator))
    df = with_computed(df, "kmers", _hash_kmers(F.col("symbols"), settings.k))
    df = with_computed(df, "sorted", _sorted_keys(F.col("kmers")))
    df = with_computed(df, "numbered", _hash_with_occurrence(F.col("sorted")))
    rings = [
        _build_hash_ring(F.col("numbered"), seed) for seed in range(settings.rings)
    ]
    entries = F.transform(
        F.array(*rings),
        lambda ring: _fingerprint_entries(ring, F.col("kmers"), settings),
    )
    fingerprint = F.lower(F.array_join(F.flatten(entries), ""))
    passthrough_cols = [
        F.col("row")[column].alias(column) for column in docs.drop(output_col).columns
    ]
    return df.select(*passthrough_cols, fingerprint.alias(output_col))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching entries in two fingerprints, from 0 to 1."""
    entry_pattern = F.lit(f".{{{_ENTRY_DIGITS}}}")
    left, right = (
        F.regexp_extract_all(fingerprint, entry_pattern, 0)
        for fingerprint in (first, second)
    )
    matches = F.zip_with(left, right, lambda x, y: x == y)
    return let(
        matches, lambda flags: F.size(F.array_remove(flags, False)) / F.size(flags)
    )


def _hash_kmers(symbols: Column, k: int) -> Column:
    positions = F.sequence(F.lit(0), F.greatest(F.size(symbols) - k, F.lit(0)))
    return F.transform(
        positions, lambda i: F.xxhash64(*[F.get(symbols, i + j) for j in range(k)])
    )


def _pack_key(hash_value: Column, position: Column) -> Column:
    # Spark sorts an array without boxing only if its elements are non-nullable.
    return F.coalesce(hash_value.bitwiseAND(_HASH_MASK).bitwiseOR(position), F.lit(0))


def _sorted_keys(kmers: Column) -> Column:
    """Return packed keys sorted by k-mer hash, then by position in the text."""
    return F.sort_array(F.transform(kmers, _pack_key))


def _hash_with_occurrence(keys: Column) -> Column:
    """Rehash each repeated k-mer with its number of previous occurrences."""

    def rehash_repeat(key: Column, index: Column) -> Column:
        kmer = key.bitwiseAND(_HASH_MASK)
        rehashed = _pack_key(
            F.xxhash64(kmer, index - lower_bound(keys, kmer)),
            key.bitwiseAND(_POSITION_MASK),
        )
        return F.when(F.get(keys, index - 1) >= kmer, rehashed).otherwise(key)

    return F.transform(keys, rehash_repeat)


def _build_hash_ring(keys: Column, seed: int) -> Column:
    def rehash(key: Column) -> Column:
        return _pack_key(
            F.xxhash64(key.bitwiseAND(_HASH_MASK).bitwiseOR(seed)),
            key.bitwiseAND(_POSITION_MASK),
        )

    return F.sort_array(F.transform(keys, rehash))


def _fingerprint_entries(ring: Column, kmers: Column, settings: Settings) -> Column:
    """For each starting point on the ring, hash the next ``tuple_size`` k-mers in text order."""

    def build_entry(start_index: Column) -> Column:
        selected_keys = [
            ring[(start_index + i) % F.size(ring)] for i in range(settings.tuple_size)
        ]
        positions = F.sort_array(
            F.array(*[key.bitwiseAND(_POSITION_MASK) for key in selected_keys])
        )
        tuple_hash = F.xxhash64(
            F.transform(positions, lambda position: kmers[position])
        )
        return F.lpad(F.hex(F.shiftrightunsigned(tuple_hash, 32)), _ENTRY_DIGITS, "0")

    starts = F.lit(
        [(i << 64) // settings.starts - (1 << 63) for i in range(settings.starts)]
    )
    return F.transform(
        F.transform(starts, lambda start: lower_bound(ring, start)), build_entry
    )
