"""A self-join of documents by the Jaccard similarity of their word shingles.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Texts whose MinHash signatures match in
any band are candidates. Their signatures are compared incrementally, and a pair is pruned once the
posterior probability that it reaches the threshold falls below a tolerance. The remaining pairs are
verified exactly.

Exact duplicates are collapsed first by an aggregation. Large groups of near duplicates also avoid
pairwise comparison: Jaccard distance obeys the triangle inequality, so texts verified to be close
enough to the same pivot form a clique, called a *core*. The rest of a large bucket is split into
blocks, and each pair of blocks is a *tile*, an independent unit of work of bounded size. Pairs are
enumerated only inside tasks: a tile emits one row per text. Each pair is processed once, in its
first matching band.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.batches import (
    binary_array,
    slice_by_size,
    select_id_and_text,
    sizes_to_offsets,
    concat_ranges,
    raw_bytes,
    run_offsets,
    iter_text_blocks,
    rebatch_by_key,
    sanitize_text,
)
from meterloom.llm.sharing import broadcast_if_small
from meterloom.llm.shingles import exact_jaccard, minhash, shingle_sets
from meterloom.llm.words import combine_hashes
from meterloom.operators.graphs import connected_components
from meterloom.operators.skew import prepare_for_skew_join, with_group_aggregates
from meterloom.workspace import materialize, scratch_folder

_PAIRS_PER_BATCH = 1 << 18
_DOC_KEY_COLUMNS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class Settings:
    """Similarity and partitioning settings for the join.

    With the defaults, banding has a false negative rate of 3e-6 at exactly the threshold and 7e-9
    at a similarity of 0.85. Pruning loses far fewer pairs. Core detection runs on buckets of more
    than ``crowd`` texts; that setting and the block sizes only affect how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_values: int = 5
    values_per_step: int = 32
    tolerance: float = 1e-8
    crowd: float = 64
    block_texts: int = 1024
    block_shingles: int = 1_000_000

    @property
    def values(self) -> int:
        return self.bands * self.band_values


def probability_above_threshold(
    matches: int, num_compared: int, threshold: float
) -> float:
    """Return the posterior probability that the similarity is at least ``threshold``.

    With a uniform prior, the posterior is a beta distribution whose upper tail is this binomial sum.
    """
    trials = num_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def compute_min_matches(settings: Settings) -> dict[int, int]:
    """Map the number of values compared so far to the minimum matches needed to avoid pruning."""
    steps = [
        *range(settings.values_per_step, settings.values, settings.values_per_step)
    ]
    return {
        num_compared: sum(
            probability_above_threshold(matches, num_compared, settings.threshold)
            < settings.tolerance
            for matches in range(num_compared)
        )
        for num_compared in [*steps, settings.values]
    }


def find_similarity_classes(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``n_links`` and ``copy_of``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact
    duplicates. ``class_id`` is the minimum id in the connected component, and ``copy_of`` is the
    minimum id with the same shingles. Null, empty and blank texts are duplicates of each other.
    Rows with a null id are excluded. Rows that share an id count as one document, using the text
    with the smallest hash. Long texts are compared in full, other columns are ignored, and empty
    input returns no rows.
    """
    return _assign_classes(docs, settings).select(
        "doc_id", "class_id", "n_links", "copy_of"
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep one row per class, with the minimum ``doc_id``, plus all rows with a null id.

    All columns are preserved, regardless of their names.
    """
    classes = _assign_classes(docs, settings)
    duplicates = classes.filter("doc_id != class_id OR n_rows > 1")
    duplicate_keys = duplicates.select(
        "doc_id", F.expr("doc_id = class_id AS leads"), "text_hash"
    )
    rows = docs.select("doc_id", F.struct(docs["*"]).alias("row"))
    unaffected = rows.join(broadcast_if_small(duplicate_keys), "doc_id", "left_anti")
    canonical_keys = duplicate_keys.filter("leads")
    if canonical_keys.isEmpty():
        return unaffected.select("row.*")
    hashed = rows.withColumn("text_hash", F.xxhash64(sanitize_text("row.text")))
    canonical_rows = hashed.join(
        broadcast_if_small(canonical_keys), ["doc_id", "text_hash"], "left_semi"
    )
    return unaffected.select("row.*").union(
        canonical_rows.dropDuplicates(["doc_id"]).select("row.*")
    )


def find_similar_pairs(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return similar pairs of distinct texts as ``doc_id``, a greater ``other_id`` and ``jaccard``.

    Each text is identified by its ``copy_of``. The output has one row per pair, so prefer
    ``find_similarity_classes`` for large groups of near duplicates.
    """
    with scratch_folder(docs.sparkSession) as scratch:
        *_, candidates = _find_candidates(
            docs, replace(settings, crowd=math.inf), scratch
        )
        links = _verify_candidates(candidates, settings, with_partners=True)
        pair_ids = F.array("doc_id", "partners")
        pairs = links.select(
            "doc_id", F.inline(F.arrays_zip("partners", "jaccard"))
        ).select(
            F.array_min(pair_ids).alias("doc_id"),
            F.array_max(pair_ids).alias("other_id"),
            "jaccard",
        )
        return materialize(pairs)


def _assign_classes(docs: DataFrame, settings: Settings) -> DataFrame:
    with scratch_folder(docs.sparkSession) as scratch:
        members, cores, candidates = _find_candidates(docs, settings, scratch)
        aggregates = {"size": (F.sum, "copies"), "least": (F.min, "doc_id")}
        core_members = with_group_aggregates(
            cores, ["core"], spread_by="doc_id", **aggregates
        )
        core_links = core_members.selectExpr(
            "doc_id", "size - copies AS linked", "least"
        )
        links = materialize(
            _verify_candidates(candidates, settings).unionByName(core_links), scratch
        )
        edges = links.filter("doc_id != least").selectExpr(
            "doc_id AS node", "least AS peer"
        )
        components = connected_components(edges, scratch).withColumnRenamed(
            "node", "copy_of"
        )
        link_counts = links.groupBy(links.doc_id.alias("copy_of")).agg(
            F.sum("linked").alias("linked")
        )
        per_text = prepare_for_skew_join(
            link_counts.join(components, "copy_of", "left")
        )
        classes = members.join(per_text, "copy_of", "left").select(
            "doc_id",
            F.coalesce("component", "copy_of").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
            "copy_of",
            "n_rows",
            "text_hash",
        )
        return materialize(classes)


def _find_candidates(
    docs: DataFrame, settings: Settings, scratch: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the documents with their ``copy_of``, the core members, and the tile rows to verify."""
    texts = select_id_and_text(docs).filter(F.isnotnull("doc_id"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketch = F.min(F.struct("text_hash", "digest", "shingles", "signature")).alias(
        "sketch"
    )
    by_id = (
        _compute_signatures(texts, settings)
        .groupBy("doc_id")
        .agg(sketch, F.count("*").alias("n_rows"))
    )
    sketches = materialize(by_id.select("doc_id", "n_rows", "sketch.*"), scratch)
    distinct = sketches.groupBy("digest").agg(
        F.min(F.struct("doc_id", "text_hash", "shingles", "signature")).alias("first"),
        F.count("*").alias("copies"),
    )
    distinct = materialize(distinct.select("digest", "copies", "first.*"), scratch)
    members = sketches.select("digest", "doc_id", "n_rows", "text_hash").join(
        distinct.select("digest", F.col("doc_id").alias("copy_of"), "copies"), "digest"
    )
    collisions = materialize(_find_bucket_collisions(distinct, settings), scratch)
    cores = _find_cores(collisions, distinct, texts, settings, scratch)
    tiles = _assign_tiles(
        collisions.join(cores.drop("copies"), "doc_id", "left"), distinct, settings
    )
    return (
        members,
        cores,
        _with_texts(materialize(_prune(tiles, settings), scratch), texts),
    )


def _with_texts(tiles: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each tile row to its text, deduplicating corpus rows to avoid join fan-out."""
    doc_keys = tiles.select(*_DOC_KEY_COLUMNS).distinct()
    matched_texts = texts.join(
        broadcast_if_small(doc_keys), _DOC_KEY_COLUMNS, "left_semi"
    )
    return tiles.join(
        prepare_for_skew_join(matched_texts.dropDuplicates(_DOC_KEY_COLUMNS)),
        _DOC_KEY_COLUMNS,
    )


def _compute_signatures(texts: DataFrame, settings: Settings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            offsets, shingles = shingle_sets(block["text"], settings.shingle_words)
            signatures = minhash(offsets, shingles, settings.values).ravel()
            signature_offsets = np.arange(len(offsets)) * settings.values
            digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "text_hash": block["text_hash"],
                    "digest": list(digests),
                    "shingles": np.diff(offsets),
                    "signature": binary_array(signature_offsets, signatures),
                }
            )

    schema = (
        "doc_id long, text_hash long, digest binary, shingles long, signature binary"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _find_bucket_collisions(distinct: DataFrame, settings: Settings) -> DataFrame:
    """Return each text's ``band``, ``bucket`` and bucket ``size``, excluding singleton buckets."""
    band_bytes = 2 * settings.band_values
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    banded = distinct.withColumn(
        "band", F.explode(F.lit(list(range(settings.bands))))
    ).select(
        "doc_id", "shingles", "band", F.xxhash64("band", band_values).alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return banded.join(prepare_for_skew_join(shared_buckets), "bucket")


def _block_count(settings: Settings) -> Column:
    """Return an aggregate expression for the fractional number of blocks a group of texts fills."""
    by_shingles = F.sum("shingles") / settings.block_shingles
    return F.greatest(F.count("*") / settings.block_texts, by_shingles)


def _find_cores(
    collisions: DataFrame,
    distinct: DataFrame,
    texts: DataFrame,
    settings: Settings,
    scratch: str,
) -> DataFrame:
    """Return ``core`` and ``copies`` for each text within half the maximum distance of its pivot.

    A text's pivot is the most central text it shares a large bucket with, where centrality is the
    total size of a text's large buckets. Each text is compared only with its pivot.
    """
    large_buckets = collisions.filter(F.col("size") > settings.crowd)
    centrality = large_buckets.groupBy("doc_id").agg(F.sum("size").alias("company"))
    bucket_pivots = with_group_aggregates(
        large_buckets.join(centrality, "doc_id"),
        ["bucket"],
        spread_by="doc_id",
        best=(F.max, F.struct("company", "doc_id")),
    )
    pivots = bucket_pivots.groupBy("doc_id").agg(F.max("best").doc_id.alias("core"))
    candidates = materialize(
        pivots.join(distinct.drop("signature", "digest"), "doc_id"), scratch
    )
    block_counts = candidates.groupBy("core").agg(
        F.ceil(_block_count(settings)).alias("blocks")
    )

    # Only pivot rows have nonzero ``copies``, so only texts close to a pivot are reported as linked.
    candidate_rows = candidates.join(
        prepare_for_skew_join(block_counts), "core"
    ).selectExpr(
        *_DOC_KEY_COLUMNS,
        "core",
        "pmod(xxhash64(doc_id), blocks) AS block",
        "1 AS seat",
    )
    pivot_rows = block_counts.join(
        distinct, F.col("core") == F.col("doc_id")
    ).selectExpr(
        *_DOC_KEY_COLUMNS,
        "core",
        "explode(sequence(0, blocks - 1)) AS block",
        "0 AS seat",
    )
    tiles = candidate_rows.unionByName(pivot_rows).withColumns(
        {
            "tile": F.xxhash64("core", "block"),
            "copies": (1 - F.col("seat")).cast("long"),
            "partner_seats": F.array_repeat(F.lit(0), "seat"),
        }
    )
    core_settings = replace(
        settings, threshold=math.nextafter((1 + settings.threshold) / 2, 1)
    )
    verified = _verify_candidates(
        _with_texts(materialize(tiles, scratch), texts), core_settings
    )
    cores = candidates.join(verified, "doc_id", "left_semi").select(
        "doc_id", "core", "copies"
    )
    return materialize(cores, scratch)


def _assign_tiles(
    collisions: DataFrame, distinct: DataFrame, settings: Settings
) -> DataFrame:
    """Assign each bucket's texts to tiles and attach their signatures.

    The blocks of a bucket's largest core are numbered after the mixed blocks, which hold all other
    texts, and are paired only with those. ``side`` is 0 in a tile that compares a block with
    itself, and 1 or 2 otherwise.
    """
    load, main_core = F.col("load"), F.col("main")
    core_loads = collisions.groupBy("bucket", "core").agg(
        _block_count(settings).alias("load")
    )
    buckets = core_loads.groupBy("bucket").agg(
        F.max(F.when(F.isnotnull("core"), F.struct(load, "core"))).alias("main"),
        F.sum(load).alias("load"),
    )
    n_mixed = F.ceil(load - F.zeroifnull(main_core.load))
    n_core = F.ceil(F.zeroifnull(main_core.load))
    in_main_core = F.col("core") == main_core.core
    row_hash = F.xxhash64("doc_id", "band")
    block = F.when(in_main_core, n_mixed + F.pmod(row_hash, n_core)).otherwise(
        F.pmod(row_hash, n_mixed)
    )
    n_tiles = F.when(in_main_core, n_mixed).otherwise(n_mixed + n_core)
    other_block = F.col("other")
    return (
        collisions.join(prepare_for_skew_join(buckets.filter(n_mixed > 0)), "bucket")
        .join(distinct.select(*_DOC_KEY_COLUMNS, "copies", "signature"), "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least(block, other_block), F.greatest(block, other_block)
            ),
        )
        .withColumn(
            "side",
            F.when(block == other_block, 0).when(block < other_block, 1).otherwise(2),
        )
        .select(
            "tile", "side", *_DOC_KEY_COLUMNS, "copies", "core", "band", "signature"
        )
    )


def _prune(tiles: DataFrame, settings: Settings) -> DataFrame:
    """Return the texts in pairs that pass pruning, with their index within the tile as ``seat``.

    Each pair is listed once, in the ``partner_seats`` of one of its texts.
    """
    min_matches = compute_min_matches(settings)

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            tile, side, band = (
                batch[name].to_numpy() for name in ("tile", "side", "band")
            )
            signatures = (
                raw_bytes(batch["signature"])[1].view(np.uint16).reshape(len(tile), -1)
            )
            rows = np.arange(len(tile))
            tile_offsets = run_offsets(tile)
            side_offsets = run_offsets(tile, side)
            local_indices = np.int32(
                rows - np.repeat(tile_offsets[:-1], np.diff(tile_offsets))
            )
            starts = np.where(
                side == 0, rows + 1, np.repeat(side_offsets[1:], np.diff(side_offsets))
            )
            counts = np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - starts
            band_keys = _band_keys(signatures, settings)
            cores = batch["core"].dictionary_encode().indices.fill_null(-1).to_numpy()

            n_partners = np.zeros_like(rows)
            is_partner = np.zeros(len(rows), bool)
            partners = []
            for chunk in slice_by_size(sizes_to_offsets(counts), _PAIRS_PER_BATCH):
                left = np.repeat(rows[chunk], counts[chunk])
                right = concat_ranges(starts[chunk], counts[chunk])
                needs_check = (cores[left] != cores[right]) | (cores[left] < 0)
                pairs = _filter_first_band_pairs(
                    band_keys, band, left[needs_check], right[needs_check]
                )
                left, right = prune_candidate_pairs(signatures, min_matches, *pairs)
                n_partners += np.bincount(left, minlength=len(rows))
                is_partner[right] = True
                partners.append(local_indices[right])
            partner_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(n_partners), np.concatenate(partners)
            )
            output = batch.select(["tile", "doc_id", "text_hash", "copies"])
            output = output.append_column("seat", pa.array(local_indices))
            yield output.append_column("partner_seats", partner_lists).filter(
                is_partner | (n_partners > 0)
            )

    base_schema = "tile long, doc_id long, text_hash long, copies long"
    by_tile = tiles.repartition("tile").sortWithinPartitions("tile", "side", "doc_id")
    return by_tile.mapInArrow(
        prune_batches, f"{base_schema}, seat int, partner_seats array<int>"
    )


def _band_keys(signatures: np.ndarray, settings: Settings) -> np.ndarray:
    """Return a matrix of hashes with one row per band and one column per text."""
    keys = np.zeros((settings.bands, len(signatures)), np.uint64)
    for offset in range(settings.band_values):
        keys = combine_hashes(keys, signatures[:, offset :: settings.band_values].T)
    return np.ascontiguousarray(keys)


def _filter_first_band_pairs(
    band_keys: np.ndarray, band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that also match in a band earlier than their tile's band."""
    for band_index, keys in enumerate(band_keys[: band[left].max(initial=0)]):
        mask = (keys[left] != keys[right]) | (band[left] <= band_index)
        left, right = left[mask], right[mask]
    return left, right


def prune_candidate_pairs(
    signatures: np.ndarray,
    min_matches: dict[int, int],
    left: np.ndarray,
    right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signature pairs incrementally, dropping those that fall below ``min_matches``."""
    matches = np.zeros(len(left), np.int64)
    for start, end in pairwise([0, *min_matches]):
        values = signatures[:, start:end]
        matches += np.count_nonzero(values[left] == values[right], axis=1)
        mask = matches >= min_matches[end]
        left = left[mask]
        right = right[mask]
        matches = matches[mask]
    return left, right


def _verify_candidates(
    candidates: DataFrame, settings: Settings, with_partners: bool = False
) -> DataFrame:
    """Verify pairs by exact Jaccard similarity and return one row per linked text in each tile.

    ``linked`` counts the neighboring documents, and ``least`` is the minimum id in the text's
    connected component within the tile.
    """

    def verify_tile(
        tile: pa.RecordBatch, offsets: np.ndarray, shingles: np.ndarray
    ) -> dict:
        doc_ids, copies, local_indices = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "seat")
        )
        partner_lists = tile["partner_seats"]
        left = np.repeat(np.arange(len(local_indices)), np.diff(partner_lists.offsets))
        right = np.searchsorted(local_indices, partner_lists.flatten().to_numpy())
        jaccard = exact_jaccard(offsets, shingles, left, right)
        is_similar = jaccard >= settings.threshold
        left, right = left[is_similar], right[is_similar]
        link_counts = np.zeros_like(copies)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        min_ids = _propagate_min_ids(doc_ids, left, right)
        columns = {"doc_id": doc_ids, "linked": link_counts, "least": min_ids}
        if with_partners:
            partner_offsets = np.searchsorted(left, np.arange(len(local_indices) + 1))
            columns["partners"] = pa.ListArray.from_arrays(
                partner_offsets, doc_ids[right]
            )
            columns["jaccard"] = pa.ListArray.from_arrays(
                partner_offsets, jaccard[is_similar]
            )
        return columns

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(iter_text_blocks(batches), "tile"):
            offsets, shingles = shingle_sets(batch["text"], settings.shingle_words)
            results = []
            for start, end in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
                bounds = offsets[start : end + 1]
                columns = verify_tile(
                    batch[start:end],
                    bounds - bounds[0],
                    shingles[bounds[0] : bounds[-1]],
                )
                results.append(pa.record_batch(columns))
            yield pa.concat_batches(results)

    schema = "doc_id long, linked long, least long"
    schema += ", partners array<long>, jaccard array<double>" if with_partners else ""
    by_tile = candidates.repartition("tile").sortWithinPartitions("tile", "seat")
    return by_tile.mapInArrow(verify_batches, schema).filter("linked > 0")


def _propagate_min_ids(
    doc_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label connected components by propagating the minimum id along edges until convergence."""
    min_ids = doc_ids.copy()
    while (min_ids[left] != min_ids[right]).any():
        np.minimum.at(min_ids, left, min_ids[right])
        np.minimum.at(min_ids, right, min_ids[left])
    return min_ids
