"""Corpus queries that run on a directory of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). Vocabularies are read from ``$TOKENIZER_DIR``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm import (
    byte_bpe,
    capture_index,
    jaccard_join,
    packing,
    quality,
    secret_scan,
    suffix_tree,
    token_orc,
    top_k,
    warc,
)
from meterloom.llm.batches import configure_arrow_batch_size
from meterloom.llm.tokenizing import JsonTokenizer, read_vocabulary
from meterloom.storage import literal_path
from meterloom.workspace import new_path

SEQUENCE_TOKENS = 1024
MIN_QUALITY_SCORE = 0.7


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its inferred schema and configure small Arrow batches."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``crc32(doc_id) % num_folds`` equals ``fold``. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def archived_capture_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back, and index the captures by URL and time.

    The table has no crawl timestamps, so the archive time is used as the capture time.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    now = F.lit(datetime.now(UTC))
    manifest = warc.write_archives(pages, new_path(spark, "archives"), captured_at=now)
    return capture_index.build_capture_index(warc.read_captures(manifest)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "position",
        "capture_number",
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a suffix tree on an 80% training split and return each document's log10 probability."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 5)
    model = suffix_tree.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    scored = suffix_tree.score(model, docs).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its IDs and decoded text."""
    codec = byte_bpe.ByteBpe(
        byte_bpe.parse_ranks(read_vocabulary("byte_bpe_50k.tiktoken"))
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.encode_documents(docs, codec, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_pieces(docs: DataFrame, remembered_bytes: int | None = None) -> DataFrame:
    """Tokenize ``docs`` with byte-level BPE into checksummed pieces that each fit a sequence."""
    definition = read_vocabulary("byte_bpe_50k.json")
    tokenizer = JsonTokenizer(definition, remembered_bytes=remembered_bytes)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer, end_id=2, capacity=SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a training sequence using best-fit bin packing."""
    pieces = training_pieces(read_corpus_table(spark, data_dir, "documents"))
    return packing.assign_slots(pieces.drop("ids"), SEQUENCE_TOKENS)


def orc_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token IDs to ORC and read back each document's start offset, length and checksum."""
    tokenizer = JsonTokenizer(read_vocabulary("word_bpe_49k.json"))
    output_dir = new_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_orc.write_tokens(docs, tokenizer, end_id=1, folder=output_dir)
    return token_orc.checksum_ids(token_orc.read_tokens(spark, output_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a word 5-gram Jaccard threshold of 0.8."""
    return jaccard_join.find_similarity_classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and digest."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(texts, ",")

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for each ``vec_id`` divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize("embedding", 256).alias("vector")
    )
    return top_k.top_k_inner_products(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.Model:
    """Train the quality classifier on the labelled documents, holding out one of four folds."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_in_fold(2, 4))
    return quality.fit(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's high-quality probability and whether it meets the threshold."""
    score = quality_model(spark, data_dir).score().alias("score")
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", _in_fold(2, 4).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )
