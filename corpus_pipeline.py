"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. All stages
except the last preserve the input schema, including any extra columns regardless of name. Text is
never truncated, null text is treated as empty, and empty input produces empty output. Each stage's
output is materialized to avoid recomputation.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from meterloom.llm.jaccard_join import drop_near_duplicates
from meterloom.llm.packing import assign_slots
from meterloom.llm.queries import (
    MIN_QUALITY_SCORE,
    SEQUENCE_TOKENS,
    quality_model,
    read_corpus_table,
    training_pieces,
)
from meterloom.llm.secret_scan import redact_secrets
from meterloom.workspace import materialize, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``.

    Rows are scored on text alone, so null ids and duplicate rows do not affect the result.
    """
    return docs.filter(quality_model(spark, sf_dir).score() >= MIN_QUALITY_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Identical rows count as duplicates. Rows with a null id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No rows are dropped."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, regardless of id, and assign each chunk a slot in a sequence."""
    # Earlier stages have filled the executor heaps, leaving little memory for Python workers.
    return assign_slots(
        training_pieces(docs, remembered_bytes=12 << 20), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, redact and pack the documents in ``sf_dir``.

    Returns each chunk's token ids and slot; ``packing.build_sequences`` assembles the sequences.
    A stage's intermediate output is deleted as soon as the next stage's output is materialized.
    """
    *filter_stages, pack_stage = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ExitStack() as input_stack:
        for stage in filter_stages:
            with ExitStack() as output_stack:
                scratch_dir = output_stack.enter_context(scratch_folder(spark))
                docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
                input_stack.close()
                input_stack.enter_context(output_stack.pop_all())
        return materialize(pack_stage(spark, docs, sf_dir))
