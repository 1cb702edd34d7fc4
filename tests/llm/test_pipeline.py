"""Test the corpus pipeline stages and query behaviour on empty tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterloom import storage
from meterloom.llm import queries
from meterloom.workspace import materialize
from tests.comparison import collect_rows
from tests.llm.corpus import documents, build_edge_case_rows


@pytest.fixture(scope="module")
def empty_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        schema = pq.read_schema(Path(sample_dir, f"{name}.parquet"))
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def good_texts(spark, sample_dir):
    """Return three unrelated texts that are labelled high quality and contain no secrets."""
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    labels_df = queries.read_corpus_table(spark, sample_dir, "labels")
    high_quality_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND n_chars BETWEEN 3000 AND 9000"
    )
    secret_free_df = (
        high_quality_df.filter(~F.col("text").rlike("[=:]"))
        .groupBy("lang")
        .agg(F.min("text"))
    )
    return [text for _, text in sorted(collect_rows(secret_free_df))[:3]]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, good_texts):
    first, second, third = good_texts
    # The low-quality text and the password are synthetic test data.
    low_quality_text = third.upper().replace(" ", "!! ")
    text_with_secret = f"{third} password=not-a-real-one"
    rows = [
        *enumerate(
            [low_quality_text, first, first, f"{first} and", second, text_with_secret],
            1,
        ),
        (5, second),
    ]
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    ids_by_stage = [
        sorted(i for (i,) in collect_rows(df.select("doc_id"))) for df in results[1:]
    ]
    assert ids_by_stage[:3] == [[2, 3, 4, 5, 5, 6], [2, 5, 6], [2, 5, 6]] and set(
        ids_by_stage[3]
    ) == {2, 5, 6}
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    expected_texts = {2: first, 5: second, 6: f"{third} [SECRET]"}
    expected_rows = [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert (
        sorted(collect_rows(results[3].select("doc_id", "text", "n_chars")))
        == expected_rows
    )


def test_deletes_intermediate_outputs_once_consumed(spark, sample_dir, monkeypatch):
    input_paths, exists_by_stage = [], []

    def stage_spy(spark, docs_df, sf_dir):
        input_paths.append(Path(storage.resolve_filesystem(docs_df.inputFiles()[0])[1]))
        exists_by_stage.append([path.exists() for path in input_paths[1:]])
        return docs_df

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", stage_spy)] * 4)
    result_df = corpus_pipeline.run(spark, sample_dir)
    assert exists_by_stage == [[], [True], [False, True], [False, False, True]]
    assert [path.exists() for path in input_paths] == [True, False, False, False]
    assert (
        result_df.count()
        == queries.read_corpus_table(spark, sample_dir, "documents").count()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_retains_high_quality_texts_among_edge_cases(
    spark, sample_dir, good_texts, stage
):
    rows = [*build_edge_case_rows(), *zip([500, 501, None], good_texts)]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    output_ids = {
        i
        for (i,) in collect_rows(
            materialize(stage(spark, docs_df, sample_dir)).select("doc_id")
        )
    }
    assert {500, 501, None} <= output_ids <= {i for i, _ in rows}


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_capture_histories,
        queries.suffix_tree_scores,
        queries.byte_bpe_round_trip,
        queries.orc_token_store,
        queries.secret_spans,
        queries.top_inner_products,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert collect_rows(query(spark, empty_dir)) == []
