import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    collect_doc_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_packed
from tests.llm.test_toxicity import generate_synthetic_text


def write_corpus(spark, corpus_dir, rows, labels):
    with_conflicting_columns(make_documents(spark, rows)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_pipeline_filters_deduplicates_and_packs_documents(spark, tmp_path):
    labelled_texts = {
        doc_id: generate_synthetic_text(doc_id) for doc_id in range(100, 400)
    }
    rows_to_drop = [
        (10, generate_text(10).upper()),
        (11, generate_text(5).replace(" ", "\n")),
        (12, replace_words(generate_text(5), 1, seed=1)),
    ]
    labels = {doc_id: int(doc_id % 5 == 0) for doc_id in labelled_texts}
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*EDGE_CASE_ROWS, *rows_to_drop, *labelled_texts.items()],
        labels,
    )
    clean_rows = [
        (doc_id, text)
        for doc_id, text in labelled_texts.items()
        if doc_id % 5 and len(text.split()) >= 50
    ]
    assert_packed(
        corpus_pipeline.run(spark, corpus_dir).collect(),
        [*clean_rows, *EDGE_CASE_ROWS[3:5], EDGE_CASE_ROWS[-1]],
        1024,
    )


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        (corpus_pipeline.quality_rules, [4, 5, 5, 6, None]),
        (corpus_pipeline.toxicity, [1, 2, 3, 4, 5, 5, 6, None]),
        (corpus_pipeline.exact_dedup, [1, 3, 4, 5, None]),
        (corpus_pipeline.near_dedup, [1, 2, 3, 4, 5, 5, None]),
    ],
)
def test_filter_stage_handles_edge_case_rows_and_preserves_schema(
    spark, tmp_path, stage, kept_ids
):
    corpus_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS, {5: 0, 6: None})
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered_df = stage(spark, docs, corpus_dir)
    assert (
        collect_doc_ids(filtered_df) == kept_ids and filtered_df.dtypes == docs.dtypes
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, tmp_path, name, stage):
    corpus_dir = write_corpus(spark, tmp_path, [], {})
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result_df = stage(spark, docs, corpus_dir)
    assert result_df.count() == 0 and (
        name == "packing" or result_df.dtypes == docs.dtypes
    )
