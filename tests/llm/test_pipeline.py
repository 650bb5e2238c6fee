"""Test each corpus pipeline stage, and every query on empty tables."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cardflow.llm import queries, tables
from cardflow.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS


def test_each_stage_handles_its_target_document(spark, sample_rows, folder_of):
    rows = sample_rows("documents", *corpus_pipeline.DOCUMENT_COLUMNS)
    labels = sample_rows("labels", "doc_id", "quality")
    items = sample_rows("benchmark", "item_id", "text")
    high_quality_docs = [
        text.split() for doc_id, text, *_ in rows if dict(labels).get(doc_id) == 1
    ]
    unseen_texts = [
        " ".join(words[::-1][:150]) for words in high_quality_docs if len(words) > 300
    ]
    # The spam text and email address are synthetic.
    injected_docs = {
        -1: "BUY!! NOW!! CHEAP!! " * 60,
        -2: f"{unseen_texts[0]} Indeed.",
        -3: f"{unseen_texts[1]} {items[0][1]}",
        -4: f"{unseen_texts[2]} jo@mail.test",
        -5: unseen_texts[0],
    }
    rows += [*injected_docs.items(), *EDGE_CASE_ROWS]
    data_dir = folder_of(documents=rows, labels=labels, benchmark=items)

    docs_df, remaining_by_stage = tables.documents(spark, data_dir), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        conflicting_df = docs_df.withColumns(
            {column: lit(0) for column in ("predicted", "key", "row")}
        )
        docs_df = materialize(stage(spark, conflicting_df, data_dir), name)
        assert docs_df.dtypes == tables.documents(spark, data_dir).dtypes
        remaining_by_stage.append(
            {
                row.doc_id: row
                for row in docs_df.filter("doc_id BETWEEN -5 AND -1").collect()
            }
        )
    assert [max(ids) for ids in remaining_by_stage] == [-2, -3, -4, -4]
    assert [len(ids) for ids in remaining_by_stage] == [4, 3, 2, 2]
    redacted_row = remaining_by_stage[-1][-4]
    assert redacted_row.text.endswith(" <EMAIL>") and redacted_row.n_chars == len(
        redacted_row.text
    )

    mixture_df = corpus_pipeline.mix_sources(spark, docs_df, data_dir)
    tokens_by_domain = dict(mixture_df.groupBy("domain").sum("n_tokens").collect())
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(
        dict(web=0.4, books=0.25, news=0.15, science=0.2), abs=0.05
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mixture,
        queries.quality_scores,
        queries.token_counts,
        queries.personal_data_spans,
        queries.benchmark_overlap,
        queries.archived_pages,
        queries.page_texts,
        queries.similar_documents,
        queries.quality_verdicts,
        queries.passage_removals,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, folder_of, query):
    assert query(spark, folder_of()).collect() == []
