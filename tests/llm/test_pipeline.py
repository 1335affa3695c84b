import pytest

import corpus_pipeline
from tests.llm import naive
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tests.support import assert_rows


def test_each_stage_applies_and_preserves_clean_documents(spark, folder):
    clean = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    passage = generate_text("passage", 55)
    rejected = [(100, None, "en"), (101, "12 34 !!", None)]
    duplicates = [(110, clean[0][1], "en"), (111, clean[1][1] + " und", "de"), clean[2]]
    overlapping = [
        (n, f"{generate_text(n, 100)} {n}{passage}{n % 10}", "en") for n in (120, 121)
    ]
    trimmed = [(n, text.replace(passage, ""), lang) for n, text, lang in overlapping]

    def make_docs_df(rows):
        return documents(spark, [(*row, None, len(row[1] or "")) for row in rows])

    docs_df = make_docs_df(clean + rejected + duplicates + overlapping)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), remaining in zip(
        filters, [duplicates + overlapping, overlapping, trimmed], strict=True
    ):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        docs_df = spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == make_docs_df([]).dtypes
        assert_rows(docs_df, make_docs_df(clean + remaining))

    token_ids = naive.encode_texts(
        "word_bpe_49k.json", [text for _, text, _ in clean + trimmed], 1
    )
    lengths_df = pack(spark, docs_df, folder).groupBy("doc_id").sum("length")
    assert_rows(
        lengths_df, [(row[0], len(ids)) for row, ids in zip(clean + trimmed, token_ids)]
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_unlabelled_edge_cases_and_empty_input(spark, folder, rows):
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    first_segments = corpus_pipeline.run(spark, folder).filter("start = 0").collect()
    packed_doc_ids = [row.doc_id for row in first_segments]
    assert bool(packed_doc_ids) == bool(rows)
    if rows:
        expected = {0: 0, 1: 0, 21: 2, 44: 1, 50: 1, 60: 0, None: 1}
        assert {doc_id: packed_doc_ids.count(doc_id) for doc_id in expected} == expected
