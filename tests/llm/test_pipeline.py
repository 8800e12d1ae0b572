"""Test each corpus pipeline stage on documents with injected data quality issues."""

import corpus_pipeline
from tellerwatch.sources.folders import materialize
from tests.llm.corpus import make_documents, generate_text


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark):
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)} | {
        60: generate_text(60, 50_000)
    }
    non_alphabetic = {100: None, 101: "", 102: "1 2 3 " * 20}
    low_quality = {110: "too short", 111: "again " * 80}
    content_farm = {
        doc_id: generate_text(doc_id, 40).replace(" ", " | ")
        for doc_id in range(120, 150)
    }
    duplicates = {
        200: clean[3].upper(),
        201: f"{clean[4]} more",
        202: f"{clean[4]} more",
    }
    texts = clean | non_alphabetic | low_quality | content_farm | duplicates
    doc_ids = [*texts, 5]
    docs_df = make_documents(
        spark,
        [texts[doc_id] for doc_id in doc_ids],
        doc_id=doc_ids,
        lang=[None if doc_id % 9 == 0 else "aa" for doc_id in doc_ids],
        source=[
            "farm" if n in content_farm else [None, *"abcde"][n % 6] for n in doc_ids
        ],
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    input_dtypes = docs_df.dtypes
    dropped_by_stage = (non_alphabetic, low_quality | content_farm, [*duplicates, 5])
    for (_, stage), dropped_ids in zip(filters, dropped_by_stage, strict=True):
        docs_df = materialize(stage(spark, docs_df, "unused"))
        for doc_id in dropped_ids:
            doc_ids.remove(doc_id)
        assert docs_df.dtypes == input_dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(doc_ids)
    assert {
        row.doc_id for row in pack(spark, docs_df, "unused").collect()
    } == clean.keys()


def test_empty_input_produces_empty_output(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
