"""The pipeline's stages on small made-up documents."""

import corpus_pipeline
from shoplens.session import written
from tests.llm.rows import documents, prose


def test_stages_hand_on_documents(spark):
    rows = [(i, prose(i, 30 + i), "en", f"s{i % 3}") for i in range(40)]
    rows += [(100, rows[3][1].upper(), "en", "s1"), (101, "mail ada@x.example.com " + prose(99, 40), "en", None), (102, None, None, None), (103, "...", "en", "s1")]
    docs = documents(spark, rows)
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = written(stage(spark, docs, ""), "stage")
        assert out.columns == docs.columns and out.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
        docs = out
        seen.append({r.doc_id: r for r in docs.collect()})
    assert set(seen[0]) == {*range(40), 100, 101} and set(seen[1]) == {*range(40), 101}
    assert seen[2][101].text.startswith("mail <email> ") and seen[2][101].n_chars == len(seen[2][101].text)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in packed} == set(seen[3])


def test_empty_table_passes_all_stages(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, ""), "stage")
        assert docs.count() == 0
