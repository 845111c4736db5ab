"""The stages from raw documents to packed sequences, one behind the other."""

import os

import pytest

import corpus_pipeline

EXTRA = ("_id", "_hash", "_rows", "_starts", "secrets", "score", "n_words", "n_removed", "helper", "others", "a.b")
PASSAGE = "every harbour keeps a ledger of the tides that came in before the lamps were lit"


@pytest.fixture()
def folder(spark, scratch):
    """Made-up documents, among them insults, near copies, a shared passage and a password."""
    plain = [f"{name} wrote about {thing} and nothing else in the whole long letter number {i}"
             for i, (name, thing) in enumerate((n, t) for n in ("anna", "bela", "carl", "dora") for t in ("ships", "bread", "rain", "maps", "salt"))]
    texts = [*plain, *(f"you are a gormwit and letter {i} says so" for i in range(20)), None, "",
             PASSAGE, "first words " + PASSAGE + " last words", plain[0] + " again", "password=hunter22 is not safe"]
    rows = [(i, text, *(f"{name} {i}" for name in EXTRA)) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, " + ", ".join(f"`{name}` string" for name in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(20 <= i < 40)) for i in range(len(rows))], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_all_columns_and_apply_their_decisions(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, texts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        rows = docs.collect()
        assert all(tuple(row)[2:] == tuple(f"{extra} {row.doc_id}" for extra in EXTRA) for row in rows)
        texts[name] = {row.doc_id: row.text for row in rows}
    assert set(texts["toxicity"]) == {*range(20), *range(40, 46)}
    assert set(texts["near_copies"]) == set(texts["toxicity"]) - {44}
    assert texts["repeated_passages"][43].split() == ["first", "words", "last", "words"]
    assert texts["secrets"][45] == "[secret] is not safe"


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_all_stages_run_on_an_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.run(spark, folder).agg({"doc_id": "count"}).first()[0] == 25
