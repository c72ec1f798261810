from __future__ import annotations

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def folder(spark, tmp_path):
    """Writes made-up tables and returns their folder."""
    def write(documents):
        # Texts made up for the test: prose, junk, copies, a shared notice and a leaked test item.
        labels = [(i, int(i % 2)) for i in range(200)]
        spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        spark.createDataFrame([(1, "the secret test item has these ten plain words inside")], "item_id bigint, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)
    return write


def prose(i, n=60):
    return " ".join(f"word{(i * 7919 + j * j * 31) % 5003}" for j in range(n)) + "."


def test_each_stage_takes_out_what_it_should(spark, folder):
    rows = [(i, prose(i) if i % 2 else "#$% BUY!! " * 30, "en", "a", 1) for i in range(200)]
    rows += [(1000 + i, f"Made-up notice\n{prose(1000 + i)}", None, None, None) for i in range(12)]
    rows += [(2000, prose(1), "en", "b", 1), (2001, prose(3, 30) + " The secret test item has these ten plain words inside " + prose(5, 20), "en", "b", 1),
             (2002, None, None, None, None), (None, prose(77), None, None, None)]
    result = {row.doc_id: row for row in corpus_pipeline.run(spark, folder(rows)).collect()}
    assert {i for i in result if i is not None and i < 2002} == {i for i in range(200) if i % 2} | set(range(1000, 1012))
    assert result[1003].text == prose(1003) and result[1003].n_tokens == len(result[1003].ids)
    assert None in result


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
