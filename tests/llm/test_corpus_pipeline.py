"""All steps of the corpus pipeline over small made-up tables."""

import random

import pytest

import corpus_pipeline

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
}


@pytest.fixture
def folder(spark, tmp_path):
    def write(**tables):
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def prose(pick, n):
    return " ".join(" ".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=1)[0] * 2 + str(pick.randrange(500)) for _ in range(9)) + "."
                    for _ in range(n))


def test_copies_and_leaks_go_and_clean_documents_stay(spark, folder):
    pick = random.Random(1)
    clean = [prose(pick, 12) for _ in range(8)]
    passage, item = prose(pick, 8), f"{prose(pick, 2)} Ja nein."
    near = clean[0].split()
    near[50] = "other"
    texts = [*clean, clean[1], " ".join(near), f"{prose(pick, 10)} {passage}", f"{prose(pick, 10)} {passage}",
             f"{prose(pick, 10)} {item} {prose(pick, 10)}", "", None]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    out = corpus_pipeline.run(spark, folder(documents=rows, benchmark=[(1, item)]))
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and "rate" in out.columns
    kept = {r.doc_id: r for r in out.collect()}
    assert set(kept) == {*range(8), 10, 11, 13}
    assert all(kept[i].text == texts[i] for i in range(8))
    assert kept[10].text == texts[10] and kept[11].text == texts[11].removesuffix(f" {passage}")
    assert all(r.n_chars == len(r.text or "") for r in kept.values())


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder()).count() == 0


def test_every_stage_returns_the_columns_of_documents(spark, folder):
    path = folder()
    docs = spark.createDataFrame([(None, None, None, None, None), (1, "a", None, "x", 1), (1, "a", None, "x", 1)], SCHEMAS["documents"])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, path)
        assert out.columns == docs.columns, name
        assert out.count() >= 2, name
