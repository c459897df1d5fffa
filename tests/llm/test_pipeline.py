"""Each stage of the corpus pipeline on made-up documents, with missing ids, repeated rows and ids, and none."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "Invented for this test: eleven brass kettles hummed under the observatory while the tide clock ran backwards."


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(3)
    text = lambda: " ".join("".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(60))
    rows = [(i, text() + (" nasty slur" if i % 10 == 0 else ""), "en", f"src{i % 3}", 400) for i in range(100)]
    rows += [(200, rows[1][1], "en", "src1", 400), (201, text() + " " + PASSAGE, "en", "src1", 400)]
    rows += [(None, text(), None, None, None), (None, text(), "en", "src0", 1), (7, text(), "en", "src1", 1)]
    rows += [rows[2], rows[2], (300, None, "en", "src0", 0), (301, "", None, "src0", 0), (302, "123 456", "en", "src0", 7)]
    return spark.createDataFrame(rows, SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.select("doc_id", "text").collect()), key=str)


def test_language_rejects_texts_without_letters(spark, docs, base_dir):
    kept = corpus_pipeline.keep_known_languages(spark, docs, base_dir)
    assert kept.columns == docs.columns and _rows(kept) == _rows(docs.where("text rlike '[a-z]'"))


def test_toxic_documents_go_and_others_stay(spark, docs, base_dir):
    assert _rows(corpus_pipeline.drop_toxic(spark, docs, base_dir)) == _rows(docs.where("text is null or text not like '%nasty%'"))


def test_one_document_of_each_group_stays(spark, docs, base_dir):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.where("text rlike '[a-z]'"), base_dir)
    # Document 200 copies document 1, and document 2 is there three times; 7 and NULL each name two texts.
    assert kept.columns == docs.columns and _rows(kept) == _rows(docs.where("text rlike '[a-z]' and coalesce(doc_id, 0) != 200").distinct())


def test_documents_with_benchmark_passages_go(spark, docs, base_dir):
    assert _rows(corpus_pipeline.drop_benchmark_passages(spark, docs, base_dir)) == _rows(docs.where("doc_id is null or doc_id != 201"))


def test_mixing_uses_only_given_rows(spark, docs, base_dir):
    mixed = corpus_pipeline.mix_sources(spark, docs, base_dir)
    assert mixed.columns == [*docs.columns, "domain", "epoch"]
    assert mixed.count() > 0 and mixed.select(*docs.columns).exceptAll(docs.crossJoin(spark.range(4)).drop("id")).count() == 0
    # Each use of a row is one row.
    copies = docs.groupBy("doc_id", "text").count().withColumnRenamed("count", "n")
    uses = mixed.groupBy("doc_id", "text", "epoch").count().alias("u").join(copies.alias("c"), F.expr("u.doc_id <=> c.doc_id and u.text <=> c.text"))
    assert uses.where("count != n").count() == 0


def test_documents_may_have_columns_named_like_results(spark, docs, base_dir):
    named = docs.withColumns({c: F.lit("own") for c in ("doc", "score", "lang_pred", "edits", "row", "tokens", "domain", "epoch")})
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, named, base_dir)
        assert sorted(kept.columns) == sorted(named.columns), name
        assert kept.count() == stage(spark, docs, base_dir).count() > 0, name


def test_empty_documents_give_empty_results(spark, docs, base_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), base_dir).count() == 0
