from pyspark.sql import functions as F

from baobab.llm.ngram_join import similar_documents
from corpus_pipeline import STAGES, remove_exact_copies, run


def test_stages_keep_the_columns_and_pass_on_what_they_keep(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    before, docs = documents.count(), documents
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == documents.columns, name
        assert 0.5 * before < docs.count() <= before, name
        before = docs.count()
    assert docs.subtract(documents).count() == 0
    assert similar_documents(docs).where("n_links > 0").count() == 0


def test_whole_run_packs_the_kept_documents(spark, odd):
    packed = run(spark, odd)
    assert packed.select("doc_id").distinct().count() > 500
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0


def test_each_text_stays_whichever_documents_came_before(spark, odd, make_documents):
    for ids in ((1, 2, 3), (2, 3)):
        kept = remove_exact_copies(spark, make_documents([(i, "the same text") for i in ids]), odd)
        assert [r["doc_id"] for r in kept.collect()] == [ids[0]]


def test_stages_keep_columns_with_the_names_of_their_own(spark, odd):
    names = ("n_words", "hit_spans", "hit_items", "_id", "_digest", "_hash", "id", "digest", "row", "kept", "text_sha256", "score", "predicted")
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd).cache()
        for n in names:
            assert docs.where(~F.col(n).eqNullSafe(F.concat(F.lit(n), F.col("doc_id")))).count() == 0, (name, n)


def test_stages_take_an_empty_table(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, odd).count() == 0
