import zlib

from pyspark.sql import functions as F

from baobab.llm.toxicity import Lexicon, features, fold, held_out, learn_lexicon, matches, score_documents


def test_look_alikes_and_digits_fold_to_letters():
    assert fold("Ｌоser") == fold("1053r") == fold("loser")
    assert fold("a-b") == " a b "


def test_matches_start_words_and_skip_exceptions():
    # Made-up words and phrases for the test.
    automaton = Lexicon({fold("grumf").strip(): 2.0}, ["grumf cake"]).automaton()
    count = lambda text: len(matches(automaton, fold(text)))
    assert [count(t) for t in ("grumf", "GRUMFS!", "xgrumf", "grumf cake", "grumf cakes", "grumf, grumf cake")] == [1, 1, 0, 0, 1, 1]
    assert features(automaton, "grumf")[1] > features(automaton, "grumf " + "word " * 50)[1] > 0


def test_held_out_documents_are_told_apart(spark, data_root):
    data = f"{data_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{data}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_documents(documents, learn_lexicon(documents, labels)).where(held_out())
    rows = scored.join(labels, "doc_id").where("toxic is not null").select("toxic", "score", "predicted").collect()
    toxic, clean = ([r for r in rows if r["toxic"] == t] for t in (1, 0))
    assert sum(r["predicted"] for r in toxic) >= 0.9 * len(toxic) and sum(r["predicted"] for r in clean) <= 0.02 * len(clean)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_held_out_is_by_checksum(spark, make_documents):
    rows = make_documents([(i, "") for i in (1, 2, 3, 40, 512)]).select("doc_id", held_out().alias("h")).collect()
    assert all(r["h"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)


def test_odd_rows_and_missing_labels(spark, odd, odd_documents, make_documents):
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    scored = score_documents(odd_documents, learn_lexicon(odd_documents, labels))
    assert scored.count() == odd_documents.count() and scored.where(F.col("score").isNull()).count() == 0
    nothing = learn_lexicon(odd_documents, labels.where("false"))
    assert score_documents(make_documents([(1, None), (2, "words")]), nothing).where("predicted = 1").count() == 0
    assert score_documents(make_documents([]), nothing).collect() == []
