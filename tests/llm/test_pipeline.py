from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, odd_documents, tmp_path):
    odd_documents.write.parquet(str(tmp_path / "documents.parquet"))
    docs, sizes = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        made = stage(spark, docs, str(tmp_path))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert made.columns == odd_documents.columns
        made.write.parquet(str(tmp_path / str(i)))
        docs = spark.read.parquet(str(tmp_path / str(i)))
        sizes.append(docs.count())
    assert sizes[:3] == [6, 5, 5] and docs.columns == ["doc_id", "ids", "text"]
    texts = Counter(r.text for r in odd_documents.collect())
    assert all(r.text in texts for r in docs.collect())


def test_texts_stay_without_any_label(spark, odd_documents):
    unlabelled = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    left = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert left.columns == odd_documents.columns
    assert sorted(r.text for r in left.collect()) == sorted(
        r.text for r in odd_documents.collect() if any(c.isalpha() for c in r.text or ""))


def test_other_columns_keep_their_values(spark, odd_documents, no_documents, tmp_path):
    """Made-up columns under the names that the stages use for their own."""
    names = ["file", "row", "copy_row", "row_key", "lang_pred", "score", "document", "id", "found", "lettered", "size"]
    more = {name: F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for name in names}
    for i, rows in enumerate((odd_documents, no_documents)):
        wide = rows.withColumns(more)
        wide.write.parquet(str(tmp_path / f"{i}.parquet"))
        docs = spark.read.parquet(str(tmp_path / f"{i}.parquet"))
        for name, stage in corpus_pipeline.STAGES[:-1]:
            made = stage(spark, docs, str(tmp_path))
            assert made.columns == wide.columns, name
            made.write.parquet(str(tmp_path / f"{i}-{name}"))
            docs = spark.read.parquet(str(tmp_path / f"{i}-{name}"))
        left = docs.collect()
        assert all(r[name] == f"{name} of {'none' if r.doc_id is None else r.doc_id}" for r in left for name in names)
        assert bool(left) == (i == 0)


def test_predictions_fill_in_missing_languages(documents):
    hidden = documents.withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    left = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(documents.sparkSession, hidden, "").collect()}
    given = [(r.doc_id, r.lang) for r in documents.where("lang is not null").collect() if r.doc_id in left]
    assert all(left[i] == lang for i, lang in given if i % 5)
    filled = [left[i] == lang for i, lang in given if i % 5 == 0]
    assert sum(filled) > 0.9 * len(filled) > 50
