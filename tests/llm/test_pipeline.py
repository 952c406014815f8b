from pyspark.sql import functions as F

import corpus_pipeline
from quotelake.llm import quality, toxicity


def test_stages_keep_clean_documents(spark, odd, documents):
    docs, counts = documents, [documents.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "test-stage")
        assert name == "token ids" or docs.columns == documents.columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    assert docs.where("n_tokens > 0").count() == counts[-1]


def test_near_duplicates_without_or_with_repeated_ids(spark, odd):
    text = "the quick brown fox jumps over the lazy dog {} times before noon".format
    rows = [(None, text("two")), (7, text("two")), (3, text("two")), (3, text("two")), (None, "a text of its own without any id"),
            (3, "another text under an id that is taken"), (None, None)]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), odd).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[2], *rows[4:]], key=str)


def test_stages_leave_further_columns_alone(spark, odd, documents):
    names = ["score", "n_words", "hit_spans", "_row", "repeated", "lang_pred", "_label", "_own"]
    wide = documents.limit(60).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        wide = corpus_pipeline.stored(stage(spark, wide, odd), "wide")
        assert wide.columns == [*documents.columns, *names]
    rows = wide.collect()
    assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    assert quality.learn_quality(wide, labels) and toxicity.learn_toxicity(wide, labels)
