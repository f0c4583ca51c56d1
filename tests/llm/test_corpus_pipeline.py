"""What each stage removes, on the smallest tables and a few rows added to them."""

from pyspark.sql import functions as F

import corpus_pipeline
from floe.llm.columns import read_corpus


def test_stages_keep_clean_documents_and_drop_planted_ones(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = read_corpus(spark, folder, "documents")
    item = read_corpus(spark, folder, "benchmark").orderBy("item_id").first().text
    prose = " ".join(f"word{i}" for i in range(120))
    # Made up for the test: an insult, a benchmark passage, near copies, and a clean text.
    added = [(-1, "An idiot, a clown and a moron. " + prose[::-1], "en", "t", 1), (-2, f"Before.\n{item}\nAfter.", "en", "t", 1), (-3, prose, "en", "t", 1),
             (-4, prose + " end", "en", "t", 1), (-5, " ".join(f"clean{i * i}" for i in range(90)), None, None, None)]
    docs = docs.unionByName(spark.createDataFrame(added, docs.schema))
    kept = {}
    for name, step in corpus_pipeline.STAGES[:-1]:
        after = step(spark, docs, folder).persist()
        assert after.columns == docs.columns
        kept[name] = {r.doc_id for r in after.where("doc_id < 0").collect()}
        docs = after
    assert kept == {"toxicity": {-2, -3, -4, -5}, "line_dedup": {-2, -3, -4, -5}, "similar_texts": {-2, -4, -5},
                    "decontamination": {-4, -5}}
    assert docs.count() > 700
    tokens = corpus_pipeline.tokenise(spark, docs, folder)
    assert docs.select("doc_id", F.coalesce("text", F.lit(""))).exceptAll(tokens.select("doc_id", "text")).isEmpty()
