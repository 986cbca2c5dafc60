"""The stages that drop documents, on small made-up rows that share ids or have none."""

import random

import corpus_pipeline


def test_stages_decide_row_by_row(spark, scratch):
    rng = random.Random(8)
    rude = ["zorkface", "blargh", "idiot"]  # made-up insults, and a known one
    text = lambda toxic: " ".join(rng.choice(rude) if toxic and k % 7 == 3 else f"w{rng.randrange(500)}" for k in range(60))
    learned = [(i, text(i % 4 == 0)) for i in range(300)]
    copied, item = text(False), text(False)
    clean = [(1000, text(False)), (None, text(False)), (1002, text(False))]
    gone = [(1000, text(True)), (None, text(True)), (1002, f"{text(False)} {item}"), (None, f"{item} {text(False)}")]
    copies = [(1001, copied), (1001, copied), (None, copied), (None, copied)]
    spark.createDataFrame(learned + clean + gone + copies, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in learned], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, stage in enumerate((corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks)):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    left = [r.text for r in docs.collect()]
    assert left.count(copied) == 1
    assert all(left.count(t) == 1 for _, t in clean)
    assert not any(t in left for _, t in gone)
