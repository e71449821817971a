import os
import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch_dir):
    rng = random.Random(9)
    prose = lambda n: " ".join(f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('klmnrst')}{rng.choice('aeiou')}{rng.randrange(90)}" for _ in range(n))
    clean = [prose(120) for _ in range(12)]
    item = prose(30)
    texts = dict(enumerate(clean, 1)) | {
        20: clean[0] + " more",  # near copy
        21: f"{prose(40)} {item} {prose(40)}",  # benchmark item
        22: "spam eggs " * 300,
        23: None,
    }
    for i in range(2, 9):
        texts[i] = f"{texts[i]}\nSubscribe to our letter, reader {rng.randrange(10**6)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == ["doc_id", "text"]
    assert {r.doc_id: r.text for r in docs.collect()} == dict(enumerate(clean, 1))
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()) == list(range(1, 13))
