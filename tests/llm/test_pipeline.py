"""The whole corpus pipeline on documents made up for the test."""

import os
import random
from collections import Counter

import corpus_pipeline
from slipwise.llm.packing import TokenIds


def test_the_pipeline_keeps_each_good_text_once_and_masks_secrets(spark, scratch):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdeéß", k=5)) for _ in range(400)]
    good = {i: rng.choices(words, k=80) for i in range(300)}
    copies = {1000 + i: [*good[i][:-1], "changed"] for i in range(10)} | {1100 + i: good[20] for i in range(30)}
    bad = {2000 + i: [f"{w.upper()}!!" for w in rng.choices(words, k=80)] for i in range(100)}
    good[50][40:40] = ["password", "=", "hunter2hunter2"]  # made up, not a real credential
    texts = {i: " ".join(own) for i, own in (good | copies | bad).items()}
    rows = [(i, text, "xx", "made up", len(text)) for i, text in texts.items()] + [(3000, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in [*range(0, 300, 2), *range(2000, 2100, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = Counter(r["doc_id"] for r in pieces)
    assert set(kept.values()) == {1}
    assert not kept.keys() & copies.keys()
    assert len(kept.keys() & good.keys()) >= 290 and len(kept.keys() & bad.keys()) <= 5
    known = TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    masked = texts[50].replace("password = hunter2hunter2", "[secret]")
    lengths = {r["doc_id"]: r["length"] for r in pieces}
    assert lengths[50] == len(known.encode([masked.encode()])[0]) + 1
    assert all(r["offset"] + r["length"] <= 2048 for r in pieces)
