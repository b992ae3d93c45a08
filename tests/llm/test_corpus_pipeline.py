"""The whole pipeline on a few made-up documents, some of them odd on purpose."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def test_each_decision_takes_effect(spark, scratch):
    base, shared = prose(1, 200), prose(2, 60)
    texts = {i: " ".join(prose(10 + i, 120)) for i in range(60)}
    texts |= {100: " ".join(base), 101: " ".join([*base[:99], "changed", *base[100:]]), 102: " ".join(base),
              110: " ".join(prose(3, 90) + shared), 111: " ".join(prose(4, 90) + shared),
              120: "too short", 121: None, 122: ""}
    # The rules learn from the corpus what junk is, so there must be more than one such text.
    texts |= {200 + i: " ".join(w + " ###" for w in prose(200 + i, 60)) for i in range(15)}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    kept = {}
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == docs.columns
        kept[name] = {r["doc_id"]: r["text"] for r in left.collect()}
    good = {*range(60), 100, 101, 102, 110, 111}
    assert set(kept["quality_rules"]) == good
    assert set(kept["near_duplicates"]) == set(kept["repeated_passages"]) == good - {101, 102}
    assert kept["repeated_passages"][111].split() == prose(4, 90) and kept["repeated_passages"][110] == texts[110]
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == good - {101, 102}
