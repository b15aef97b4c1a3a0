import random

import corpus_pipeline


def test_each_stage_acts_on_what_the_one_before_kept(spark, scratch):
    pick = random.Random(9)

    def text(length=120):
        return " ".join(f"w{pick.randrange(10**7)}" for _ in range(length))

    passage = text(30)
    clean = {i: text() for i in range(40)}
    rows = [(i, t) for i, t in clean.items()]
    rows += [(100, clean[0]), (101, clean[1] + " end")]  # copies
    rows += [(102, "too short"), (103, "again and again " * 40), (104, None), (105, "")]
    rows += [(106, f"{text()} {passage} {text()}")]
    rows += [(107, f"{text()} write to someone@example.org {text()}")]  # invented address
    docs = spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    stages = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        assert kept.columns == docs.columns
        stages[name] = {r.doc_id: r.text for r in kept.collect()}
    good = {*clean, 106, 107}
    assert set(stages["quality"]) == good | {100, 101}
    assert set(stages["near_duplicates"]) == good
    assert set(stages["decontamination"]) == good - {106}
    masked = stages["personal_data"]
    assert "someone@example.org" not in masked[107] and "<EMAIL>" in masked[107]
    assert all(masked[i] == t for i, t in clean.items())

    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == good - {106}
