"""The corpus pipeline on small documents that the test builds. All texts and addresses are made up."""

import random

import corpus_pipeline
from repotrace.llm.common import documents


def test_pipeline_takes_clashing_columns_and_odd_rows(spark, scratch):
    rng = random.Random(8)
    prose = lambda: " ".join(rng.choice(["river", "stone", "light", "under", "house", "green"]) + str(rng.randint(0, 99))
                             for _ in range(80))
    texts = [prose() for _ in range(60)]
    texts += [texts[0], texts[1] + " end", None, "", "mail to made.up@example.org now " + prose()]
    rows = [(i, t, "en", "s", len(t or ""), "a", "b", "c", i) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                        "spans string, base string, candidates string, stays long")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")

    docs = documents(spark, scratch)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == table.columns, name
    assert {(r.spans, r.base, r.candidates) for r in docs.collect()} == {("a", "b", "c")}

    out = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert 60 not in out and 61 not in out and {0, 1, 64} <= out.keys()
    assert out[0].decoded_text == texts[0]
    assert out[64].decoded_text.startswith("mail to [EMAIL] now ")
