"""The corpus pipeline from documents to piece ids, over small made-up tables."""

import random

import corpus_pipeline


def test_pipeline_from_documents_to_pieces(spark, scratch):
    draw = random.Random(12)
    words = [f"{a}{b}" for a in ("sun", "moon", "star", "sky", "sea") for b in ("", "s", "light", "rise")]
    rows = [(i, " ".join(draw.choice(words) for _ in range(60)), "en", f"src{i % 3}") for i in range(200)]
    toxic = {i for i in range(0, 200, 5)}
    rows = [(i, t + " you pathetic idiot" * 3 if i in toxic else t, *r) for i, t, *r in rows]
    rows += [(1000 + i, rows[i][1], "en", "src1") for i in range(50)]  # exact copies
    rows += [(2000, None, None, None), (2001, "", "en", "src0"), (2002, "card 4111111111111111 " + rows[1][1], "de", "src2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "CAST(length(text) AS INT) AS n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.where("doc_id < 200").selectExpr("doc_id", "1 AS quality", "IF(doc_id % 5 = 0, 1, 0) AS toxic").write.parquet(
        f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns, name
    found = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in found}
    assert ids and all(r.decoded and r.n_pieces == len(r.pieces) for r in found)
    assert not ids & toxic and not ids & set(range(1000, 1050))
    assert len(ids) > 120  # of 160 clean ones, without those that the mixture leaves out
