"""Stages on rows without a doc_id and on repeated ones."""

import tempfile

import corpus_pipeline as p
from tests.llm.test_operators import prose


def test_stages_judge_rows_without_or_with_repeated_ids(spark):
    # The credential is made up for the test.
    secret, item, copy = prose(1) + " token=Zq81kfTTw0Ls", prose(2), prose(3)
    rows = [(None, secret), (5, secret), (5, secret), (None, item), (6, item), (7, prose(4)), (None, copy), (9, copy),
            (8, copy), (8, copy), (None, prose(5)), (None, prose(5))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long").selectExpr(
        "*", "1 as row_key", "'x' as live")  # further columns pass through
    folder = tempfile.mkdtemp(prefix="stages-")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    def result(stage):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        return sorted(((r.doc_id or 0, r.text) for r in out.collect()))

    plain = [(i or 0, t) for i, t in rows]
    assert result(p.mask_secrets) == sorted((i, t.replace("Zq81kfTTw0Ls", "<SECRET>")) for i, t in plain)
    assert result(p.drop_benchmark_leaks) == sorted((i, t) for i, t in plain if t != item)
    assert result(p.drop_near_duplicates) == sorted(
        [(5, secret), (6, item), (7, prose(4)), (8, copy), (0, prose(5))])


def test_all_stages_together(spark):
    # Words and credentials made up for the test.
    folder = tempfile.mkdtemp(prefix="corpus-")
    texts = [prose(i) + (". You utter blargh. " if i % 4 == 0 else "") for i in range(80)]
    texts += [prose(500), prose(500), prose(501), None, ""]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(80)], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(501))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id for r in p.run(spark, folder).select("doc_id").distinct().collect()}
    assert kept == {i for i in range(80) if i % 4} | {80, 83}
