import os

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet")
    own = ["_id", "_quality", "_language", "_text_hash", "_row", "language_found", "quality_found", "kept_id", "TEXT_HASH", "leak_id", "leak_hash"]
    rows = rows.selectExpr("*", *[f"concat('{name}', doc_id) AS `{name}`" for name in own])
    left = rows.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, folder)
        assert kept.columns == rows.columns
        rows = corpus_pipeline.stage_table(kept, "test")
        assert 0 < rows.count() <= left
        left = rows.count()
        assert rows.where(" AND ".join(f"`{name}` = concat('{name}', doc_id)" for name in own)).count() == left
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == rows.select("doc_id").distinct().count()
