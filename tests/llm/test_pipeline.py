from collections import Counter

import pytest
from helpers import corpus, documents

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_the_columns_and_pack_what_is_left(spark, tmp_path):
    docs = documents(spark, [*corpus(10, 150), "mail ann@mail.example.com " + " ".join(f"word{i}" for i in range(40))])  # made up
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs.select("doc_id", (docs["doc_id"] % 3 != 0).cast("int").alias("quality")).write.parquet(str(tmp_path / "labels.parquet"))
    found = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, str(tmp_path))
        assert found.columns == docs.columns, name
        found = spark.createDataFrame(found.collect(), docs.schema)
    assert not found.where("text like '%@%'").count() and found.count()
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {r["doc_id"] for r in found.collect()}
    fill = Counter()
    for r in packed:
        fill[r["sequence_id"]] += r["length"]
    assert max(fill.values()) <= 1024
