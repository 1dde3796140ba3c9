import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from webloom.operators import features as FE
from webloom.plans import ctr as P
from webloom.plans import ctr_sql as S
from webloom.session import TableCuts

from oracle import assert_same_rows, duck_for, tables_dir

CASES = [
    ("token_table_dedupe", S.TOKEN_TABLE_DEDUPE, None),
    ("user_profile_dedupe", S.USER_PROFILE_DEDUPE, None),
    ("enrich_impressions", S.ENRICH_IMPRESSIONS, None),
    ("token_match_features", S.TOKEN_MATCH_FEATURES, None),
    ("query_ad_features", S.QUERY_AD_FEATURES, None),
    ("user_advertiser_features", S.USER_ADVERTISER_FEATURES, None),
    ("query_advertiser_features", S.QUERY_ADVERTISER_FEATURES, None),
    ("expand_features", S.EXPAND_FEATURES, None),
    ("feature_dictionary", S.FEATURE_DICTIONARY, None),
    ("encode_instances", S.ENCODED_WITHOUT_IDS, ["ad_id", "query_id", "user_id", "clicks", "impressions", "indices", "counts"]),
    ("valid_instances", S.VALID_WITHOUT_IDS, ["ad_id", "query_id", "user_id", "clicks", "impressions", "indices", "counts"]),
    ("labelled_examples", S.LABELLED_WITHOUT_IDS, ["ad_id", "query_id", "user_id", "label", "weight"]),
    ("training_size", S.TRAINING_SIZE, None),
    ("area_under_roc", S.AREA_UNDER_ROC, None),
    ("mean_absolute_error", S.MEAN_ABSOLUTE_ERROR, None),
    ("advertiser_ctr_report", S.ADVERTISER_CTR_REPORT, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_ctr_step_matches_sql(spark, folder, name, sql, cols):
    d = tables_dir(folder)
    assert_same_rows(getattr(P, name)(spark, d), duck_for(d), sql, cols)


def test_numbered_impressions_keeps_every_row(spark):
    d = tables_dir("odd")
    numbered = P.numbered_impressions(spark, d)
    raw = spark.read.parquet(f"{d}/ad_log.parquet")
    assert numbered.count() == raw.count() == numbered.select("instance_id").distinct().count()
    def key(row):
        return tuple((v is None, v if v is not None else 0) for v in row)

    assert sorted(numbered.drop("instance_id").collect(), key=key) == sorted(raw.collect(), key=key)


def test_pair_hits_counts_pairs(spark):
    df = spark.createDataFrame([(["a", "a", "b"], ["a", "a"]), ([], ["a"]), (["x"], [])], "t array<string>, q array<string>")
    assert [r[0] for r in df.select(FE.pair_hits(F.col("t"), F.col("q"))).collect()] == [4, 0, 0]


def test_profile_collision_counts_twice(spark):
    # made-up rows: one user whose gender and age are both 1
    prof = FE.profile_attrs(spark.createDataFrame([(5, 1, 1), (5, 1, 2), (6, None, 3)], "user_id long, gender int, age int"))
    assert dict((r["user_id"], r["attrs"]) for r in prof.collect()) == {5: ["1", "1"], 6: ["3"]}


def test_validity_and_labels(spark):
    enc = spark.createDataFrame(
        [(1, 1, 1, 1, 0, 0), (2, 1, 1, 1, 3, 2), (3, 1, 1, 1, -1, 2), (4, 1, 1, 1, 2, 5), (5, 1, 1, 1, 1, None)],
        "instance_id long, ad_id long, query_id long, user_id long, clicks long, impressions long",
    ).withColumn("indices", F.array(F.lit(1))).withColumn("counts", F.array(F.lit(1)))
    valid = FE.valid_instances(enc)
    assert [r["instance_id"] for r in valid.collect()] == [4]
    labels = sorted((r["label"], r["weight"]) for r in FE.labelled_examples(valid).collect())
    assert labels == [(0.0, 3.0), (1.0, 2.0)]


def _small_training(spark):
    rows = [(1, 3, 4, [1, 3], [1, 1]), (2, 1, 5, [2, 3], [1, 1]), (3, 1, 2, [1, 2], [2, 1])]
    return spark.createDataFrame(rows, "instance_id long, clicks long, impressions long, indices array<int>, counts array<int>")


def test_dense_numbering_across_partitions(spark):
    from webloom.operators.numbering import dense_numbering

    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(500)] + [("é",), ("Z",), ("",)], "k string")
    out = dense_numbering(keys, ["k"], "n", TableCuts(spark, "numbering-test"), start=1, partitions=7)
    got = [r["k"] for r in out.orderBy("n").collect()]
    assert got == sorted([r["k"] for r in keys.collect()], key=lambda s: s.encode())
    assert [r["n"] for r in out.orderBy("n").collect()] == list(range(1, 504))


def test_holdout_and_ranking(spark):
    d = tables_dir("sf0.001")
    report = P.ctr_holdout_scores(spark, d).first()
    assert report["train_instances"] + report["holdout_instances"] == P.training_size(spark, d).first()["instances"]
    assert 0 <= report["auc"] <= 1 and 0 <= report["mae"] <= 1
    best = P.query_ad_ranking(spark, d).collect()
    ranks = {}
    for r in sorted(best, key=lambda r: (r["query_id"], r["rank"])):
        ranks.setdefault(r["query_id"], []).append((r["rank"], -round(r["predicted_ctr"], 6), r["ad_id"]))
    assert all([x[0] for x in v] == list(range(1, len(v) + 1)) and len(v) <= 3 for v in ranks.values())
    assert all([x[1:] for x in v] == sorted(x[1:] for x in v) for v in ranks.values())


def test_prepared_data_keeps_only_dictionary_and_instances_on_disk(spark):
    prep = P.prepare(P._instances(spark, tables_dir("sf0.001")))
    assert len(prep.cuts._made) == 2 and prep.encoded.count() > 0
