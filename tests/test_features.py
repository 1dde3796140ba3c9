"""Impressions and side tables made up for these tests."""

from pyspark.sql import functions as F
from webloom.operators import features as FE

LOG = ("clicks long, impressions long, ad_id long, advertiser_id long, query_id long, keyword_id long, title_id long, "
       "description_id long, user_id long")


def click_tables(spark):
    texts = lambda rows: spark.createDataFrame(rows, "id long, tokens string")
    log = spark.createDataFrame([(1, 2, 7, 70, 1, 1, 1, 1, 5)] * 2 + [(0, 1, 8, 70, 1, 1, 1, 1, 5), (0, 1, 9, 70, 1, 1, 1, 1, 0),
                                                                      (0, 1, 9, 70, 2, None, 1, 1, 5)], LOG)
    sides = FE.side_texts({"query": texts([(1, "a|a|b"), (2, "c")]), "keyword": texts([(1, "a|x")]), "title": texts([(1, "")]),
                           "description": texts([(1, "b|b|a")])}, spark.createDataFrame([(5, 1, 1)], "user_id long, gender int, age int"))
    return log, sides


def test_features_carry_only_the_id_of_their_instance(spark):
    log, sides = click_tables(spark)
    pairs = FE.instance_feature_counts(FE.matched_impressions(FE.number_rows(log), sides))
    assert pairs.columns == ["instance_id", "family", "a", "b", "n"]
    found = {tuple(r) for r in pairs.where("b = '7' or family in ('1', '3')").drop("instance_id").distinct().collect()}
    assert found == {("1", "1", "2", 1), ("1", "2", "0", 1), ("1", "3", "4", 1), ("2", "a", "7", 2), ("2", "b", "7", 1), ("3", "1", "70", 2)}


def test_crossed_features_are_counted_by_ids_first(spark):
    log, sides = click_tables(spark)
    count = lambda family: {tuple(r) for r in FE.cross_counts(log, sides, family).collect()}
    assert count("2") == {("a", 7, 4), ("b", 7, 2), ("a", 8, 2), ("b", 8, 1)}
    assert count("3") == {("1", 70, 6)} and count("4") == {("a", 70, 6), ("b", 70, 3)}


def test_rows_are_enriched_with_lists_and_join_the_longest_last(spark):
    log, sides = click_tables(spark)
    enriched = FE.enrich_impressions(log, sides)
    row = enriched.where(F.col("ad_id") == 8).first()
    assert (row["query_tokens"], row["title_tokens"], row["description_tokens"], row["profile"]) == (["a", "a", "b"], [], ["b", "b", "a"], ["1", "1"])
    assert enriched.count() == 3 and enriched.columns[0] == "description_id"


def test_features_are_counted_by_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    monkeypatch.setattr(FE, "TASK_ROWS", 2)
    rows = spark.range(100)
    assert FE.spread(rows, 100, "id").rdd.getNumPartitions() == 50
    log, sides = click_tables(spark)
    plan = FE.cross_counts(log, sides, "2")._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
