import pytest
from pyspark.sql import functions as F
from webloom.operators import traffic as T
from webloom.plans import ctr as C
from webloom.plans import traffic as PT
from webloom.sources.weblog import counted_lines

from oracle import tables_dir


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_reports_do_not_depend_on_partitioning(spark, partitions):
    d = tables_dir("odd")
    results = []
    for n in (1, 5, 16):
        partitions(n)
        results.append(sorted(PT.traffic_batch_reports(spark, d).collect()))
    assert results[0] == results[1] == results[2]


def test_dictionary_does_not_depend_on_partitioning(spark, partitions):
    d = tables_dir("sf0.001")
    results = []
    for n in (1, 3, 11):
        partitions(n)
        results.append(sorted(C.feature_dictionary(spark, d).collect()))
    assert results[0] == results[1] == results[2]


def test_device_counts_sum_to_lines_with_an_agent(spark):
    d = tables_dir("odd")
    parsed = T.parsed_lines(counted_lines(spark, d))
    devices = sum(r["pv"] for r in T.pv_by_device(parsed).collect())
    assert devices == parsed.where(F.col("agent").isNotNull()).count()
    total = T.pv_total(counted_lines(spark, d)).first()["pv"]
    assert sum(r["pv"] for r in T.pv_by_ip(parsed).collect()) == total


def test_example_weights_sum_to_impressions(spark):
    d = tables_dir("odd")
    prep = C.prepare(C._instances(spark, d))
    from webloom.operators import features as FE

    ex = FE.labelled_examples(prep.valid).agg(F.sum("weight").alias("w"),
                                              F.sum(F.when(F.col("label") > 0.5, F.col("weight"))).alias("p")).first()
    size = FE.training_size(prep.valid).first()
    assert ex["w"] == size["examples"] and ex["p"] == size["positives"]
