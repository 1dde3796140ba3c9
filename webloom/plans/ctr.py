"""Click-through jobs over the stored ad log and its five side tables.

Pipeline: number the ad-log rows -> enrich with the side tables (inner joins) -> expand into feature
keys -> number the dictionary (before any validity filter) -> encode instances -> keep valid ones ->
train -> score -> evaluate on the training rows -> save model weights and dictionary.
"""

from __future__ import annotations

import datetime
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webloom.operators import encoding as EN
from webloom.operators import features as FE
from webloom.operators import logistic as LR
from webloom.operators.quasi_newton import train_quasi_newton
from webloom.session import TableCuts, scratch_dir
from webloom.sources.adlog import TOKEN_TABLES, ClickTables, ad_log, stored_click_tables, token_table, user_profiles

ALGORITHMS = ("SGD", "LBFGS")


@dataclass
class Prepared:
    cuts: TableCuts
    dictionary: DataFrame
    encoded: DataFrame
    dictionary_size: int

    @property
    def valid(self) -> DataFrame:
        return FE.valid_instances(self.encoded)


def _sides(tables: ClickTables) -> dict[str, DataFrame]:
    """The deduped side tables, stored so that joins with them can split hot keys."""
    cuts = TableCuts(tables.log.sparkSession, "sides")
    return {name: cuts.cut(side) for name, side in FE.side_texts(tables.tokens, tables.profiles).items()}


def numbered_instances(tables: ClickTables) -> DataFrame:
    """Impressions matched with their side tables, with ids that hold within one read."""
    return FE.matched_impressions(FE.number_rows(tables.log), _sides(tables))


def _instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numbered_instances(stored_click_tables(spark, tables_dir))


def _feature_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of all matched impressions; those of one ad are met by one task, which merges equal keys."""
    tables = stored_click_tables(spark, tables_dir)
    return FE.instance_feature_counts(FE.spread(numbered_instances(tables), tables.log.count(), "ad_id"))


def prepare(instances: DataFrame, name: str = "ctr") -> Prepared:
    """Number the features of matched impressions and encode these as sparse instances."""
    passing = TableCuts(instances.sparkSession, f"{name}-matched")
    prepared = _prepare(passing.cut(instances.select(*FE.MATCHED_COLUMNS)), TableCuts(instances.sparkSession, name))
    passing.clear()
    return prepared


def _prepare(stored: DataFrame, cuts: TableCuts) -> Prepared:
    """``prepare`` for stored impressions.  Only the dictionary and the instances stay on disk."""
    passing = TableCuts(stored.sparkSession, "keyed")
    keyed = passing.cut(EN.keyed_blocks(stored))
    numbered = EN.numbered_keys(keyed, cuts)
    encoded = cuts.cut(EN.encode_instances(keyed, numbered))
    passing.clear()
    return Prepared(cuts, numbered.drop("found"), encoded, numbered.count())


def token_table_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One token list per (kind, id) from the four token tables."""
    frames = [FE.dedupe_tokens(token_table(spark, tables_dir, kind)).select(F.lit(kind).alias("kind"), "id", "tokens")
              for kind in TOKEN_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def user_profile_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.profile_attrs(user_profiles(spark, tables_dir))


def numbered_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableCuts(spark, "numbered").cut(FE.number_rows(ad_log(spark, tables_dir)))


def enrich_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = stored_click_tables(spark, tables_dir)
    enriched = FE.enrich_impressions(tables.log, _sides(tables))
    return enriched.select(
        "clicks", "impressions", "ad_id", "advertiser_id", "position", "query_id", "keyword_id", "title_id",
        "description_id", "user_id", "query_tokens", "keyword_tokens", "title_tokens", "description_tokens", "profile")


def token_match_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair-count match of query tokens against keyword, title and description tokens per distinct id combination.

    Combinations are found from ids alone; only then are token lists attached.
    """
    tables = stored_click_tables(spark, tables_dir)
    sides, ids = _sides(tables), ["query_id", "keyword_id", "title_id", "description_id"]
    known = tables.log.join(sides["profile"].select("user_id"), "user_id", "left_semi").select(*ids).distinct()
    return FE.match_tokens(TableCuts(spark, "combinations").cut(known), sides).select(*ids, *[f"hits_{kind}" for kind in FE.MATCHED])


def _cross_counts(spark: SparkSession, tables_dir: str, family: str) -> DataFrame:
    tables = stored_click_tables(spark, tables_dir)
    return FE.cross_counts(tables.log, _sides(tables), family)


def query_ad_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cross_counts(spark, tables_dir, "2")


def user_advertiser_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cross_counts(spark, tables_dir, "3")


def query_advertiser_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cross_counts(spark, tables_dir, "4")


def expand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.feature_stats(_feature_counts(spark, tables_dir))


def feature_dictionary(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every distinct feature key with its number, saved as ``<model_dir>/dictionary`` beside a model's weights."""
    model_dir = model_dir or scratch_dir(spark, "ctr-model")
    pairs = _feature_counts(spark, tables_dir)
    FE.feature_dictionary(pairs, TableCuts(spark, "dictionary")).write.mode("overwrite").parquet(f"{model_dir}/dictionary")
    return spark.read.parquet(f"{model_dir}/dictionary")


def encode_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(_instances(spark, tables_dir)).encoded.drop("advertiser_id")


def valid_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(_instances(spark, tables_dir)).valid.drop("advertiser_id")


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep = prepare(_instances(spark, tables_dir))
    return FE.feature_vectors(prep.valid, prep.dictionary_size)


def _valid_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid instances without their features, for reports that need none."""
    return FE.valid_instances(_instances(spark, tables_dir)).select(*FE.INSTANCE_COLUMNS, "position")


def labelled_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.labelled_examples(_valid_impressions(spark, tables_dir).drop("position"))


def training_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.training_size(_valid_impressions(spark, tables_dir))


def _sgd(spark: SparkSession, tables_dir: str, penalty: str, iterations: int = 50):
    prep = prepare(_instances(spark, tables_dir))
    res = LR.train_sgd(prep.valid, prep.dictionary_size, iterations=iterations, penalty=penalty, cuts=prep.cuts)
    return prep, res


def train_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights 1..n of the L1 model after up to 50 full-batch descent steps."""
    return _sgd(spark, tables_dir, "L1")[1].weights


def train_sgd_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _sgd(spark, tables_dir, "L2")[1].weights


def score_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep, res = _sgd(spark, tables_dir, "L1")
    return LR.score(prep.valid.select("instance_id", "ad_id", "query_id", "user_id", "clicks", "impressions",
                                      "indices", "counts"), res.weights)


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the position baseline (score 1 / position) over the labelled examples."""
    examples = FE.labelled_examples(_valid_impressions(spark, tables_dir))
    examples = examples.withColumn("score", F.try_divide(F.lit(1.0), F.col("position")))
    return spark.createDataFrame([(LR.area_under_roc(examples, "score", TableCuts(spark, "auc")),)], "auc double")


def mean_absolute_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE of the position baseline (probability 0.1 / position) over the labelled examples."""
    examples = FE.labelled_examples(_valid_impressions(spark, tables_dir))
    examples = examples.withColumn("p", F.try_divide(F.lit(0.1), F.col("position")))
    return spark.createDataFrame([(LR.mean_absolute_error(examples, "p"),)], "mae double")


def train_lbfgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights 1..n at the minimum of the L1 objective, found by the quasi-Newton solver."""
    prep = prepare(_instances(spark, tables_dir))
    return fit_model(prep, "LBFGS", "L1")


def fit_model(prep: Prepared, algorithm: str = "SGD", penalty: str = "L1", iterations: int = 50) -> DataFrame:
    """``feature_id, weight`` of a click model trained by gradient descent (SGD) or a quasi-Newton method (LBFGS).

    Descent takes at most ``iterations`` steps; the other goes on to the minimum.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(f"algorithm must be one of {ALGORITHMS}, got {algorithm!r}")
    if algorithm == "SGD":
        return LR.train_sgd(prep.valid, prep.dictionary_size, iterations=iterations, penalty=penalty, cuts=prep.cuts).weights
    return train_quasi_newton(prep.valid, prep.dictionary_size, penalty, cuts=prep.cuts).weights


def save_model(weights: DataFrame, dictionary: DataFrame, out_dir: str, at: datetime.datetime) -> str:
    """Write weights and dictionary under ``model_yyyyMMddHHmm``; scoring new data needs both."""
    path = f"{out_dir.rstrip('/')}/model_{at.strftime('%Y%m%d%H%M')}"
    weights.write.mode("overwrite").parquet(f"{path}/weights")
    dictionary.write.mode("overwrite").parquet(f"{path}/dictionary")
    return path


def score_features(features: DataFrame, dictionary: DataFrame, weights: DataFrame) -> DataFrame:
    """Click probability of each instance from rows ``instance_id, family, a, b, n``; keys not in the dictionary add nothing."""
    trained = dictionary.join(weights.where("weight <> 0"), "feature_id").select(*FE.FEATURE_KEY, "weight")
    keyed = features.join(TableCuts(features.sparkSession, "trained").cut(trained), FE.FEATURE_KEY, "left")
    margins = keyed.groupBy("instance_id").agg(F.sum(F.coalesce(F.col("weight") * F.col("n"), F.lit(0.0))).alias("margin"))
    return margins.select("instance_id", LR.sigmoid(F.col("margin")).alias("probability"))


def score_with_saved_model(spark: SparkSession, model_path: str, features: DataFrame) -> DataFrame:
    """``score_features`` with a model that ``save_model`` wrote."""
    return score_features(features, spark.read.parquet(f"{model_path}/dictionary"), spark.read.parquet(f"{model_path}/weights"))


@dataclass
class Split:
    """Impressions of four fifths of the users, prepared for training, and the valid ones of the others."""

    train: Prepared
    held_out: DataFrame
    held_out_features: DataFrame


def split_users(instances: DataFrame) -> Split:
    """Hold out the users whose id is divisible by 5, so that no user is on both sides."""
    held_out = F.col("user_id") % 5 == 0
    cuts = TableCuts(instances.sparkSession, "split")
    stored = cuts.cut(instances.select(*FE.MATCHED_COLUMNS))
    valid = FE.valid_instances(stored.where(held_out))
    features = cuts.cut(FE.instance_feature_counts(valid))
    return Split(_prepare(stored.where(~held_out), TableCuts(instances.sparkSession, "ctr-holdout")), valid.select(*FE.INSTANCE_COLUMNS, "advertiser_id"), features)


def score_held_out(split: Split, weights: DataFrame, out_dir: str) -> DataFrame:
    """Write every valid held-out impression with its click probability to ``<out_dir>/scored`` and read it back."""
    scores = score_features(split.held_out_features, split.train.dictionary, weights)
    split.held_out.join(scores, "instance_id").write.mode("overwrite").parquet(f"{out_dir}/scored")
    return split.held_out.sparkSession.read.parquet(f"{out_dir}/scored")


def held_out_metrics(scored: DataFrame, cuts: TableCuts) -> tuple[float | None, float | None]:
    """AUC, which tells probabilities apart to 6 decimals, and MAE; none where the rows do not allow any."""
    examples = FE.labelled_examples(scored)
    found = (LR.area_under_roc(examples.withColumn("score", F.round("probability", 6)), "score", cuts),
             LR.mean_absolute_error(examples, "probability"))
    auc, mae = (None if math.isnan(x) else x for x in found)
    return auc, mae


def ctr_holdout_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on four fifths of the users and report AUC and MAE on the impressions of the others.

    Every scored row of theirs goes to ``<out_dir>/scored``.
    """
    split = split_users(_instances(spark, tables_dir))
    scored = score_held_out(split, fit_model(split.train), out_dir or scratch_dir(spark, "ctr-holdout"))
    size = FE.training_size(scored).first()
    return spark.createDataFrame(
        [(split.train.valid.count(), size["instances"], size["examples"], *held_out_metrics(scored, split.train.cuts))],
        "train_instances bigint, holdout_instances bigint, holdout_examples bigint, auc double, mae double")


def compare_algorithms(tables: ClickTables, out_dir: str | None = None) -> DataFrame:
    """AUC and MAE on held-out users for each training algorithm and penalty, to choose one.

    Features are prepared once for all.  The scored rows of each model go to ``<out_dir>/<algorithm>_<penalty>/scored``.
    """
    spark = tables.log.sparkSession
    out_dir = out_dir or scratch_dir(spark, "ctr-comparison")
    split = split_users(numbered_instances(tables))
    rows = []
    for algorithm in ALGORITHMS:
        for penalty in LR.PENALTIES:
            scored = score_held_out(split, fit_model(split.train, algorithm, penalty), f"{out_dir}/{algorithm}_{penalty}")
            rows.append((algorithm, penalty, *held_out_metrics(scored, split.train.cuts)))
    return spark.createDataFrame(rows, "algorithm string, penalty string, auc double, mae double")


def advertiser_click_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clicks that the L2 model expects of each advertiser's held-out impressions, beside the clicks there were."""
    split = split_users(_instances(spark, tables_dir))
    scored = score_held_out(split, fit_model(split.train, penalty="L2"), out_dir or scratch_dir(spark, "ctr-forecast"))
    return scored.groupBy("advertiser_id").agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                                               F.sum(F.col("impressions") * F.col("probability")).alias("predicted_clicks"))


def query_ad_ranking(spark: SparkSession, tables_dir: str, best: int = 3) -> DataFrame:
    """For each search query the ads with the highest predicted click-through rate (L2 model), to choose what to show."""
    prep, model = _sgd(spark, tables_dir, "L2")
    scored = LR.score(prep.valid, model.weights)
    ads = scored.groupBy("query_id", "ad_id").agg(
        (F.sum(F.col("probability") * F.col("impressions")) / F.sum("impressions")).alias("predicted_ctr"),
        F.sum("impressions").alias("impressions"))
    order = Window.partitionBy("query_id").orderBy(F.round("predicted_ctr", 6).desc(), "ad_id")
    return (ads.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "ad_id", "predicted_ctr", "impressions"))


def ctr_training_job(tables: ClickTables, out_dir: str | None = None, iterations: int = 50, algorithm: str = "SGD",
                     penalty: str = "L1", at: datetime.datetime | None = None) -> DataFrame:
    """Whole job: features, dictionary, training, AUC and MAE on the training rows, saved model."""
    spark = tables.log.sparkSession
    prep = prepare(numbered_instances(tables), name="ctr-job")
    weights = prep.cuts.cut(fit_model(prep, algorithm, penalty, iterations))
    scored = prep.cuts.cut(LR.score(prep.valid, weights))
    examples = FE.labelled_examples(scored)
    auc = LR.area_under_roc(examples, "probability", prep.cuts)
    mae = LR.mean_absolute_error(examples, "probability")
    size = FE.training_size(prep.valid).first()
    out_dir = out_dir or scratch_dir(spark, "ctr-model")
    save_model(weights, prep.dictionary, out_dir, at or datetime.datetime.now(datetime.timezone.utc))
    return spark.createDataFrame(
        [(int(size["instances"]), int(size["examples"]), int(prep.dictionary_size), auc, mae)],
        "instances bigint, examples bigint, dictionary_size int, auc double, mae double")


def advertiser_ctr_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, impressions and CTR per advertiser over valid ad-log rows (no side-table join)."""
    log = ad_log(spark, tables_dir)
    ok = (F.col("impressions") > 0) & (F.col("clicks") >= 0) & (F.col("clicks") <= F.col("impressions"))
    agg = log.where(F.coalesce(ok, F.lit(False))).groupBy("advertiser_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return agg.select("advertiser_id", "impressions", "clicks",
                      (F.col("clicks").cast("double") / F.col("impressions")).alias("ctr"))
