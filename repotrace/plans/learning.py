"""Models learned from the tables with Spark ML, for filling gaps in the metadata.

Each model is trained on rows whose label is known, evaluated on a held-out fifth of them
(chosen by a hash of the row key, so the split is stable across runs and partitionings) and
applied to the rows whose label is missing. Features are hashed term counts and hashed
categories, so the feature space has a fixed size however many distinct words or
repositories the data holds. Training runs as distributed aggregations over the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (FeatureHasher, HashingTF, IDF, IndexToString, RegexTokenizer,
                                StringIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrace.plans.panels import DOMAIN, PANEL, panels
from repotrace.session import run_folder
from repotrace.sources.extracts import Extracts

HELD_OUT_BUCKETS = 5


def split_column(key: str, labelled) -> F.Column:
    """'test' for one hash bucket of labelled rows, 'train' for the others, else 'unlabelled'."""
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(HELD_OUT_BUCKETS))
    return (F.when(~labelled, F.lit("unlabelled"))
            .when(bucket == 0, F.lit("test")).otherwise(F.lit("train")))


def held_out_accuracy(predictions: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row: held-out rows, their accuracy, and the accuracy of always guessing the
    most common training label (the baseline a useful model must beat)."""
    test = predictions.where(F.col("split") == "test")
    majority = (predictions.where(F.col("split") == "train").groupBy(label).count()
                .orderBy(F.desc("count"), F.asc(label)).limit(1)
                .select(F.col(label).alias("__majority")))
    scored = test.crossJoin(F.broadcast(majority))
    return scored.agg(
        F.count("*").alias("test_rows"),
        F.avg((F.col(label) == F.col(predicted)).cast("double")).alias("accuracy"),
        F.avg((F.col(label) == F.col("__majority")).cast("double")).alias("baseline"))


def panel_domain_from_title(grants: DataFrame, num_features: int = 1 << 18) -> DataFrame:
    """Learn the evaluation domain from the grant title; predict it for every grant."""
    rows = grants.select("grant_id", "title", DOMAIN).withColumn(
        "split", split_column("grant_id", F.col(DOMAIN).isNotNull()))
    train = rows.where(F.col("split") == "train")
    indexer = StringIndexer(inputCol=DOMAIN, outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.01, family="multinomial"),
    ])
    model = pipeline.fit(indexer.transform(train))
    scored = model.transform(rows.fillna({"title": ""}))
    decode = IndexToString(inputCol="prediction", outputCol="predicted_domain",
                           labels=indexer.labels)
    out = decode.transform(scored)
    return out.select("grant_id", DOMAIN, "predicted_domain",
                      F.array_max(vector_to_array("probability")).alias("confidence"), "split")


def repository_type_from_name(datasources: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Learn from named and typed sources whether a source is a repository (its type
    contains 'repository'); score every source, including those without a type."""
    kind = F.col("datasourcetype.value")
    rows = datasources.select(
        "id", "officialname", "subjects",
        F.when(kind.isNotNull(), kind.ilike("%repository%").cast("double")).alias("label"),
    ).withColumn("split", split_column("id", F.col("label").isNotNull()))
    text = F.concat_ws(" ", F.coalesce(F.col("officialname"), F.lit("")),
                       F.array_join(F.coalesce(F.col("subjects"), F.array()), " "))
    rows = rows.withColumn("text", text)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                           regParam=0.01),
    ])
    model = pipeline.fit(rows.where(F.col("split") == "train"))
    out = model.transform(rows)
    return out.select("id", "officialname", F.col("label").cast("boolean").alias("is_repository"),
                      F.col("prediction").cast("boolean").alias("predicted_repository"),
                      vector_to_array("probability")[1].alias("probability"), "split")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write rows once to a new folder below the shared folder and read them back.

    Fitting a pipeline reads its input several times and scoring
    reads it again; reading written rows keeps the chain behind them from being recomputed
    each time, and a lost executor recomputes from the written rows.
    """
    path = run_folder(df.sparkSession, job) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def open_access_propensity(pd: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Learn which peer-reviewed deposits are open access from repository, guideline level
    and panel; score each (work, repository, panel) row, including unknown status."""
    cats = ["data_source_id", "openairecompatibility", PANEL]
    rows = (pd.where(F.col("peer_reviewed"))
            .select("oaire_result_id", *cats, "open_access").distinct()
            .fillna({c: "(none)" for c in cats})
            .withColumn("label", F.col("open_access").cast("double")))
    rows = written(rows.withColumn("split", split_column("oaire_result_id",
                                                         F.col("label").isNotNull())),
                   "open_access_propensity")
    stages = [FeatureHasher(inputCols=cats, categoricalCols=cats, outputCol="features",
                            numFeatures=num_features),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=100,
                                 regParam=0.01)]
    model = Pipeline(stages=stages).fit(rows.where(F.col("split") == "train"))
    out = model.transform(rows)
    return out.select("oaire_result_id", *cats, "open_access",
                      F.col("prediction").cast("int").alias("predicted_open_access"),
                      vector_to_array("probability")[1].alias("probability"), "split")


def run_panel_domain_from_title(spark: SparkSession, folder: str) -> DataFrame:
    return panel_domain_from_title(Extracts(spark, folder).grants)


def run_repository_type_from_name(spark: SparkSession, folder: str) -> DataFrame:
    return repository_type_from_name(Extracts(spark, folder).datasources)


def run_open_access_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return open_access_propensity(panels(spark, folder).panel_deposits)
