"""Loss-risk scoring: which order lines are likely to lose money.

A classifier is trained on past lines (ordered before the scoring period,
with a known profit; the label is profit below zero) and scores every line of
the scoring period with a loss probability.  Features describe the line as
it is entered, never its profit: discount, quantity, sales, ship mode, and
the product's category and sub-category and the customer's segment and region
from the dimensions (unknown when the id has no dimension row).  Order dates
only split training from scoring; days to ship and the order month added
nothing to held-out accuracy.  Lines with missing values still get a probability: missing
numbers become a sentinel with a missing-value flag, and missing or unseen
labels get their own category.

Training and scoring are Spark ML pipelines; the fitted pipeline is stored so
later scoring runs can reuse it.  Every feature is categorical or takes few
values (sales enters as a log-scale bucket), so the training lines are first
aggregated into feature cells: one row per distinct combination and label,
weighted by its number of lines.  The trees see exactly the same weighted
data as with one row per line, but the number of cells is bounded by the
feature values (a few tens of millions at most), not by the number of past
lines, and the aggregation is a partial-aggregating shuffle.
Scoring is a map-only pass over the lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsales.session import checkpoint_root, output_root
from starsales.sources.star import read_customers, read_fact, read_products, write_table

CATEGORICAL = ["ship_mode", "category", "sub_category", "segment", "region"]
NUMERIC = ["discount", "quantity", "sales_bucket"]
# Buckets per doubling of sales: log2(1 + sales) * 4, rounded down.
SALES_BUCKETS_PER_DOUBLING = 4
MISSING = -1.0e9


def line_features(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines with the model's input columns; no line is dropped."""
    return (fact.join(products.select("product_id", "category", "sub_category"), "product_id", "left")
            .join(customers.select("customer_id", "segment", "region"), "customer_id", "left")
            .select("row_id", "order_date", "profit",
                    *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in CATEGORICAL],
                    F.col("discount").cast("double").alias("discount"),
                    F.col("quantity").cast("double").alias("quantity"),
                    # greatest() skips NULL, so a missing value is kept missing here.
                    F.when(F.col("sales").isNotNull(),
                           F.floor(F.log2(F.lit(1.0) + F.greatest(F.col("sales").cast("double"), F.lit(0.0)))
                                   * SALES_BUCKETS_PER_DOUBLING)).cast("double").alias("sales_bucket")))


def _pipeline(seed: int) -> Pipeline:
    # One indexer counts all labels in one pass.  The trees see labels as
    # separate 0/1 features, so their number is not limited.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_filled" for c in NUMERIC] + [f"{c}_missing" for c in NUMERIC]
        + [f"{c}_vec" for c in CATEGORICAL],
        outputCol="features")
    model = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                          maxIter=40, maxDepth=5, stepSize=0.2, seed=seed)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _with_filled_numbers(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.coalesce(F.col(c), F.lit(MISSING)).alias(f"{c}_filled") for c in NUMERIC],
                     *[F.col(c).isNull().cast("double").alias(f"{c}_missing") for c in NUMERIC])


def training_cells(features: DataFrame, before: dt.date) -> DataFrame:
    """Past lines with a known profit, aggregated to (feature cell, label, weight)."""
    lines = (features.where((F.col("order_date") < F.lit(before)) & F.col("profit").isNotNull())
             .withColumn("label", (F.col("profit") < 0).cast("double")))
    return (lines.groupBy(*CATEGORICAL, *NUMERIC, "label")
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def fit_loss_model(features: DataFrame, before: dt.date, seed: int = 7) -> PipelineModel:
    """Fit on lines ordered before ``before`` with a known profit, as weighted cells.

    The cells are saved first, so the lines are joined and aggregated once.
    """
    checkpoint_root(features.sparkSession)
    cells = training_cells(features, before).checkpoint(eager=True)
    return _pipeline(seed).fit(_with_filled_numbers(cells))


def score_lines(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(row_id, loss_probability)`` for every line of ``features``."""
    scored = model.transform(_with_filled_numbers(features))
    return scored.select("row_id", vector_to_array("probability")[1].alias("loss_probability"))


def loss_risk_model(spark: SparkSession, source: str, target: str,
                    score_from: dt.date = dt.date(2021, 1, 1),
                    score_until: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """Train on lines before ``score_from``; score lines ordered in [score_from, score_until).

    Stores the fitted pipeline under ``target/loss_model`` and the scored lines
    as ``target/loss_scores.parquet``; returns the scored lines.
    """
    features = line_features(read_fact(spark, source), read_customers(spark, source),
                             read_products(spark, source))
    model = fit_loss_model(features, score_from)
    model.write().overwrite().save(f"{target.rstrip('/')}/loss_model")
    period = features.where((F.col("order_date") >= F.lit(score_from))
                            & (F.col("order_date") < F.lit(score_until)))
    path = write_table(score_lines(model, period), target, "loss_scores")
    return spark.read.parquet(path)


def score_with_stored_model(spark: SparkSession, model_path: str, source: str,
                            score_from: dt.date, score_until: dt.date) -> DataFrame:
    """Score the lines ordered in [score_from, score_until) with a stored pipeline."""
    features = line_features(read_fact(spark, source), read_customers(spark, source),
                             read_products(spark, source))
    period = features.where((F.col("order_date") >= F.lit(score_from))
                            & (F.col("order_date") < F.lit(score_until)))
    return score_lines(PipelineModel.load(model_path), period)


def loss_risk_model_job(spark: SparkSession, source: str) -> DataFrame:
    return loss_risk_model(spark, source, f"{output_root(spark)}/loss_risk")
