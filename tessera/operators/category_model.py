"""Learned error categories: a multinomial naive Bayes model over message and context tokens.

Records whose category was given train the model; it predicts the category where none was given.
Tokens are Unicode words of the message plus tagged error type, component and operation, hashed into a
fixed-width sparse vector, so training is one distributed aggregation per class and scoring is a
per-row dot product - both scale with the log, and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.errors import CATEGORIES, inferred_category

NUM_FEATURES = 1 << 18
HOLDOUT_BUCKETS = 5


def _text(records: DataFrame) -> DataFrame:
    tags = F.concat_ws(" ", F.concat(F.lit("type_"), F.coalesce("error_type", F.lit("none"))),
                       F.concat(F.lit("component_"), F.coalesce("component", F.lit("none"))),
                       F.concat(F.lit("operation_"), F.coalesce("operation", F.lit("none"))))
    return records.withColumn("_text", F.concat_ws(" ", F.lower(F.coalesce("message", F.lit(""))), tags))


def _label(records: DataFrame) -> DataFrame:
    idx = F.array_position(F.array(*[F.lit(c) for c in CATEGORIES]), F.col("category")) - 1
    return records.withColumn("label", idx.cast("double")).filter(F.col("label") >= 0)


def pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern="[^\\p{L}\\p{N}_]+", toLowercase=False),
        HashingTF(inputCol="_tokens", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit on records with a given category (columns of error records before inference)."""
    return pipeline().fit(_label(_text(labelled)))


def predict(model: PipelineModel, records: DataFrame) -> DataFrame:
    scored = model.transform(_text(records))
    names = F.array(*[F.lit(c) for c in CATEGORIES])
    return scored.select("error_id", F.element_at(names, F.col("prediction").cast("int") + 1)
                         .alias("predicted_category"))


def holdout_bucket(error_id: str = "error_id"):
    return F.pmod(F.xxhash64(F.col(error_id)), F.lit(HOLDOUT_BUCKETS))


def holdout_accuracy(raw_records: DataFrame) -> DataFrame:
    """Accuracy of the model (trained on four fifths) and of the keyword rule on the held-out fifth."""
    labelled = raw_records.filter(F.col("category").isNotNull())
    held = holdout_bucket() == 0
    model = train(labelled.filter(~held))
    test = labelled.filter(held)
    scored = predict(model, test).join(test.select("error_id", "category", "message"), "error_id")
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted_category") == F.col("category")).cast("double")).alias("model_accuracy"),
        F.avg((inferred_category(F.col("message")) == F.col("category")).cast("double")).alias("rule_accuracy"))


def error_category_model(raw_records: DataFrame) -> DataFrame:
    """Train on every labelled record and predict every record without a given category."""
    model = train(raw_records.filter(F.col("category").isNotNull()))
    return predict(model, raw_records.filter(F.col("category").isNull()))
