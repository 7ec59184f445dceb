"""Catalogue imputation: predict a product's category and weight from its name and price.

Every fifth row of the extract is held out from training, so that the results show how well a model
performs on unseen products.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.models.saving import save_model
from tillstar.plans.star import StarSource, open_star
from tillstar.sources.storage import materialize

HOLDOUT_MODULUS = 5

# All terms are hashed to this many features, which bounds a model's size for any catalogue.
NUM_TERM_FEATURES = 2**14

# L2 penalty. The coefficient of a term found in about this many products is shrunk by half.
RIDGE_PENALTY = 3

# Predicted weights are clipped to between a milligram and a thousand tonnes.
LOG_KG_LIMIT = 13.8


def score_categories(products: DataFrame, model: PipelineModel | str) -> DataFrame:
    """Add ``predicted_category`` to typed products, given a fitted model or its path."""
    model = PipelineModel.load(model) if isinstance(model, str) else model
    label_indexer, *stages = model.stages
    scored = PipelineModel(stages).transform(
        products.withColumn("terms", _category_terms())
    )
    predicted = F.get(F.lit(label_indexer.labels), F.col("prediction").cast("int"))
    return scored.select(*products.columns, predicted.alias("predicted_category"))


def predict_product_category(
    spark: SparkSession, source: StarSource, model_dir: str | None = None
) -> DataFrame:
    """Predict every product's category with naive Bayes over its name, price and weight."""
    products = _load_catalogue(spark, source)
    train_df = products.where(~F.col("held_out") & F.isnotnull("category"))
    if train_df.isEmpty():
        scored = products.withColumn("predicted_category", F.lit(None).cast("string"))
    else:
        pipeline = Pipeline(
            stages=[
                StringIndexer(inputCol="category", outputCol="label"),
                HashingTF(
                    inputCol="terms",
                    outputCol="features",
                    numFeatures=NUM_TERM_FEATURES,
                ),
                NaiveBayes(smoothing=0.1),
            ]
        )
        model = pipeline.fit(train_df.withColumn("terms", _category_terms()))
        save_model(spark, model, model_dir)
        scored = score_categories(products, model)
    return scored.select("product_code", "category", "held_out", "predicted_category")


def score_weights(products: DataFrame, model: PipelineModel | str) -> DataFrame:
    """Add ``predicted_kg`` to typed products, given a fitted model or its path."""
    model = PipelineModel.load(model) if isinstance(model, str) else model
    log_kg = F.greatest(
        F.least("prediction", F.lit(LOG_KG_LIMIT)), F.lit(-LOG_KG_LIMIT)
    )
    scored = model.transform(_with_weight_features(products))
    return scored.select(*products.columns, F.exp(log_kg).alias("predicted_kg"))


def predict_product_weight(
    spark: SparkSession, source: StarSource, model_dir: str | None = None
) -> DataFrame:
    """Predict every product's weight with ridge regression on log weight.

    Predictions default to one kilogram if there is no training data.
    """
    products = _load_catalogue(spark, source).withColumnRenamed("weight", "weight_kg")
    train_df = products.where(~F.col("held_out") & (F.col("weight_kg") > 0))
    n_train = train_df.count()
    if n_train == 0:
        scored = products.withColumn("predicted_kg", F.lit(1.0))
    else:
        examples = _with_weight_features(train_df).withColumn(
            "label", F.log("weight_kg")
        )
        pipeline = Pipeline(
            stages=[
                HashingTF(
                    inputCol="terms", outputCol="counts", numFeatures=NUM_TERM_FEATURES
                ),
                VectorAssembler(
                    inputCols=["counts", "log_price"], outputCol="features"
                ),
                LinearRegression(
                    regParam=RIDGE_PENALTY / n_train,
                    standardization=False,
                    solver="l-bfgs",
                    maxIter=30,
                ),
            ]
        )
        model = pipeline.fit(examples)
        save_model(spark, model, model_dir)
        scored = score_weights(products, model)
    return scored.select("product_code", "weight_kg", "held_out", "predicted_kg")


def _load_catalogue(spark: SparkSession, source: StarSource) -> DataFrame:
    held_out = (F.col("row_index") % HOLDOUT_MODULUS).eqNullSafe(0)
    columns = ("product_code", "product_name", "product_price", "weight", "category")
    return materialize(
        open_star(spark, source).products.select(*columns, held_out.alias("held_out"))
    )


def _product_terms(**attrs: Column) -> Column:
    """Return the product name's tokens, plus a term such as ``price=3`` for each attribute."""
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"(\p{L}+)"))
    tags = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in attrs.items()
    )
    return F.array_union(F.coalesce(words, F.array()), F.array(*tags))


def _category_terms() -> Column:
    return _product_terms(
        price=F.floor(F.log2("product_price")), weight=F.floor(F.log2("weight"))
    )


def _with_weight_features(products: DataFrame) -> DataFrame:
    log_price = F.log("product_price")
    return products.withColumns(
        {
            "terms": _product_terms(
                category=F.col("category"), priced=log_price.isNotNull()
            ),
            "log_price": F.coalesce(log_price, F.lit(0.0)),
        }
    )
