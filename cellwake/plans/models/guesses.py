"""Supervised models.

Each job saves its model to a new ``folder`` and returns the saved predictions, including the
``truth`` label where available. Subscriber and station features are read from a ``weights`` column.
"""

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, md5, when

from cellwake.functions.numbers import max_by_weights
from cellwake.functions.text import empty_to_null
from cellwake.plans.models.features import (
    NUM_STATION_FEATURES,
    NUM_SUBSCRIBER_FEATURES,
    to_sparse_vector,
    tokenise_url,
)
from cellwake.plans.models.training import (
    PREDICTION_COL,
    ModelArtifactStore,
    split_name,
)
from cellwake.plans.stations.lookup import get_station_categories
from cellwake.plans.subscribers.labels import resolve_demographics

MALE, FEMALE = "男", "女"
YOUNGEST_BAND, OLDEST_BAND = 1, 7

# All features already share one scale. Standardising them would under-regularise the rarest ones.
_RIDGE_PARAMS = {"regParam": 0.5, "standardization": False, "maxIter": 30}


def guess_gender(subscribers: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Predict each subscriber's ``p_female`` and ``predicted_gender`` with logistic regression."""
    gender = col("gender")
    is_female = when(gender.isin(MALE, FEMALE), (gender == FEMALE).cast("double"))
    pipeline = Pipeline(
        stages=[
            LogisticRegression(
                labelCol=PREDICTION_COL, family="binomial", **_RIDGE_PARAMS
            )
        ]
    )
    artifact_store = ModelArtifactStore(folder)
    scored = artifact_store.fit_and_score(
        pipeline, _build_labelled_examples(subscribers, labels, is_female)
    )

    p_female = vector_to_array(col("probability"))[1]
    predicted_gender = (
        when(p_female >= 0.5, FEMALE).otherwise(MALE).alias("predicted_gender")
    )
    predictions = scored.select(
        "mdn", "split_name", p_female.alias("p_female"), predicted_gender, "truth"
    )
    predictions = artifact_store.keep("guesses", predictions)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="p_female", labelCol="truth"
    )
    artifact_store.report(
        predictions,
        area_under_roc=lit(
            evaluator.evaluate(predictions.where(col("split_name") == "test"))
        ),
        accuracy=_share(F.round("p_female") == col("truth")),
    )
    return predictions


def guess_age_band(subscribers: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Predict each subscriber's ``predicted_band`` by rounding a regression, as bands are ordinal."""
    band = col("age_band")
    valid_band = when(band.between(YOUNGEST_BAND, OLDEST_BAND), band)
    pipeline = Pipeline(
        stages=[LinearRegression(labelCol=PREDICTION_COL, **_RIDGE_PARAMS)]
    )
    artifact_store = ModelArtifactStore(folder)
    scored = artifact_store.fit_and_score(
        pipeline, _build_labelled_examples(subscribers, labels, valid_band)
    )

    nearest_band = least(
        greatest(F.round("prediction"), lit(YOUNGEST_BAND)), lit(OLDEST_BAND)
    )
    predicted_band = nearest_band.cast("int").alias("predicted_band")
    predictions = artifact_store.keep(
        "guesses", scored.select("mdn", "split_name", predicted_band, "truth")
    )
    error = F.abs(col("predicted_band") - col("truth"))
    artifact_store.report(predictions, mean_absolute_error=avg(error))
    return predictions


def guess_station_category(
    described: DataFrame, stations: DataFrame, folder: str
) -> DataFrame:
    """Predict each station's ``predicted_cat_seq``, training on the manually labelled categories.

    Addresses consist mostly of uninformative street and building names, so this uses regularised
    logistic regression, which learns to ignore them.
    """
    examples = described.join(
        get_station_categories(stations).toDF("bs_id", "truth"), "bs_id", "left"
    )
    examples = examples.withColumn("split_name", split_name(col("truth"), col("bs_id")))
    examples = examples.withColumn(
        "features", to_sparse_vector(NUM_STATION_FEATURES)
    ).drop("weights")
    classifier = LogisticRegression(family="multinomial", **_RIDGE_PARAMS)
    return _predict_class(examples, [classifier], "predicted_cat_seq", folder)


def predict_url_type(flows: DataFrame, folder: str) -> DataFrame:
    """Predict each distinct URL's ``predicted_type``, using its flows' most common type as the label.

    There are nearly as many URLs as flows, so this uses naive Bayes, which needs no iterations.
    """
    url = col("destinationurl")
    examples = (
        flows.where(url != "")
        .groupBy(url, empty_to_null("url_type").alias("url_type"))
        .count()
        .groupBy(url)
        .agg(
            F.sum("count").alias("flow_count"),
            max_by_weights(col("url_type"), col("count")).alias("truth"),
        )
        .withColumn("split_name", split_name(col("truth"), md5(url)))
        .withColumn("tokens", tokenise_url(url))
    )
    hashing_tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=2**15)
    return _predict_class(
        examples, [hashing_tf, NaiveBayes(smoothing=0.1)], "predicted_type", folder
    )


def _predict_class(
    examples: DataFrame,
    stages: list[Estimator | Transformer],
    output_col: str,
    folder: str,
) -> DataFrame:
    indexer = StringIndexer(inputCol=PREDICTION_COL, outputCol="label")
    artifact_store = ModelArtifactStore(folder)
    scored = artifact_store.fit_and_score(Pipeline(stages=[indexer, *stages]), examples)

    class_name = lit(artifact_store.model.stages[0].labels)[
        col("prediction").cast("int")
    ]
    predicted_label = class_name.cast(examples.schema["truth"].dataType).alias(
        output_col
    )
    predictions = scored.select(*examples.columns, predicted_label).drop(
        "tokens", "features"
    )
    predictions = artifact_store.keep("guesses", predictions)
    artifact_store.report(predictions, accuracy=_share(col(output_col) == col("truth")))
    return predictions


def _build_labelled_examples(
    subscribers: DataFrame, labels: DataFrame, label: Column
) -> DataFrame:
    return subscribers.join(resolve_demographics(labels), "mdn", "left").select(
        "mdn",
        to_sparse_vector(NUM_SUBSCRIBER_FEATURES).alias("features"),
        label.alias("truth"),
        split_name(label, col("mdn")).alias("split_name"),
    )


def _share(condition: Column) -> Column:
    return avg(condition.cast("int"))
