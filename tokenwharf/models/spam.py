"""Train a spam classifier on labelled tokens and score all listed tokens.

Spam tokens go from few senders to many receivers, in few transactions with similar amounts, and often advertise
a URL in their name. A random forest is trained on features that capture these patterns.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenwharf.functions.addresses import is_zero_address
from tokenwharf.functions.days import block_date
from tokenwharf.operators.listings import latest_listings
from tokenwharf.sources.storage import Location, materialize

THRESHOLD = 0.5

# Hold out a quarter of the labelled tokens for evaluation, selected by the last hex digit of the address.
_TEST_SUFFIXES = ["0", "1", "2", "3"]
_MISSING = -1

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The `split` and score of each listed token, plus the ROC AUC if the test set contains both classes."""

    scores: DataFrame
    test_auc: float | None


def train(
    transfers: DataFrame,
    tokens: DataFrame,
    labels: DataFrame,
    model_dir: Location,
    seed: int = 0,
) -> TrainingResult:
    """Fit on the training split, save the model and test AUC to `model_dir`, and score all listed tokens.

    If the training split lacks either class, no model is fitted and every score is `THRESHOLD`.
    """
    features = token_features(transfers, tokens)
    labelled_df = features.join(labels, "address", "left")
    examples = materialize(
        labelled_df.withColumns(
            {"split": _assign_split(), "label": F.col("is_spam").cast("double")}
        )
    )
    num_classes_by_split = dict(
        examples.groupBy("split").agg(F.count_distinct("label")).collect()
    )
    if num_classes_by_split.get("train") == 2:
        assembler = VectorAssembler(
            inputCols=features.drop("address").columns, outputCol="features"
        )
        classifier = RandomForestClassifier(
            numTrees=60, maxDepth=5, minInstancesPerNode=2, seed=seed
        )
        model = Pipeline(stages=[assembler, classifier]).fit(
            examples.filter(F.col("split") == "train")
        )
        model.write().overwrite().save((model_dir / "model").path)
        scored_df = _with_spam_score(model, examples)
    else:
        scored_df = examples.withColumn("spam_score", F.lit(THRESHOLD))

    test_auc = None
    if num_classes_by_split.get("test") == 2:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="spam_score", numBins=0
        )
        test_auc = evaluator.evaluate(scored_df.filter(F.col("split") == "test"))
    log.info(
        "the spam model's area under the ROC curve on the test tokens is %s", test_auc
    )
    (model_dir / "quality").write_table(
        model_dir.spark.range(1).select(
            F.lit(test_auc).cast("double").alias("test_auc")
        )
    )
    return TrainingResult(_select_predictions(scored_df, "split"), test_auc)


def score(transfers: DataFrame, tokens: DataFrame, model_dir: Location) -> DataFrame:
    """Score listed tokens with the model that `train` saved to `model_dir`."""
    return _select_predictions(
        _with_spam_score(
            PipelineModel.load((model_dir / "model").path),
            token_features(transfers, tokens),
        )
    )


def token_features(transfers: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build one row of numeric features per listed address from its latest metadata and distinct transfers."""
    joined_df = _metadata_features(latest_listings(tokens)).join(
        _behaviour_features(transfers), "address", "left"
    )
    feature_columns = [
        F.col(name).cast("double") for name in joined_df.drop("address").columns
    ]
    return joined_df.select("address", *feature_columns).fillna(_MISSING)


def _behaviour_features(transfers: DataFrame) -> DataFrame:
    counts = {
        "senders": F.count_distinct("from_address"),
        "receivers": F.count_distinct("to_address"),
        "transactions": F.count_distinct("transaction_hash"),
        "amounts": F.count_distinct("value"),
        "days": F.count_distinct(block_date()),
        "mints": F.count_if(is_zero_address("from_address")),
    }
    per_token = transfers.distinct().groupBy(F.col("token_address").alias("address"))
    return per_token.agg(
        F.count("*").alias("transfers"),
        (F.log1p(counts["receivers"]) - F.log1p(counts["senders"])).alias("fan_out"),
        *[
            (count / F.count("*")).alias(f"{name}_per_transfer")
            for name, count in counts.items()
        ],
    )


def _metadata_features(listings: DataFrame) -> DataFrame:
    name = F.col("name")
    return listings.select(
        "address",
        F.length(name).alias("name_length"),
        F.regexp_count(name, F.lit(" ")).alias("name_spaces"),
        name.rlike(r"\w\.[A-Za-z]{2,}").alias("name_has_domain"),
        name.rlike(r"^\p{Lu}").alias("name_is_capitalised"),
        F.regexp_count(name, F.lit(r"(?:^| )\p{Ll}")).alias("name_lower_case_words"),
        F.length("symbol").alias("symbol_length"),
        F.col("decimals").try_cast("int").alias("decimal_places"),
        F.length("total_supply").alias("supply_digits"),
    )


def _assign_split() -> Column:
    is_held_out = F.substring("address", -1, 1).isin(_TEST_SUFFIXES)
    return (
        F.when(F.isnull("is_spam"), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def _with_spam_score(model: PipelineModel, features: DataFrame) -> DataFrame:
    predictions = model.transform(features)
    return predictions.withColumn(
        "spam_score", vector_to_array(predictions.probability)[1]
    )


def _select_predictions(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "address",
        *extra_columns,
        "spam_score",
        (df.spam_score >= THRESHOLD).alias("predicted_spam"),
    )
