"""Predict a ticket's type and urgency from its text when those fields are invalid or missing."""

from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    avg,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    posexplode,
)

from plantdesk.functions.columns import violates_rule
from plantdesk.functions.text import word_pairs, words
from plantdesk.functions.tickets import created_time, field_rules, is_urgent
from plantdesk.learning.fitting import fit_to_tolerance
from plantdesk.vocabulary import REQUEST_TYPES
from plantdesk.workspace import staged, write_and_reload

# Number of hashed features. Keeps the model size independent of the vocabulary size.
FEATURE_COUNT = 1 << 16

# Weight of the empty placeholder example added for each class. A real ticket has weight 1.
_PRIOR_WEIGHT = 1e-6


class TicketClassifier(ABC):
    """Base text classifier. ``train`` saves the model to ``model_path`` and ``score`` loads it."""

    inputs: tuple[str, ...]
    quality_name: str

    def __init__(self, model_path: str):
        self.model_path = model_path

    def train(self, tickets: DataFrame) -> None:
        """Fit on labelled tickets and save the model. Duplicates become one weighted example."""
        examples = (
            tickets.where(self._is_labelled())
            .groupBy(*self.inputs, self._label().cast("double").alias("label"))
            .agg(count("*").cast("double").alias("weight"))
        )
        # Add a placeholder per class so that a model can be fitted even without labelled tickets.
        priors = tickets.sparkSession.range(1, numPartitions=1).select(
            posexplode(lit(self._prior_weights())).alias("label", "weight")
        )
        features = self._with_features(
            examples.unionByName(priors, allowMissingColumns=True)
        )
        with staged(
            features.select("features", "label", "weight"), "examples"
        ) as features:
            fit_to_tolerance(self._estimator(), features).write().overwrite().save(
                self.model_path
            )

    def score(self, tickets: DataFrame) -> DataFrame:
        """Add the saved model's prediction, which depends only on the ``inputs`` columns."""
        scored = self._load().transform(self._with_features(tickets))
        return scored.select(*tickets.columns, self._prediction())

    def train_and_score(
        self, tickets: DataFrame, cutoff: datetime, output_path: str
    ) -> DataFrame:
        """Train on labelled tickets created before ``cutoff``, then score and write all others.

        Scored tickets that have a label form the holdout set, whose evaluation metric is printed.
        """
        is_training_row = self._is_labelled() & (created_time() < cutoff)
        self.train(tickets.where(is_training_row))
        # Rebalance to avoid skewed scoring tasks: recent tickets are concentrated in a few files.
        tickets_to_score = tickets.where(violates_rule(is_training_row)).hint(
            "rebalance", "created_at"
        )
        scored = write_and_reload(self.score(tickets_to_score), output_path)
        print(f"held-out {self.quality_name}: {self.quality(scored)}")
        return scored

    @abstractmethod
    def quality(self, scored: DataFrame) -> float | None:
        """Return the evaluation metric on the labelled rows, or None if there are too few."""

    def _with_features(self, tickets: DataFrame) -> DataFrame:
        tokenized = tickets.withColumn("_words", words(col("request"))).withColumn(
            "_terms", self._terms(col("_words"))
        )
        hashing_tf = HashingTF(
            inputCol="_terms",
            outputCol="features",
            numFeatures=FEATURE_COUNT,
            binary=True,
        )
        return hashing_tf.transform(tokenized)

    def _terms(self, request_words: Column) -> Column:
        return concat(request_words, word_pairs(request_words))

    @abstractmethod
    def _is_labelled(self) -> Column: ...

    @abstractmethod
    def _label(self) -> Column: ...

    @abstractmethod
    def _prior_weights(self) -> list[float]: ...

    @abstractmethod
    def _estimator(self) -> Estimator: ...

    @abstractmethod
    def _load(self) -> Model: ...

    @abstractmethod
    def _prediction(self) -> Column: ...


class RequestTypeClassifier(TicketClassifier):
    """Naive Bayes, trained in one pass. Adds ``predicted_type``; ``general`` if untrained."""

    inputs = ("request",)
    quality_name = "accuracy"

    def quality(self, scored: DataFrame) -> float | None:
        is_correct = col("predicted_type") == col("request_type")
        return (
            scored.where(self._is_labelled())
            .agg(avg(is_correct.cast("int")))
            .first()[0]
        )

    def _is_labelled(self) -> Column:
        return field_rules()["request_type"]

    def _label(self) -> Column:
        return array_position(lit(list(REQUEST_TYPES)), col("request_type")) - 1

    def _prior_weights(self) -> list[float]:
        return [
            _PRIOR_WEIGHT * (2 if request_type == "general" else 1)
            for request_type in REQUEST_TYPES
        ]

    def _estimator(self) -> Estimator:
        return NaiveBayes(weightCol="weight", smoothing=0.1)

    def _load(self) -> Model:
        return NaiveBayesModel.load(self.model_path)

    def _prediction(self) -> Column:
        class_index = col("prediction").cast("int")
        return get(lit(list(REQUEST_TYPES)), class_index).alias("predicted_type")


class UrgencyClassifier(TicketClassifier):
    """Logistic regression on text and type. Adds ``urgent_probability``; 0.5 if untrained."""

    inputs = ("request", "request_type")
    quality_name = "area under the ROC curve"

    def quality(self, scored: DataFrame) -> float | None:
        labelled = scored.where(self._is_labelled()).withColumn("label", self._label())
        if labelled.select("label").distinct().count() < 2:
            return None
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="urgent_probability")
        return evaluator.evaluate(labelled)

    def _terms(self, request_words: Column) -> Column:
        type_token = concat_ws("=", lit("<type>"), "request_type")
        return array_append(super()._terms(request_words), type_token)

    def _is_labelled(self) -> Column:
        return field_rules()["priority"]

    def _label(self) -> Column:
        return is_urgent().cast("int")

    def _prior_weights(self) -> list[float]:
        return [_PRIOR_WEIGHT, _PRIOR_WEIGHT]

    def _estimator(self) -> Estimator:
        return LogisticRegression(
            weightCol="weight", regParam=0.002, standardization=False, tol=1e-4
        )

    def _load(self) -> Model:
        return LogisticRegressionModel.load(self.model_path)

    def _prediction(self) -> Column:
        return vector_to_array(col("probability"))[1].alias("urgent_probability")
