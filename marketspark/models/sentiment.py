"""Negative sentiment detection in review comments, using naive Bayes on a binary bag of words."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from marketspark.functions.text import WORD_PATTERN
from marketspark.plans.reviews import COMMENT
from marketspark.session import create_small_dataframe
from marketspark.sources.catalog import Marketplace

# Feature hashing keeps the model size independent of the vocabulary size.
_NUM_HASH_FEATURES = 2**17


def examples(market: Marketplace) -> DataFrame:
    """Return reviews with comments. ``is_negative`` is 1 for 1-2 stars, 0 for 3-5, else null."""
    score = col("review_score")
    label = when(score.between(1, 2), 1).when(score.between(3, 5), 0)
    return market.reviews().filter(col(COMMENT) != "").withColumn("is_negative", label)


def train(df: DataFrame) -> PipelineModel:
    """Fit the model on the output of ``examples``. Training only counts words, so takes one pass."""
    labelled = df.select(COMMENT, "is_negative").dropna()
    # Add one empty comment per class to smooth the priors and ensure both classes are present.
    prior = create_small_dataframe(df.sparkSession, labelled.schema, [("", 0), ("", 1)])
    stages = [
        RegexTokenizer(
            inputCol=COMMENT, outputCol="words", pattern=WORD_PATTERN, gaps=False
        ),
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="is_negative", probabilityCol="by_class"),
    ]
    return Pipeline(stages=stages).fit(labelled.union(prior))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the ``probability`` of negative sentiment. Input rows must have a comment."""
    probability = vector_to_array("by_class")[1].alias("probability")
    return model.transform(df).select(*df.columns, probability)
