"""Naive Bayes over item tokens, implemented as one aggregation and one join.

An item's tokens may span any number of rows and are never assembled into a single vector. This
supports heavily skewed items, such as a conversation that contains a third of all messages.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    get,
    isnull,
    lit,
    log,
    pmod,
    transform,
    when,
)

from feedloom.functions.columns import ColumnOrName, as_column
from feedloom.functions.numbers import total
from feedloom.functions.times import time_literal
from feedloom.session import materialize
from feedloom.sinks.table import Table

# Tokens are hashed into this many features, which limits the model size to a few megabytes.
NUM_FEATURES = 1 << 18

# Bias feature added to every item. Its weights encode the class priors.
_PRIOR_FEATURE = -1
# Log weights are stored as fixed-point integers, so sums do not depend on summation order.
_SCALE = 1_000_000


def split_by_time(
    label: ColumnOrName, event_time: ColumnOrName, test_from: datetime
) -> Column:
    """Assign a split: 'open' if unlabelled, 'train' before `test_from`, otherwise 'test'."""
    before_cutoff = as_column(event_time) < time_literal(test_from)
    return when(isnull(label), "open").when(before_cutoff, "train").otherwise("test")


def build_item_features(items: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build hashed (item, feature) pairs from DataFrames of items and of (item, token array).

    Features are deduplicated per item, so that one very large item cannot dominate its class.
    """
    token_features = (
        tokens.toDF("item", "tokens")
        .select("item", explode("tokens").alias("token"))
        .select("item", pmod(F.hash("token"), lit(NUM_FEATURES)).alias("feature"))
    )
    prior_features = items.toDF("item").withColumn("feature", lit(_PRIOR_FEATURE))
    return materialize(token_features.union(prior_features).distinct())


@dataclass(frozen=True)
class NaiveBayes:
    """A classifier for `classes` classes, indexed from 0, with weights stored in `table`."""

    table: Table
    classes: int

    def fit(self, features: DataFrame, labels: DataFrame) -> None:
        """Train on (item, class) labels with add-one smoothing and save the weights."""
        class_columns = [f"class_{index}" for index in range(self.classes)]
        counts = materialize(
            features.join(labels.toDF("item", "label"), "item")
            .groupBy("feature")
            .agg(
                *(
                    count_if(col("label") == i).alias(name)
                    for i, name in enumerate(class_columns)
                )
            )
        )
        is_token = col("feature") != _PRIOR_FEATURE
        totals = (
            counts.where(is_token)
            .agg(*(F.sum(col(name) + 1) for name in class_columns))
            .first()
        )
        weights = (
            log((col(name) + 1) / when(is_token, class_total).otherwise(1)) * _SCALE
            for name, class_total in zip(class_columns, totals)
        )
        model = counts.select(
            "feature", array(*weights).cast("array<bigint>").alias("weights")
        )
        self.table.write(model, "replace")

    def probabilities(self, features: DataFrame) -> DataFrame:
        """Return each `item` with its class `probabilities`. Unseen tokens are ignored."""
        weights = broadcast(self.table.read("feature int, weights array<bigint>"))
        log_scores = array(
            *(total(get("weights", index)) for index in range(self.classes))
        )
        odds = transform("sums", lambda x: exp((x - array_max("sums")) / _SCALE))
        total_odds = aggregate("odds", lit(0.0), lambda acc, x: acc + x)
        probabilities = transform("odds", lambda x: x / total_odds)
        return (
            features.join(weights, "feature", "left")
            .groupBy("item")
            .agg(log_scores.alias("sums"))
            .select("item", odds.alias("odds"))
            .select("item", probabilities.alias("probabilities"))
        )
