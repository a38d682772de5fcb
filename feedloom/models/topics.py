"""Conversation topic classification based on customer messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_union,
    col,
    concat_ws,
    get,
    lit,
    transform,
)

from feedloom.functions.text import plain_words
from feedloom.functions.times import parse_local
from feedloom.models.naive_bayes import NaiveBayes, build_item_features, split_by_time
from feedloom.operators.projection import with_columns_evaluated_once
from feedloom.plans.chat import sent_by_staff
from feedloom.reports.chat import get_latest_conversations, get_latest_messages
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import Feeds

# Tags that staff use to label a conversation's topic.
TOPICS = ["Hỏi giá", "Đặt lịch", "Khiếu nại", "Giao hàng", "Khóa học", "Tư vấn"]


def build_conversation_features(
    conversations: DataFrame, messages: DataFrame
) -> DataFrame:
    """Build unigram and bigram features for each conversation, excluding staff messages.

    Bigrams matter because most Vietnamese words are written as two separate syllables.
    """
    customer_messages = messages.where(~sent_by_staff())
    tokenized = with_columns_evaluated_once(
        customer_messages, words=plain_words("original_message")
    )
    bigrams = transform(
        "words", lambda word, i: concat_ws(" ", word, get("words", i + 1))
    )
    tokens = tokenized.select("conversation_id", array_union("words", bigrams))
    return build_item_features(conversations.select("conversation_id"), tokens)


class TopicTagger:
    """Conversation topic classifier persisted in the warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._model = NaiveBayes(
            warehouse.table("state/topic_model"), classes=len(TOPICS)
        )

    def fit(self, features: DataFrame, labels: DataFrame) -> None:
        """Train on tagged conversations with columns `conversation_id` and `label` (the topic)."""
        class_index = array_position(lit(TOPICS), col("label")) - 1
        self._model.fit(features, labels.select("conversation_id", class_index))

    def predict(self, features: DataFrame) -> DataFrame:
        """Return each `conversation_id` with its most likely topic as `predicted`."""
        max_position = array_position("probabilities", array_max("probabilities")).cast(
            "int"
        )
        return self._model.probabilities(features).select(
            col("item").alias("conversation_id"),
            get(lit(TOPICS), max_position - 1).alias("predicted"),
        )


def conversation_tagging(
    spark: SparkSession,
    feed_dir: str,
    test_from: datetime = datetime(2025, 5, 1),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict every conversation's topic, training on tagged ones started before `test_from`.

    The model is saved in the warehouse at `warehouse_dir`, or in a scratch warehouse by default.
    """
    feeds = Feeds(spark, feed_dir)
    conversations = (
        get_latest_conversations(feeds)
        .withColumn(
            "label", get(F.filter("tags.text", lambda tag: tag.isin(TOPICS)), 0)
        )
        .withColumn(
            "split", split_by_time("label", parse_local("inserted_at"), test_from)
        )
        .select("conversation_id", "split", "label")
    )
    features = build_conversation_features(conversations, get_latest_messages(feeds))
    tagger = TopicTagger(Warehouse.at_or_scratch(spark, warehouse_dir))
    tagger.fit(features, conversations.where("split = 'train'"))
    return conversations.join(tagger.predict(features), "conversation_id")
