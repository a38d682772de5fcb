"""Lead scoring: predict which open leads are most likely to convert."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, floor, lit, when

from feedloom.functions.numbers import parse_whole_number
from feedloom.functions.text import strip
from feedloom.models.naive_bayes import NaiveBayes, build_item_features, split_by_time
from feedloom.plans.sheets import Leads
from feedloom.session import materialize
from feedloom.sinks.warehouse import Warehouse
from feedloom.sources.feeds import Feeds

# Status values for closed-won and closed-lost leads.
WON = "Đã chốt"
LOST = "Từ chối"


def build_lead_features(leads: DataFrame) -> DataFrame:
    """Build pre-contact features for curated leads: source, interest, warmth and birth decade."""
    attributes = {
        "source": strip("nguon_lead"),
        "interest": strip("nhom_dich_vu_quan_tam"),
        "warmth": strip("lead_type"),
        "decade": floor(parse_whole_number(strip("nam_sinh")) / 10),
    }
    tokens = array(
        *(concat_ws("", lit(f"{name}="), value) for name, value in attributes.items())
    )
    return build_item_features(leads.select("sdt"), leads.select("sdt", tokens))


class LeadScorer:
    """Lead conversion model persisted in the warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._model = NaiveBayes(warehouse.table("state/lead_model"), classes=2)

    def fit(self, features: DataFrame, closed_leads: DataFrame) -> None:
        """Train on closed leads with columns `sdt` and `label` (1 won, 0 lost)."""
        self._model.fit(features, closed_leads.select("sdt", "label"))

    def score(self, features: DataFrame) -> DataFrame:
        """Return each lead's `sdt` with its conversion probability as `score`."""
        predictions = self._model.probabilities(features)
        return predictions.selectExpr("item AS sdt", "probabilities[1] AS score")


def lead_scoring(
    spark: SparkSession,
    feed_dir: str,
    test_from: datetime = datetime(2025, 5, 1),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Score every lead with a model trained on the closed leads entered before `test_from`.

    The model is saved in the warehouse at `warehouse_dir`, or in a scratch warehouse by default.
    """
    status = col("khach_hang_status")
    leads = materialize(
        Leads()
        .compute(Feeds(spark, feed_dir))
        .withColumn("label", when(status == WON, 1).when(status == LOST, 0))
        .withColumn("split", split_by_time("label", "ngay_input", test_from))
    )
    features = build_lead_features(leads)
    scorer = LeadScorer(Warehouse.at_or_scratch(spark, warehouse_dir))
    scorer.fit(features, leads.where("split = 'train'"))
    return leads.select("sdt", "split", "label").join(scorer.score(features), "sdt")
