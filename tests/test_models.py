"""Test the models' deterministic columns, holdout accuracy and reuse after saving."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from feedloom.models import demand, inputs_sql, leads, segments, topics
from feedloom.sinks.warehouse import Warehouse
from tests.comparing import assert_matches_sql, collect_sorted

MODELS = {
    leads.lead_scoring: (inputs_sql.LEAD_LABELS, lambda score: 0 <= score <= 1),
    topics.conversation_tagging: (
        inputs_sql.TOPIC_LABELS,
        lambda topic: topic in topics.TOPICS,
    ),
    segments.customer_segments: (
        inputs_sql.RFM_FEATURES,
        lambda segment: segment in range(5),
    ),
    demand.branch_demand_forecast: (
        inputs_sql.DEMAND_BASELINES,
        lambda count: 0 <= count < np.inf,
    ),
}


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", MODELS, ids=lambda job: job.__name__)
def test_every_row_has_valid_prediction(spark, request, job, folder):
    feed_dir = request.getfixturevalue(folder)
    query, is_valid = MODELS[job]
    result_df = job(spark, feed_dir)
    prediction_col = result_df.columns[-1]
    assert_matches_sql(result_df.drop(prediction_col), query, feed_dir)
    assert all(
        is_valid(value) for (value,) in collect_sorted(result_df, prediction_col)
    )


def test_lead_scoring_holdout_auc(spark, large_dir):
    holdout = leads.lead_scoring(spark, large_dir).where("split = 'test'").toPandas()
    pos_scores, neg_scores = (
        holdout.score[holdout.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert len(holdout) >= 500 and auc >= 0.66


def test_topic_tagging_holdout_accuracy(spark, large_dir):
    holdout = (
        topics.conversation_tagging(spark, large_dir).where("split = 'test'").toPandas()
    )
    assert len(holdout) >= 500 and (holdout.label == holdout.predicted).mean() >= 0.6


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    customers = segments.customer_segments(spark, large_dir).toPandas()
    log_features = np.log1p(customers[list(segments.RFM_COLUMNS)].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(customers.segment).transform(
        "mean"
    )
    assert (residuals**2).sum().sum() <= 0.38 * (scaled_features**2).sum().sum()


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    forecasts = demand.branch_demand_forecast(spark, large_dir).toPandas()
    squared_errors = (
        forecasts[["forecast", "baseline"]].sub(forecasts.actual, axis=0).pow(2).sum()
    )
    assert squared_errors.forecast <= 0.8 * squared_errors.baseline


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark):
    monday = date(2025, 3, 3)
    counts = [1, 1, 1, 1, 2, 6, 0] * 3 + [50]
    sales = [
        (f"{monday + timedelta(day)}",)
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    invoices_df = spark.createDataFrame(sales, "day string").selectExpr(
        "cast(day AS timestamp_ntz) AS invoice_date",
        "'b' AS branch_id",
        "3 AS payment_status",
    )
    forecast_df = demand.forecast_demand(
        invoices_df, monday, monday + timedelta(20), horizon=7
    )
    forecast = [
        count for _, count in collect_sorted(forecast_df, "forecast_date", "forecast")
    ]
    assert forecast == pytest.approx(counts[:7])


def test_saved_lead_model_scores_new_leads(spark, warehouse):
    def make_leads(*rows):
        blank_cols = dict.fromkeys(
            ["nguon_lead", "nhom_dich_vu_quan_tam", "nam_sinh"], lit("")
        )
        df = spark.createDataFrame(rows, "sdt string, lead_type string, label int")
        return df.withColumns(blank_cols)

    train_df = make_leads(
        ("1", "warm", 1), ("2", "warm", 1), ("3", None, 0), ("4", None, 0)
    )
    with_unused_labels_df = train_df.union(
        make_leads(("5", "warm", 0), ("6", "unseen", 1))
    )
    leads.LeadScorer(warehouse).fit(
        leads.build_lead_features(with_unused_labels_df), train_df
    )
    test_df = make_leads(("a", "warm", None), ("b", " ", None), ("c", "unseen", None))
    scores_df = leads.LeadScorer(Warehouse(spark, warehouse.path)).score(
        leads.build_lead_features(test_df)
    )
    assert dict(collect_sorted(scores_df)) == pytest.approx(
        {"a": 0.75, "b": 0.25, "c": 0.5}, abs=1e-5
    )


def test_saved_topic_model_uses_full_text_of_customer_messages_only(spark, warehouse):
    def build_features(*rows):
        schema = (
            "conversation_id string, sender map<string,string>, original_message string"
        )
        messages_df = spark.createDataFrame(rows, schema)
        return topics.build_conversation_features(
            messages_df.select("conversation_id").distinct(), messages_df
        )

    # Synthetic chat messages.
    train_df = build_features(("1", None, "giá bao nhiêu"), ("2", None, "khi nào giao"))
    labels_df = spark.createDataFrame([("1", "Hỏi giá"), ("2", "Giao hàng")])
    topics.TopicTagger(warehouse).fit(
        train_df, labels_df.toDF("conversation_id", "label")
    )
    test_df = build_features(
        ("3", {}, "ừ " * 9000 + "GIAO"), ("3", {"admin_id": "a"}, "giá bao nhiêu")
    )
    tagger = topics.TopicTagger(Warehouse(spark, warehouse.path))
    assert collect_sorted(tagger.predict(test_df)) == [("3", "Giao hàng")]


@pytest.mark.parametrize("customers", [1, 3])
def test_saved_segment_model_reproduces_assignments(spark, tmp_path, customers):
    rows = [("a", 1, 1, -5.0), ("b", 1, 1, 0.0), ("c", 90, 1, 1e7)][:customers]
    rfm_df = spark.createDataFrame(rows, ["customer_id", *segments.RFM_COLUMNS])
    path = str(tmp_path / "model")
    assignments = collect_sorted(
        segments.assign_segments(rfm_df, segments.fit_segments(rfm_df, path))
    )
    assert (
        collect_sorted(segments.assign_segments(rfm_df, PipelineModel.load(path)))
        == assignments
    )
    assert len({row[-1] for row in assignments}) == min(customers, 2)
