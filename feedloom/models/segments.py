"""Shop customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, greatest, lit, log1p

from feedloom.functions.numbers import total
from feedloom.plans.shop import (
    get_latest_invoice_details,
    get_latest_invoices,
    filter_valid_sales,
)
from feedloom.session import materialize, new_scratch_path
from feedloom.sources.feeds import Feeds

RFM_COLUMNS = ("recency_days", "frequency", "monetary")
NUM_SEGMENTS = 5


def compute_rfm_features(
    invoices: DataFrame, invoice_details: DataFrame, today: date
) -> DataFrame:
    """Compute `RFM_COLUMNS` per `customer_id` in `invoice_details` from sales before `today`."""
    invoice_customers = invoice_details.where("customer_id IS NOT NULL").select(
        "invoice_id", "customer_id"
    )
    return (
        filter_valid_sales(invoices)
        .where(col("sale_date") < today)
        .join(invoice_customers, "invoice_id")
        .groupBy("customer_id")
        .agg(
            datediff(lit(today), F.max("sale_date")).alias("recency_days"),
            count("*").alias("frequency"),
            total("total_amount").alias("monetary"),
        )
    )


def _with_log_features(rfm_df: DataFrame) -> DataFrame:
    """Add a log-scaled RFM vector, so that a few big spenders do not dominate the clustering."""
    log_features = array(*(log1p(greatest(name, lit(0))) for name in RFM_COLUMNS))
    return rfm_df.withColumn("point", array_to_vector(log_features))


def fit_segments(
    rfm_df: DataFrame, model_path: str, num_segments: int = NUM_SEGMENTS
) -> PipelineModel:
    """Fit the scaler and k-means pipeline and save it to `model_path`, which must not exist."""
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    # The default block solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(
        predictionCol="segment", k=num_segments, seed=1, tol=0.01, solver="row"
    )
    model = Pipeline(stages=[scaler, kmeans]).fit(_with_log_features(rfm_df))
    model.save(model_path)
    return model


def assign_segments(rfm_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each customer's nearest cluster as `segment`."""
    return model.transform(_with_log_features(rfm_df)).select(
        *rfm_df.columns, "segment"
    )


def customer_segments(
    spark: SparkSession,
    feed_dir: str,
    today: date = date(2025, 6, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Return each known shop customer with RFM features as of `today` and one of five segments.

    The fitted pipeline is saved to `model_dir`, or to the shared scratch directory by default.
    """
    feeds = Feeds(spark, feed_dir)
    rfm_df = materialize(
        compute_rfm_features(
            get_latest_invoices(feeds), get_latest_invoice_details(feeds), today
        )
    )
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", lit(0))
    model = fit_segments(rfm_df, model_dir or new_scratch_path(spark, "segment-model"))
    return assign_segments(rfm_df, model)
