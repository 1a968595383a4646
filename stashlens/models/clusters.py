"""Customer segmentation by deposit recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stashlens.functions import rules
from stashlens.functions.dates import as_of_date, days_between, month_start
from stashlens.functions.money import exact_sum, to_major_units
from stashlens.models.store import StoredModel
from stashlens.sources.tables import CUSTOMERS, LEDGER, key_by_customer_id, read_tables
from stashlens.workspace import job_folder, materialize

SEGMENTS = 5
MEASURES = ("monthly_rate", "avg_inflow", "recency_days")


def build_saver_features(
    customers: DataFrame, txns: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Compute each depositor's raw and log-scaled RFM features, ready for ``transform``."""
    total_deposits = to_major_units(exact_sum(F.col("amount_minor"))).cast("double")
    return (
        key_by_customer_id(txns.filter(rules.is_inflow_before(run_date)))
        .groupBy("customer_id")
        .agg(
            (F.count("*") / F.count_distinct(month_start("txn_at"))).alias(
                "monthly_rate"
            ),
            (total_deposits / F.count("*")).alias("avg_inflow"),
            days_between(as_of_date(run_date), F.max("txn_at")).alias("recency_days"),
        )
        .join(customers, "customer_id", "left_semi")
        .withColumns({f"log_{name}": F.log(name) for name in MEASURES})
    )


def fit_saver_clusters(
    saver_features: DataFrame, segments: int = SEGMENTS
) -> PipelineModel:
    """Fit k-means on standardised log features. The model includes the scaler and the centroids."""
    stages = [
        VectorAssembler(
            inputCols=[f"log_{name}" for name in MEASURES], outputCol="logarithms"
        ),
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        # The default solver fails when there are fewer distinct points than segments.
        KMeans(
            k=segments,
            predictionCol="segment",
            solver="row",
            maxIter=100,
            tol=0.01,
            seed=1,
        ),
    ]
    return Pipeline(stages=stages).fit(saver_features)


def run_saver_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date | None = None,
    segments: int = SEGMENTS,
) -> DataFrame:
    """Fit the model, save it for scoring new customers and assign each depositor a segment."""
    customers, txns = read_tables(spark, data_dir, CUSTOMERS, LEDGER)
    saver_features = materialize(build_saver_features(customers, txns, run_date))
    if saver_features.isEmpty():
        return saver_features.select(
            "customer_id", *MEASURES, F.lit(0).alias("segment")
        )
    model = fit_saver_clusters(saver_features, segments)
    summary = model.stages[-1].summary
    stored_model = StoredModel(spark, job_folder(spark, output_dir, "saver_clusters"))
    stored_model.save(
        model, {"squared_distances": summary.trainingCost, "passes": summary.numIter}
    )
    return model.transform(saver_features).select("customer_id", *MEASURES, "segment")
