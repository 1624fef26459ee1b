"""Learned customer segments: k-means over purchase behaviour.

Features per buying customer are recency (days before ``as_of``), number of
purchases, money spent and mean order value, log-scaled and standardized so
that no single measure dominates. Spark ML's distributed k-means (k-means||
initialization, fixed seed) assigns every buying customer to one of ``k``
groups. The stated segment of the customer's canonical row is kept beside
the learned one for comparison.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import canonical_rows
from tallyhouse.plans.metrics import money_sum
from tallyhouse.session import materialize

FEATURES = ["recency_days", "frequency", "monetary", "avg_order_value"]
PARTITIONS = 8


def customer_features(cleaned: DataFrame, as_of: date = date(2025, 1, 1)) -> DataFrame:
    """Per buyer: recency before ``as_of``, purchases, money spent and mean order value."""
    return cleaned.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("transaction_date"))).cast("int").alias(
            "recency_days"
        ),
        F.count(F.lit(1)).alias("frequency"),
        money_sum("total_amount").alias("monetary"),
        (F.sum("total_amount").cast("double") / F.count(F.lit(1))).alias("avg_order_value"),
    )


def _log_scaled(c: str) -> F.Column:
    x = F.col(c).cast("double")
    return (F.signum(x) * F.log1p(F.abs(x))).alias(f"_l_{c}")


def customer_kmeans_segments(
    cleaned: DataFrame,
    customers: DataFrame,
    k: int = 4,
    seed: int = 42,
    as_of: date = date(2025, 1, 1),
    partitions: int = PARTITIONS,
) -> DataFrame:
    """Each buyer's k-means cluster, features and stated segment.

    The seeded start depends on the layout, so ``partitions`` is fixed: raise it for very
    many buyers, and expect other clusters then.
    """
    feats = materialize(customer_features(cleaned, as_of))
    # A fixed layout (hash of the id, sorted within partitions) makes the
    # seeded k-means|| sampling, and so the clusters, independent of how the
    # input happened to be partitioned.
    prepared = (
        feats.select("*", *[_log_scaled(c) for c in FEATURES])
        .repartition(partitions, "customer_id")
        .sortWithinPartitions("customer_id")
    )
    assembler = VectorAssembler(inputCols=[f"_l_{c}" for c in FEATURES], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(prepared)
    scored = model.transform(prepared)
    segment = canonical_rows(customers, "customer_id").select("customer_id", "customer_segment")
    return scored.join(segment, "customer_id", "left").select(
        "customer_id",
        "customer_segment",
        *FEATURES,
        F.col("cluster").cast("int").alias("cluster"),
        vector_to_array("features").alias("scaled_features"),
    )
