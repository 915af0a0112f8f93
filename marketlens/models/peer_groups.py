"""Cluster companies into peer groups by financial ratios and stock behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.ratios import RATIOS
from marketlens.functions.statistics import clip
from marketlens.session import materialize

STOCK_FEATURES = ("growth", "volatility", "worst_peak_share", "beta")
PROFILE_FEATURES = (*RATIOS, *STOCK_FEATURES)


def build_company_profiles(
    current_filings: DataFrame, yearly_risk: DataFrame
) -> DataFrame:
    """Join each company's latest ratios to its mean stock metrics, weighted by trading days."""
    latest_filing = F.max_by(F.struct("fiscal_year", "screen", *RATIOS), "fiscal_year")
    financials = (
        current_filings.groupBy("ticker")
        .agg(latest_filing.alias("filing"))
        .select("ticker", "filing.*")
    )
    weighted_means = []
    for feature in STOCK_FEATURES:
        weight = F.when(F.col(feature).isNotNull(), F.col("n_returns"))
        weighted_means.append(
            (F.sum(weight * F.col(feature)) / F.sum(weight)).alias(feature)
        )
    stock_metrics = yearly_risk.groupBy(F.col("symbol").alias("ticker")).agg(
        *weighted_means
    )
    return financials.join(stock_metrics, "ticker", "left")


def cluster_companies(
    profiles: DataFrame, n_groups: int = 6, seed: int = 0
) -> DataFrame:
    """Assign each company a `peer_group` using k-means and compute its `distance` to the centroid.

    Ratios are heavy-tailed, so each feature is centred on its median, scaled by its interquartile
    range and clipped. Missing values, such as the stock features of an unlisted company, are
    imputed with the median.
    """
    profiles = materialize(profiles)
    scaled_features = []
    for feature, quartiles in zip(
        PROFILE_FEATURES,
        profiles.approxQuantile(PROFILE_FEATURES, [0.25, 0.5, 0.75], 0.001),
    ):
        q1, median, q3 = quartiles or (0, 0, 0)
        scaled = clip(F.try_divide(F.col(feature) - median, F.lit(q3 - q1)), -2, 2)
        scaled_features.append(F.coalesce(scaled, F.lit(0.0)))
    points = profiles.withColumn("point", F.array(*scaled_features))
    if points.isEmpty():
        return profiles.withColumns({"peer_group": F.lit(0), "distance": F.lit(0.0)})

    vectors = points.withColumn("features", array_to_vector("point"))
    model = KMeans(k=n_groups, seed=seed, tol=1e-2, predictionCol="peer_group").fit(
        vectors
    )
    centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
    squared_diffs = F.zip_with(
        "point", F.get(centroids, "peer_group"), lambda x, c: (x - c) * (x - c)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    clustered = model.transform(vectors)
    return clustered.select(*profiles.columns, "peer_group", distance.alias("distance"))
