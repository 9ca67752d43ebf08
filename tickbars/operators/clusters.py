"""Grouping symbols by the return and volatility profile of their bars."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def symbol_profiles(returns: DataFrame) -> DataFrame:
    """Per symbol: mean and sample standard deviation of its minute returns."""
    r = returns.where(F.col("ret").isNotNull() & ~F.isnan("ret"))
    return (r.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("returns"), F.avg("ret").alias("mean_return"),
                 F.stddev_samp("ret").alias("volatility")))


def symbol_clusters(returns: DataFrame, k: int = 4, seed: int = 7, min_returns: int = 30) -> DataFrame:
    """k-means over standardised (mean return, volatility) per symbol.

    Spark ML's k-means runs distributed over the profiles (one row per
    symbol); ``cluster`` is the index of the nearest centre. Symbols with fewer
    than ``min_returns`` returns have a NULL cluster.
    """
    every = symbol_profiles(returns)
    profiles = every.where((F.col("returns") >= min_returns) & F.col("volatility").isNotNull())
    n = profiles.count()
    if n == 0:
        return every.select("symbol", F.lit(None).cast("int").alias("cluster"), "returns", "mean_return", "volatility")
    features = VectorAssembler(inputCols=["mean_return", "volatility"],
                               outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(features).transform(features)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    near = model.transform(scaled).select("symbol", F.col("cluster").cast("int").alias("cluster"))
    return every.join(near, "symbol", "left").select("symbol", "cluster", "returns", "mean_return", "volatility")
