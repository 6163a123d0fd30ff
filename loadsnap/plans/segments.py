"""Store segments from category sales mix and weekday profile (k-means).

Features per store, all computed with DataFrame aggregations over current sales:

* the share of the store's quantity in each top-level product category;
* the share of its quantity sold on each ISO weekday.

Shares make stores of different size comparable. Spark ML's k-means groups the stores; the
feature rows number one per store, so the clustering itself is small, while the work that
grows with the data -- aggregating the sales -- runs as ordinary Spark aggregations.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadsnap.functions.normalize import iso_weekday
from loadsnap.session import checkpoint_dir

SEGMENTS = 4
SEED = 7
OTHER_CATEGORY = "(none)"


def store_mix(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Quantity per store, top-level category and ISO weekday: the one pass over sales.

    Sales are reduced to (store, product, weekday) before the product join, and the result --
    stores x categories x 7 rows, independent of the sales volume -- is checkpointed so the
    feature steps and the k-means iterations read it instead of recomputing the sales.
    """
    valid = sales.where(
        F.col("location_code").isNotNull() & F.col("sales_date").isNotNull() & (F.col("sales_quantity") > 0)
    )
    categories = product.where(F.col("product_code").isNotNull()).select("product_code", "hierarchy_1_code")
    per_product = valid.groupBy("location_code", "product_code", iso_weekday("sales_date").alias("weekday")).agg(
        F.sum("sales_quantity").alias("q")
    )
    checkpoint_dir(sales.sparkSession)
    return (
        per_product.join(categories, "product_code", "left")
        .withColumn("category", F.coalesce("hierarchy_1_code", F.lit(OTHER_CATEGORY)))
        .groupBy("location_code", "category", "weekday")
        .agg(F.sum("q").alias("q"))
        .checkpoint(eager=True)
    )


def store_features(sales: DataFrame, product: DataFrame) -> tuple[DataFrame, list[str]]:
    mix = store_mix(sales, product)
    store_total = F.sum("q").over(Window.partitionBy("location_code"))
    per_category = mix.groupBy("location_code", "category").agg(F.sum("q").alias("q"))
    per_weekday = mix.groupBy("location_code", "weekday").agg(F.sum("q").alias("q"))
    category_share = per_category.withColumn("share", F.col("q") / store_total)
    weekday_share = per_weekday.withColumn("share", F.col("q") / store_total)

    names = sorted(r["category"] for r in mix.select("category").distinct().collect())
    category_cols = [f"cat_{i}" for i in range(len(names))]
    by_category = category_share.groupBy("location_code").pivot("category", names).agg(F.first("share"))
    by_category = by_category.select(
        "location_code", *[F.coalesce(F.col(f"`{n}`"), F.lit(0.0)).alias(c) for n, c in zip(names, category_cols)]
    )
    weekday_cols = [f"weekday_{d}" for d in range(1, 8)]
    profile = weekday_share.groupBy("location_code").pivot("weekday", list(range(1, 8))).agg(F.first("share"))
    profile = profile.select(
        "location_code", *[F.coalesce(F.col(str(d)), F.lit(0.0)).alias(f"weekday_{d}") for d in range(1, 8)]
    )
    top = (
        category_share.withColumn(
            "_r", F.row_number().over(Window.partitionBy("location_code").orderBy(F.desc("share"), "category"))
        )
        .where("_r = 1")
        .select("location_code", F.col("category").alias("top_category"), F.col("share").alias("top_category_share"))
    )
    features = by_category.join(profile, "location_code").join(top, "location_code")
    return features, category_cols + weekday_cols


def store_clustering(sales: DataFrame, product: DataFrame, location: DataFrame, k: int = SEGMENTS) -> DataFrame:
    features, cols = store_features(sales, product)
    vectors = VectorAssembler(inputCols=cols, outputCol="features").transform(features).checkpoint(eager=True)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment").fit(vectors)
    segmented = model.transform(vectors)
    regions = location.select("location_code", "region_name", "location_category_name")
    return segmented.join(regions, "location_code", "left").select(
        "location_code",
        "region_name",
        "location_category_name",
        F.col("segment").cast("int"),
        "top_category",
        "top_category_share",
        (F.col("weekday_6") + F.col("weekday_7")).alias("weekend_share"),
    )
