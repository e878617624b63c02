"""Connected components of catalog models linked by shared links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.catalog import NOT_AVAILABLE
from shelfwise.operators.components import connected_components


def model_links(snapshot: DataFrame) -> DataFrame:
    """(model_name, link) edges: a model's detail and image links.

    NULL and N/A links join nothing.  A link is tagged with its kind, so a
    detail link never matches an image link.
    """
    links = F.array(
        F.struct(F.lit("detail").alias("kind"), F.col("detail_url").alias("url")),
        F.struct(F.lit("image").alias("kind"), F.col("image_url").alias("url")),
    )
    edges = snapshot.select("model_name", F.explode(links).alias("link"))
    return edges.where(F.col("link.url").isNotNull() & (F.col("link.url") != NOT_AVAILABLE)).distinct()


def model_identity_clusters(snapshot: DataFrame) -> DataFrame:
    """Cluster model names that share a detail or image link, transitively.

    Each link ties its names to the smallest of them: a map-side combined
    aggregate, so no pairs of names are formed, however many share a link.
    The ties' connected components are the clusters.

    Columns: model_name, cluster (smallest name of the component), size.
    """
    names = snapshot.select("model_name").where(F.col("model_name").isNotNull()).distinct()
    links = model_links(snapshot)
    first = links.groupBy("link").agg(F.min("model_name").alias("first_name"))
    found = connected_components(links.join(first, "link"), "model_name", "first_name")
    labels = names.join(found, names["model_name"] == found["node"], "left").select(
        "model_name", F.coalesce("component", "model_name").alias("cluster"))
    sizes = labels.groupBy("cluster").agg(F.count("*").alias("size"))
    return labels.join(sizes, "cluster").select("model_name", "cluster", "size")
