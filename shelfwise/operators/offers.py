"""Seller offers of catalog models: titles linked to models, each model's cheapest offer, cheaper alternatives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.prices import parse_won
from shelfwise.functions.text import strip, tokens
from shelfwise.session import reliable_checkpoint


def name_words(name: Column) -> Column:
    """Lower-cased words of a name; empty for a blank or NULL one."""
    return F.coalesce(F.filter(tokens(F.lower(name)), lambda w: w != ""), F.array().cast("array<string>"))


def _runs(words: Column, sizes: Column) -> Column:
    """Every unbroken run of ``words`` whose length is one of ``sizes``, joined by spaces."""
    fitting = F.filter(sizes, lambda n: n <= F.size(words))
    runs = F.transform(fitting, lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " ")))
    return F.array_distinct(F.flatten(runs))


def link_titles_to_models(price_list: DataFrame, snapshot: DataFrame) -> DataFrame:
    """row_no, title and the model each title names (NULL if none).

    A title names a model when the model's words stand in it as one unbroken
    run, whatever the case and the white space between them.  The model with
    most words wins, then one written in the title character for character,
    then the smallest name.

    Titles are cut into runs of the lengths that model names have, so the
    search is an equi-join on the run.  The best model per row is an aggregate
    that combines before the shuffle.
    """
    models = snapshot.select("model_name", name_words(F.col("model_name")).alias("words")).where(F.size("words") > 0)
    models = models.select("model_name", F.size("words").alias("size"), F.array_join("words", " ").alias("run"))
    sizes = models.select(F.collect_set("size")).scalar()
    titled = price_list.select("row_no", "title", name_words(F.col("title")).alias("words"), sizes.alias("sizes"))
    runs = titled.select("row_no", "title", F.explode(_runs(F.col("words"), F.col("sizes"))).alias("run"))
    order = F.struct((-F.col("size")).alias("size"), (~F.col("title").contains(F.col("model_name"))).alias("respelt"),
                     "model_name")
    best = runs.join(models, "run").groupBy("row_no").agg(F.min(order).alias("best"))
    return price_list.select("row_no", "title").join(best, "row_no", "left").select(
        "row_no", "title", F.col("best.model_name").alias("model_name"))


def best_offers(snapshot: DataFrame, audited: DataFrame, links: DataFrame) -> DataFrame:
    """Per catalog model: its number of offers, the cheapest one and what it saves.

    An offer is an audited price-list row with a landed price (item and
    shipping) whose title names the model.  ``saving`` is the catalog price
    minus the best price, so it is negative where the catalog is cheaper.
    """
    landed = audited.where(F.col("landed_price").isNotNull()).select("row_no", "seller", "landed_price")
    offers = landed.join(links.where(F.col("model_name").isNotNull()).select("row_no", "model_name"), "row_no")
    per_model = offers.groupBy("model_name").agg(
        F.count("*").alias("offers"), F.min(F.struct("landed_price", "row_no", "seller")).alias("best"))
    catalog = snapshot.select("model_name", parse_won(F.col("price_text")).alias("catalog_price"))
    return catalog.join(per_model, "model_name", "left").select(
        "model_name", "catalog_price", F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers"),
        F.col("best.landed_price").alias("best_price"), "best.row_no", "best.seller",
        (F.col("catalog_price") - F.col("best.landed_price")).alias("saving"))


def _subsets(features: Column) -> Column:
    """Every selection of the sorted features, each written as one string; the empty one too."""
    return F.aggregate(features, F.array(F.lit("")), lambda made, feature: F.concat(
        made, F.transform(made, lambda s: F.when(s == "", feature).otherwise(F.concat(s, F.lit("/"), feature)))))


def _offers_of_wide_sets(sets: DataFrame, wide: DataFrame) -> DataFrame:
    """needs, place: what every feature set finds among the ``wide`` sets that hold all of it.

    Sets meet at the feature that the fewest wide sets have.
    """
    holders = wide.select(F.explode("features").alias("feature"), F.col("features").alias("held"), "place")
    common = holders.groupBy("feature").agg(F.count("*").alias("sets"))
    rarest = (sets.select("needs", "features", F.explode("features").alias("feature")).join(common, "feature")
              .groupBy("needs", "features").agg(F.count("*").alias("known"), F.min(F.struct("sets", "feature")).alias("rarest"))
              .where(F.col("known") == F.size("features")))
    met = rarest.select("needs", "features", F.col("rarest.feature").alias("feature")).join(holders, "feature")
    return met.where(F.size(F.array_except("features", "held")) == 0).select("needs", "place")


def cheaper_alternatives(snapshot: DataFrame, listed: int = 12) -> DataFrame:
    """For each model with a price and features, the cheapest other model that has all its features for less.

    Features are the parts of ``spec`` between slashes.  Ties go to the
    smallest name; both ``alternative`` columns are NULL where nothing cheaper
    has every feature.

    Models with equal features share one answer, so only the cheapest model of
    each feature set is a candidate.  It is filed under every selection of its
    features, and a model looks up its own: the work grows with the number of
    feature sets, not with pairs of them.  Sets of more than ``listed``
    features have too many selections; they are compared with the sets that
    share their rarest feature instead.

    The candidates are stored in order of price and name first, so that the
    large aggregate keeps one number per selection.
    """
    features = F.filter(F.transform(F.split("spec", "/"), strip), lambda f: f != "")
    models = (snapshot.select("model_name", parse_won(F.col("price_text")).alias("price"),
                              F.sort_array(F.array_distinct(features)).alias("features"))
              .where(F.col("price").isNotNull() & (F.size("features") > 0))
              .withColumn("needs", F.array_join("features", "/")))
    sets = models.groupBy("needs", "features").agg(F.min(F.struct("price", "model_name")).alias("offer"))
    sets = reliable_checkpoint(sets.orderBy("offer").withColumn("place", F.monotonically_increasing_id()))
    narrow, wide = sets.where(F.size("features") <= listed), sets.where(F.size("features") > listed)
    offers = narrow.select(F.explode(_subsets(F.col("features"))).alias("needs"), "place").where(F.col("needs") != "")
    first = offers.unionByName(_offers_of_wide_sets(sets, wide)).groupBy("needs").agg(F.min("place").alias("place"))
    cheapest = sets.select("needs").join(first, "needs").join(sets.select("place", "offer"), "place")
    cheaper = F.col("offer.price") < F.col("price")
    return models.select("model_name", "price", "needs").join(cheapest, "needs").select(
        "model_name", "price", F.when(cheaper, F.col("offer.model_name")).alias("alternative"),
        F.when(cheaper, F.col("offer.price")).alias("alternative_price"))
