"""What shoppers do with items: how far they get with one, and which others they buy beside it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n
from eventlens.sources.tables import read_table

VIEW, CART, BUY = "pv", "cart", "buy"
TOP = 5
# A buyer of more different items than this is a heavy one, whose pairs are not written out.
HEAVY_ITEMS = 300


def shopping_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, the users who viewed it, then put it in the cart, and then bought it.

    A user got as far as the purchase if a cart event lies between the first view and the last
    purchase, so least and greatest times are enough and nothing is sorted.
    """
    rows = read_table(spark, data_dir, "shop_events").select("user_id", "item_id", "behavior", "epoch_s")
    def time(step: str):
        return F.when(F.col("behavior") == step, F.col("epoch_s"))
    reached = (rows.where(F.col("behavior").isin(VIEW, CART, BUY)).groupBy("user_id", "item_id")
               .agg(F.min(time(VIEW)).alias("viewed"), F.max(time(CART)).alias("carted"), F.max(time(BUY)).alias("bought"))
               .where("viewed is not null"))
    carts = rows.where(F.col("behavior") == CART).select("user_id", "item_id", "epoch_s")
    buyers = (carts.join(reached.where("bought >= viewed"), ["user_id", "item_id"]).where("epoch_s between viewed and bought")
              .select("user_id", "item_id").distinct().groupBy("item_id").agg(F.count("*").alias("buyers")))
    counts = reached.groupBy("item_id").agg(F.count("*").alias("viewers"), F.count_if(F.col("carted") >= F.col("viewed")).alias("carters"))
    return counts.join(buyers, "item_id", "left").select("item_id", "viewers", "carters", F.coalesce("buyers", F.lit(0)).alias("buyers"))


def _shared_buyers(bought: DataFrame) -> DataFrame:
    """How many users bought both of two items, in both orders; an item is also paired with itself."""
    other = bought.select("user_id", F.col("item_id").alias("other_item_id"))
    return bought.join(other, "user_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("users"))


def bought_together(bought: DataFrame, top: int = TOP, heavy: int = HEAVY_ITEMS) -> DataFrame:
    """For each item, the ``top`` others that most of its buyers bought too; ties go to the smaller id.

    ``bought`` has distinct pairs of ``user_id`` and ``item_id``. The pairs of a buyer of up to ``heavy`` items
    are counted one by one. For the few buyers of more, items that the same ones of them bought form a class. Their
    classes are counted in pairs, not their items: only the smallest items of a class can be among the first.
    """
    sizes = bought.groupBy("user_id").agg(F.count("*").alias("n"))
    light = _shared_buyers(bought.join(sizes.where(F.col("n").between(2, heavy)), "user_id").select("user_id", "item_id"))
    light = light.where("item_id != other_item_id")

    by_heavy = bought.join(sizes.where(F.col("n") > heavy), "user_id").select("user_id", "item_id")
    # Sums of hashes stand for the set of an item's heavy buyers.
    buyers = [F.sum(F.xxhash64("user_id", F.lit(k)).cast("decimal(38,0)")).alias(f"h{k}") for k in range(2)]
    signed = by_heavy.groupBy("item_id").agg(*buyers)
    classes = signed.join(signed.groupBy("h0", "h1").agg(F.min("item_id").alias("class")), ["h0", "h1"]).select("item_id", "class")
    leaders = by_heavy.join(classes.where("item_id = class").select("item_id"), "item_id")
    shared = _shared_buyers(leaders).select(F.col("item_id").alias("class"), F.col("other_item_id").alias("other_class"), "users")

    def named(column: str, name: str) -> DataFrame:
        return classes.select(F.col("item_id").alias(column), F.col("class").alias(name))
    counted = (light.join(named("item_id", "class"), "item_id", "left").join(named("other_item_id", "other_class"), "other_item_id", "left")
               .join(shared.withColumnRenamed("users", "more"), ["class", "other_class"], "left")
               .select("item_id", "other_item_id", (F.col("users") + F.coalesce("more", F.lit(0))).alias("users")))
    # One more than asked for, since an item is in its own class.
    first = top_n(named("other_item_id", "other_class"), ["other_class"], [F.asc("other_item_id")], top + 1, "place").drop("place")
    listed = top_n(shared.join(first, "other_class"), ["class"], [F.desc("users"), F.asc("other_item_id")], top + 1, "place")
    beside = classes.select("item_id", "class").join(listed.select("class", "other_item_id", "users"), "class").where("item_id != other_item_id")
    both = counted.union(beside.select("item_id", "other_item_id", "users")).groupBy("item_id", "other_item_id").agg(F.max("users").alias("users"))
    return top_n(both, ["item_id"], [F.desc("users"), F.asc("other_item_id")], top, "rank").select("item_id", "rank", "other_item_id", "users")


def items_bought_together_job(spark: SparkSession, data_dir: str, top: int = TOP) -> DataFrame:
    """For each item, the five others most often bought by the same users."""
    rows = read_table(spark, data_dir, "shop_events")
    return bought_together(rows.where(F.col("behavior") == BUY).select("user_id", "item_id").distinct(), top)


SHOPPING_FUNNEL_SQL = """
WITH v AS (SELECT user_id, item_id, min(epoch_s) AS t FROM shop_events WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT user_id, item_id, min(epoch_s) AS t FROM shop_events JOIN v USING (user_id, item_id)
      WHERE behavior = 'cart' AND epoch_s >= t GROUP BY ALL),
b AS (SELECT DISTINCT user_id, item_id FROM shop_events JOIN c USING (user_id, item_id) WHERE behavior = 'buy' AND epoch_s >= t)
SELECT item_id, count(*) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers
FROM v LEFT JOIN c USING (user_id, item_id) LEFT JOIN b USING (user_id, item_id) GROUP BY item_id
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM shop_events WHERE behavior = 'buy'),
p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS users
      FROM b a JOIN b o ON a.user_id = o.user_id AND a.item_id <> o.item_id GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id)::INT AS rank, other_item_id, users
FROM p QUALIFY rank <= 5
"""
