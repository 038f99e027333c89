"""Which ads lead to purchases: the last click before a purchase gets the credit.

Clicks and purchases of a user are put on one timeline, along which the latest
click is carried forward. The timeline is scanned in chunks, so a user with very many
events is spread over tasks, and no click is joined with every purchase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.scan import running_aggregate, time_chunk
from eventlens.plans import clicks
from eventlens.sources.tables import events

BUY = "buy"
CREDIT_S = 86_400


def credit_purchases(clicks: DataFrame, purchases: DataFrame, within: int = CREDIT_S) -> DataFrame:
    """Add ``ad_id`` to purchases: the ad of the buyer's latest click up to ``within`` s earlier, else null.

    Both have ``user_id``, ``epoch_s`` and ``seq``. A click in the same second as the
    purchase counts as earlier; of clicks in one second, the last to arrive is the latest.
    """
    click = F.struct("epoch_s", "seq", "ad_id")
    timeline = clicks.select("user_id", "epoch_s", "seq", F.lit(0).alias("_step"), click.alias("_click")).unionByName(
        purchases.select("user_id", "epoch_s", "seq", F.lit(1).alias("_step")), allowMissingColumns=True)
    latest = running_aggregate(timeline, ["user_id"], ["epoch_s", "_step", "seq"], F.col("_click"), "_latest", how="max",
                               chunk=time_chunk("epoch_s"))
    recent = F.col("_latest.epoch_s") >= F.col("epoch_s") - within
    return latest.where("_step = 1").select("user_id", "epoch_s", "seq", F.when(recent, F.col("_latest.ad_id")).alias("ad_id"))


def ad_purchase_attribution_job(spark: SparkSession, data_dir: str, within: int = CREDIT_S) -> DataFrame:
    """Per ad: capped clicks, the users behind them, purchases credited to the ad and their buyers."""
    kept = clicks.click_cap(spark, data_dir).select("user_id", "ad_id", "epoch_s", "seq")
    shop = events(spark, data_dir, "shop_events", ["user_id", "behavior", "epoch_s"])
    credited = credit_purchases(kept, shop.where(F.col("behavior") == BUY), within).where("ad_id is not null")
    both = kept.select("ad_id", "user_id", F.lit(1).alias("c"), F.lit(0).alias("p")).union(
        credited.select("ad_id", "user_id", F.lit(0), F.lit(1)))
    by_user = both.groupBy("ad_id", "user_id").agg(F.sum("c").alias("c"), F.sum("p").alias("p"))
    return by_user.groupBy("ad_id").agg(F.sum("c").alias("clicks"), F.count("*").alias("clickers"),
                                        F.sum("p").alias("purchases"), F.count_if(F.col("p") > 0).alias("buyers"))


AD_PURCHASE_ATTRIBUTION_SQL = f"""
WITH clicks AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, (epoch_s + 28800) // 86400 ORDER BY epoch_s, seq) AS n
                   FROM (SELECT DISTINCT * FROM ad_clicks)) WHERE n <= 100
),
credited AS (
    SELECT (SELECT arg_max(ad_id, (c.epoch_s, c.seq)) FROM clicks c
            WHERE c.user_id = b.user_id AND c.epoch_s BETWEEN b.epoch_s - 86400 AND b.epoch_s) AS ad_id, user_id
    FROM (SELECT DISTINCT * FROM shop_events) b WHERE behavior = 'buy'
)
SELECT ad_id, count(*) AS clicks, count(DISTINCT user_id) AS clickers,
       (SELECT count(*) FROM credited p WHERE p.ad_id = k.ad_id) AS purchases,
       (SELECT count(DISTINCT user_id) FROM credited p WHERE p.ad_id = k.ad_id) AS buyers
FROM clicks k GROUP BY ad_id
"""
