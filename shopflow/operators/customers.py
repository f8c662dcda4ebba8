"""Buyers and products: which channel an order came through, how buyers rank, which products
have the same viewers, and whether payments fit their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators import changes as ch
from shopflow.operators.ordering import last_event_before, score_by_rank

#: Order states that count as bought: paid and finished.
BOUGHT = ("1002", "1004")
#: Time slices of a user's activity, in ms.
SLICE_MS = 3_600_000
#: Items of one user that are paired with each other at a time.
BLOCK = 500


def placed_orders(records: DataFrame) -> DataFrame:
    """order_id, user_id and ordered_es of every order, from the earliest INSERT of its id."""
    parsed = ch.parse_changes(records).where(
        F.col("is_object") & (F.col("table") == "order_info") & (F.col("type") == "INSERT") & F.col("es").isNotNull())
    rows = ch.change_rows(parsed).select(F.col("row")["id"].alias("order_id"), F.col("row")["user_id"].alias("user_id"), "es", *ch.SEQ)
    first = F.min(F.struct("es", *ch.SEQ, "user_id")).alias("first")
    return (rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(first)
            .select("order_id", F.col("first.user_id").alias("user_id"), F.col("first.es").alias("ordered_es")))


def attribute_orders(orders: DataFrame, events: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Each order with the channel and device of its user's last event at or before it.

    ``orders`` has order_id, user_id and ordered_es, and ``events`` uid, ch, mid, ts, partition and
    offset; events without a channel don't count. Orders without such an event keep nulls.
    """
    touches = (events.where(F.col("ch").isNotNull() & F.col("uid").isNotNull())
               .select(F.col("uid").alias("user_id"), F.col("ts").alias("at"), "partition", "offset", "ch", "mid")
               .join(orders.select("user_id").distinct(), "user_id", "left_semi"))
    found = last_event_before(orders.withColumn("at", F.col("ordered_es")), touches, "user_id", "at",
                              ["partition", "offset"], slice_ms)
    return found.select("order_id", "user_id", "ordered_es", "event.ch", "event.mid", F.col("event.at").alias("touch_ts"))


def segment_buyers(orders: DataFrame) -> DataFrame:
    """One row per buyer of ``orders`` (current orders): last_order, orders, spent, and scores from
    1 to 5 of each (recency, frequency, monetary) by exact rank among all buyers."""
    buyers = (orders.where(F.col("order_status").isin(*BOUGHT) & F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.max("create_time").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)").alias("spent")).checkpoint())
    scores = {"recency": "last_order", "frequency": "orders", "monetary": "spent"}
    return buyers.select("*", *[score_by_rank(buyers, column).alias(name) for name, column in scores.items()])


def similar_items(views: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items with the most similar users for each item of ``views`` (item, uid): users of
    both over users of either, exactly; equal similarities by item.

    Pairs come from users who viewed both items. A user's items are cut into blocks, and each pair
    of blocks is a join key of its own, so no task pairs all items of a very active user. Pairs
    are counted before they are shuffled.
    """
    views = views.where("item is not null and uid is not null").distinct()
    users = views.groupBy("item").agg(F.count(F.lit(1)).alias("users"))
    blocks = views.groupBy("uid").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    dealt = (views.join(users, "item").join(blocks, "uid")
             .select("uid", "item", "users", F.pmod(F.xxhash64("item"), "blocks").cast("int").alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner")))
    one = dealt.select("uid", F.col("own").alias("a"), F.col("partner").alias("b"), "item", "users")
    other = dealt.select("uid", F.col("partner").alias("a"), F.col("own").alias("b"),
                         F.col("item").alias("similar_item"), F.col("users").alias("other_users"))
    pairs = (one.join(other, ["uid", "a", "b"]).where("item < similar_item")
             .groupBy("item", "similar_item").agg(F.count(F.lit(1)).alias("both"), F.first("users").alias("users"),
                                                  F.first("other_users").alias("other_users"))
             .select("item", "similar_item", "both", (F.col("both") / (F.col("users") + F.col("other_users") - F.col("both")))
                     .alias("similarity")))
    ways = F.array(F.struct("item", "similar_item"), F.struct(F.col("similar_item").alias("item"), F.col("item").alias("similar_item")))
    best = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar_item")
    return (pairs.select(F.explode(ways).alias("way"), "both", "similarity").select("way.*", "both", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item", "rank", "similar_item", "both", "similarity"))


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Paid ``orders`` (order_id, order_status, total_amount) beside their ``payments`` (order_id,
    total_amount), both current: amounts, number of payments and whether they agree."""
    paid = (orders.where(F.col("order_status").isin(*BOUGHT))
            .select("order_id", F.col("total_amount").alias("order_amount"), F.lit(True).alias("ordered")))
    sums = (payments.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("total_amount").cast("decimal(20,2)").alias("paid_amount")))
    status = (F.when(F.col("payments").isNull(), "no_payment").when(F.col("ordered").isNull(), "no_order")
              .when(F.col("order_amount") == F.col("paid_amount"), "same").otherwise("differs"))
    return (paid.join(sums, "order_id", "full")
            .select("order_id", "order_amount", F.coalesce("payments", F.lit(0)).alias("payments"), "paid_amount",
                    status.alias("status")))
