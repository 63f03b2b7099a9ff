"""Referral programme: whom each original inviter brought in, and what that earned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.marketing import non_test
from marketlens.session import materialize


def inviters(members: DataFrame) -> DataFrame:
    """id and inviter of each member; NULL for none, for oneself and for absent members."""
    present = non_test(members).select("id", "referal_user")
    known = present.select(F.col("id").alias("inviter"))
    wanted = F.when(F.col("referal_user") != F.col("id"), F.col("referal_user"))
    return present.select("id", wanted.alias("wanted")).join(
        known, F.col("wanted") == F.col("inviter"), "left").select("id", "inviter")


def chain_ends(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """``node``, the ``top`` it descends from and its ``distance``; tops themselves have distance 0.

    Every pass doubles how far each node has looked up, so a chain of n nodes takes log2(n)
    joins. Nodes above which the chain closes to a circle have no top and are left out: depths
    have no gaps, so when a pass brings no node to a top, only circles are left.
    """
    steps = materialize(parents.select(
        F.col(node).alias("node"), F.coalesce(parent, node).alias("at"),
        F.col(parent).isNotNull().cast("long").alias("distance"), F.col(parent).isNull().alias("ended")))
    left = steps.where(~F.col("ended")).count()
    while left:
        ahead = steps.select(F.col("node").alias("at"), F.col("at").alias("next"),
                             F.col("distance").alias("further"), F.col("ended").alias("next_ended"))
        climbing = steps.where(~F.col("ended")).join(ahead, "at").select(
            "node", F.col("next").alias("at"), (F.col("distance") + F.col("further")).alias("distance"),
            F.col("next_ended").alias("ended"))
        steps = materialize(steps.where("ended").union(climbing))
        before, left = left, steps.where(~F.col("ended")).count()
        if left == before:
            break
    return steps.where("ended").select(F.col("node").alias(node), F.col("at").alias("top"), "distance")


def referral_report(members: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per original inviter: members brought in, directly and in all, their revenue and spend."""
    below = chain_ends(inviters(members), "id", "inviter").where("distance > 0")
    # Money is summed per member first, so a member with many rows is one row in the join.
    money = metrics.groupBy(F.col("user_id").alias("id")).agg(
        F.sum("revenue").alias("revenue"), F.sum("spent").alias("spent"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("decimal(38,2)").alias(name)
    return below.join(money, "id", "left").groupBy(F.col("top").alias("origin_id")).agg(
        F.count_if(F.col("distance") == 1).alias("direct"), F.count(F.lit(1)).alias("total"),
        F.max("distance").cast("int").alias("depth"), total("revenue"), total("spent"))
