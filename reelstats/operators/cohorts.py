"""Retention of raters by the month in which they began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import event_seconds


def rating_cohorts(ratings: DataFrame) -> DataFrame:
    """cohort_month, months_after, users, share: how many of the users whose
    first rating fell into a month rated again so many months later.

    Ratings count whatever their score; rows without a user or a plausible
    time are left out. A user's months are gathered as a set, so a user with
    very many ratings is reduced before the shuffle.
    """
    # Months since the year 0, from the day alone, so that the session's time zone plays no part.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(event_seconds(F.col("epoch_s")) / 86400).cast("int"))
    months = (ratings.filter(F.col("user_id").isNotNull()).select("user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
              .filter(F.col("month").isNotNull()).groupBy("user_id").agg(F.collect_set("month").alias("months")))
    first = F.array_min("months")
    counts = (months.select(first.alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_after")).agg(F.count(F.lit(1)).alias("users")))
    whole = counts.filter("months_after = 0").select("cohort", F.col("users").alias("all_users"))
    label = F.concat_ws("-", F.lpad(F.floor(F.col("cohort") / 12).cast("string"), 4, "0"), F.lpad((F.col("cohort") % 12 + 1).cast("string"), 2, "0"))
    return counts.join(whole, "cohort").select(
        label.alias("cohort_month"), "months_after", "users", (F.col("users") / F.col("all_users")).alias("share"))
