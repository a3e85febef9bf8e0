"""How many accounts awaited a change on each past day.

An action lasts from the day on which roster and account called for it until one of them
changes.  Each such period becomes two events, +1 on its first day and -1 on the day after
its last.  Running sums of the events over the days give the counts, so no table has a row
for each account and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rostersync.functions.columns import flag_on
from rostersync.operators.history import STATE
from rostersync.operators.users import ACTIONS, classify

_VALUES = ["region", "firstname", "lastname", "org", "suspended"]


def utc_date(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))


def action_periods(roster: DataFrame, history: DataFrame) -> DataFrame:
    """(email, region, action, day, until): the action due for an email at the end of each day from ``day`` on.

    ``until`` is the first day on which that may have changed, null if there is none.  Of a
    day's roster rows and account states only the last count.  Roster rows that tie for
    the last all count.
    """
    rows = roster.where(F.col("email").isNotNull() & F.col("updated_at").isNotNull())
    newest = rows.groupBy("email", utc_date("updated_at").alias("day")).agg(F.max("updated_at").alias("at"))
    states = history.groupBy(
        F.col("primary_email").alias("email"), F.coalesce(utc_date("valid_from"), F.lit("0001-01-01").cast("date")).alias("day")
    ).agg(F.max(F.struct("valid_from", F.struct("primary_email", *STATE).alias("account"))).alias("state"))
    by_day = W.partitionBy("email").orderBy("day")
    timeline = (
        newest.unionByName(states, allowMissingColumns=True)
        .groupBy("email", "day").agg(F.max("at").alias("at"), F.max("state.account").alias("account"))
        .select("email", "day", F.last("at", ignorenulls=True).over(by_day).alias("at"),
                F.last("account", ignorenulls=True).over(by_day).alias("account"), F.lead("day").over(by_day).alias("until"))
        .where(F.col("at").isNotNull())
    )
    versions = rows.select("email", F.col("updated_at").alias("at"), *_VALUES).distinct()
    matched = timeline.join(versions, ["email", "at"]).select(
        "email", "day", "until", *_VALUES, "account.*", F.col("account").isNotNull().alias("in_directory"),
        flag_on("suspended").alias("want_suspended"))
    return classify(matched).where(F.col("outcome").isin(*ACTIONS)).select(
        "email", "region", F.col("outcome").alias("action"), "day", "until").distinct()


def daily_sync_backlog(roster: DataFrame, history: DataFrame) -> DataFrame:
    """(day, region, action, accounts): emails that awaited a create or an update at the end of each day.

    Days run from the earliest to the latest ``updated_at`` of the roster.  ``history`` has the
    managed accounts' states over time.
    """
    periods = action_periods(roster, history)
    starts, ends = ((F.struct(F.col(day).alias("day"), F.lit(n).alias("n"))) for day, n in (("day", 1), ("until", -1)))
    last = roster.agg(F.max(utc_date("updated_at")).alias("last"))  # one row
    changes = (
        periods.select("region", "action", F.explode(F.array(starts, ends)).alias("e"))
        .groupBy("region", "action", "e.day").agg(F.sum("e.n").alias("n"))
        .join(F.broadcast(last), F.col("day") <= F.col("last"))
    )
    by_day = W.partitionBy("region", "action").orderBy("day")
    return (
        changes.withColumn("accounts", F.sum("n").over(by_day))
        .withColumn("through", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("last")))
        .where("accounts > 0")
        .select(F.explode(F.sequence("day", "through")).alias("day"), "region", "action", "accounts")
    )
