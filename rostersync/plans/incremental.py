"""Prepare the user change sets from what changed since the last run.

A run keeps its complete change rows, each with the roster email that called for it.  The
next run only joins roster and accounts for emails with a newer roster record or account
state.  It replaces their rows and leaves all others as they are.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.operators import users as usr
from rostersync.operators.history import STATE
from rostersync.operators.joins import spread_join
from rostersync.plans.cycles import write_table
from rostersync.sources.change_sets import write_change_sets

VALUES = ["email", "firstname", "lastname", "suspended", "org", "password", "changepassword", "group_email", "region"]


def records_until(roster: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Each email's newest roster rows up to a moment; rows that tie all count."""
    seen = roster.where(F.col("email").isNotNull() & F.col("updated_at").isNotNull())
    if until is not None:
        seen = seen.where(F.col("updated_at") <= F.lit(until))
    newest = seen.groupBy(F.col("email").alias("__email")).agg(F.max("updated_at").alias("__at"))
    # Joined by email alone, the rows lie as later joins on the email need them; none is newer than the newest.
    return spread_join(seen, newest, "email", "__email").where(F.col("updated_at") >= F.col("__at")).drop("__email", "__at")


def accounts_until(history: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Each account's last state up to a moment."""
    seen = history if until is None else history.where(F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(until)))
    return seen.groupBy("primary_email").agg(F.max(F.struct("valid_from", F.struct(*STATE).alias("s"))).alias("last")).select(
        "primary_email", "last.s.*")


def change_rows(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct rows of all user change sets in one form, with the ``owner``, the email that calls for them."""
    classified = usr.classify_users(roster, accounts).where(F.col("region").isNotNull())
    sets = {"user_create": (F.col("outcome") == "create", usr.CREATE_COLUMNS),
            "user_update": (F.col("outcome") == "update", ["email", *usr.UPDATE_COLUMNS[1:]]),
            "group": (F.col("outcome") != "dropped", ["group_email", "region"])}

    def row(name: str, columns: list[str]):
        value = lambda c: F.lit("off") if (name, c) == ("user_update", "changepassword") else F.col(c)
        return F.struct(F.lit(name).alias("change_set"), *(
            (value(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in VALUES))

    rows = F.filter(F.array(*(F.when(chosen, row(name, columns)) for name, (chosen, columns) in sets.items())),
                    lambda r: r.isNotNull())
    # Dealt out by owner, equal rows meet where a table in buckets by owner needs them.
    return classified.select(F.col("email").alias("owner"), F.explode(rows).alias("r")).select("owner", "r.*").repartition(
        "owner").distinct()


def changed_since(roster: DataFrame, history: DataFrame, since: dt.datetime) -> DataFrame:
    """Emails with a newer roster record or account state, as (owner)."""
    return roster.where(F.col("email").isNotNull() & (F.col("updated_at") > F.lit(since))).select(F.col("email").alias("owner")).union(
        history.where(F.col("valid_from") > F.lit(since)).select("primary_email")).distinct()


def bring_up_to_date(last: DataFrame, roster: DataFrame, history: DataFrame, since: dt.datetime, out: str) -> tuple[DataFrame, DataFrame]:
    """This run's complete change rows, and (status, change_set, ...) of those that are new or withdrawn.

    ``last`` are the change rows of the run that saw everything up to ``since``.
    """
    changed = write_table(changed_since(roster, history, since), f"{out}/changed")
    email, account = ((F.col(c) == F.col("owner")) for c in ("email", "primary_email"))
    # Saved, as several steps read them: the roster is only moved once to find them.
    records = write_table(roster.join(changed, email, "left_semi"), f"{out}/records")
    fresh = write_table(change_rows(
        records_until(records),
        accounts_until(history.join(changed, account, "left_semi"))), f"{out}/fresh")
    kept = last.join(changed, "owner", "left_anti")
    now = write_table(kept.unionByName(fresh), f"{out}/changes")
    # A group is called for by many emails: it is new or withdrawn only if no other email keeps it.
    count = lambda rows, name: rows.groupBy("change_set", *VALUES).agg(F.count("*").alias(name))
    sides = {"kept": kept.where("change_set = 'group'"), "before": last.join(changed, "owner", "left_semi"), "after": fresh}
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (count(r, n) for n, r in sides.items()))
    totals = counts.groupBy("change_set", *VALUES).agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in sides))
    status = F.when((F.col("before") == 0) & (F.col("after") > 0), "new").when((F.col("before") > 0) & (F.col("after") == 0), "withdrawn")
    return now, totals.where("kept = 0").withColumn("status", status).where("status is not null").select("status", "change_set", *VALUES)


def change_set_frames(rows: DataFrame) -> dict[str, DataFrame]:
    """The three user change sets of complete change rows, as the sink writes them."""
    of = lambda name: rows.where(F.col("change_set") == name)
    version = F.lit(None).cast("timestamp").alias("updated_at")
    return {
        "user_create": of("user_create").select(*usr.CREATE_COLUMNS, version),
        "user_update": of("user_update").withColumnRenamed("email", "primary_email").select(*usr.UPDATE_COLUMNS, version),
        "group": of("group").select("group_email", "region").distinct(),
    }


def prepare_changes(
    last: DataFrame, roster: DataFrame, history: DataFrame, since: dt.datetime, root: str
) -> DataFrame:
    """Bring the last run's change rows up to date, write this run's change sets and return what differs."""
    now, differing = bring_up_to_date(last, roster, history, since, f"{root}/state")
    write_change_sets(roster.sparkSession, change_set_frames(now), f"{root}/change_sets")
    return differing
