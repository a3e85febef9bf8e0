"""Find addresses that differ by one typing error, without comparing all pairs.

Each address is indexed under itself and under every text that is left when one of its
characters is deleted.  Two addresses one error apart always share such a text, and from
where and what was deleted follows whether it really is one error:

* one of them is the shared text itself: a character was added or is missing;
* both lost a character at the same place: it was replaced;
* both lost the same character at neighbouring places: two characters were swapped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _plain(address: str):
    return F.lower(F.trim(F.col(address)))


def _shortened(addresses: DataFrame, side: str) -> DataFrame:
    """(address, left, at, lost): an address, what is left of it, and what was deleted where (from 1; 0: nothing)."""
    a = F.col("address")
    without = F.transform(F.sequence(F.lit(1), F.length(a)), lambda i: F.struct(
        F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.length(a))).alias("left"),
        i.alias("at"), F.substring(a, i, F.lit(1)).alias("lost")))
    whole = F.array(F.struct(a.alias("left"), F.lit(0).alias("at"), F.lit("").alias("lost")))
    return addresses.select("address", F.explode(F.when(a != "", F.concat(whole, without)).otherwise(whole)).alias("s")).select(
        F.col("address").alias(side), "s.left", F.col("s.at").alias(f"{side}_at"), F.col("s.lost").alias(f"{side}_lost"))


def one_error_apart(some: DataFrame, others: DataFrame) -> DataFrame:
    """All (a, b) of two tables of different addresses (address) with exactly one typing error between them."""
    a, b = F.col("a_at"), F.col("b_at")
    one_error = (a == 0) | (b == 0) | (a == b) | ((F.abs(a - b) == 1) & (F.col("a_lost") == F.col("b_lost")))
    return _shortened(some, "a").join(_shortened(others, "b"), "left").where(
        one_error & (F.col("a") != F.col("b"))).select("a", "b").distinct()


def misspelt_account_emails(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """(email, primary_email, same_name): roster emails that miss an account by one typing error.

    Case and outer spaces don't count.  Addresses that have an equal on the other side are
    left out.  ``same_name`` tells whether a roster row of the email has the account's names.
    """
    emails = roster.where(F.col("email").isNotNull()).select("email", _plain("email").alias("address")).distinct()
    known = accounts.select("primary_email", "given_name", "family_name", _plain("primary_email").alias("address"))
    wanted, held = emails.select("address").distinct(), known.select("address").distinct()
    pairs = one_error_apart(wanted.join(held, "address", "left_anti"), held.join(wanted, "address", "left_anti"))
    named = roster.select("email", "firstname", "lastname").distinct()
    same = F.col("firstname").eqNullSafe(F.col("given_name")) & F.col("lastname").eqNullSafe(F.col("family_name"))
    return (
        pairs.join(emails.withColumnRenamed("address", "a"), "a").join(known.withColumnRenamed("address", "b"), "b")
        .join(named, "email").groupBy("email", "primary_email").agg(F.max(same).alias("same_name"))
    )
