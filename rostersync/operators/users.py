"""Account reconciliation: pair roster rows with directory accounts and classify.

A roster row pairs with every account whose ``primary_email`` equals its
``email`` exactly (case and spaces count; a null email pairs with nothing).
Each row or pair then gets one outcome:

========  ==========================================================
dropped   suspended exactly ``on`` and the account is suspended
create    no account, and suspended exactly ``off``
update    an account whose first name, last name, org unit or
          suspension differs; a null on either side is a difference
none      anything else
========  ==========================================================

The three change sets and all per-region reports are projections of that
one classified join, so it is computed once and shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostersync.functions.columns import differs, email_domain, flag_on
from rostersync.operators.joins import spread_join
from rostersync.sources.schemas import ACCOUNT_COLUMNS

CREATE_COLUMNS = [
    "email",
    "firstname",
    "lastname",
    "suspended",
    "org",
    "password",
    "changepassword",
    "region",
]
UPDATE_COLUMNS = [
    "primary_email",
    "firstname",
    "lastname",
    "suspended",
    "org",
    "changepassword",
    "region",
]
ACTIONS = ("create", "update")


def of_domain(accounts: DataFrame, domain: str) -> DataFrame:
    """The rows of one domain's accounts (the part after ``@``, case ignored)."""
    return accounts.filter(email_domain("primary_email") == F.lit(domain.lower()))


def snapshot_domain_users(accounts: DataFrame, domain: str) -> DataFrame:
    """The accounts of one domain."""
    return of_domain(accounts, domain).select(*ACCOUNT_COLUMNS)


def match_users(roster: DataFrame, accounts: DataFrame, how: str = "left") -> DataFrame:
    """Left (or inner) join of roster rows to accounts on the exact email.

    Adds ``in_directory`` (paired) and ``want_suspended`` (suspended is
    exactly ``on``).  Repeated keys on either side multiply rows.  Rows without
    an email, and emails repeated on very many rows, don't pile into one task
    (:func:`~rostersync.operators.joins.spread_join`).
    """
    return (
        spread_join(roster, accounts.select(*ACCOUNT_COLUMNS), "email", "primary_email", how)
        .withColumn("in_directory", F.col("primary_email").isNotNull())
        .withColumn("want_suspended", flag_on("suspended"))
    )


def classify(matched: DataFrame) -> DataFrame:
    """Add ``outcome`` and the per-attribute change and null flags."""
    first = differs("firstname", "given_name")
    last = differs("lastname", "family_name")
    org = differs("org", "org_unit_path")
    susp = differs("want_suspended", "is_suspended")
    dropped = F.col("want_suspended") & F.coalesce(F.col("is_suspended"), F.lit(False))
    create = ~F.col("in_directory") & F.col("suspended").eqNullSafe("off")
    update = F.col("in_directory") & (first | last | org | susp)
    return (
        matched.withColumn(
            "outcome",
            F.when(dropped, "dropped")
            .when(create, "create")
            .when(update, "update")
            .otherwise("none"),
        )
        .withColumn("first_name_changed", first)
        .withColumn("last_name_changed", last)
        .withColumn("org_unit_changed", org)
        .withColumn("suspension_changed", susp)
    )


def classify_users(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """:func:`match_users` followed by :func:`classify`."""
    return classify(match_users(roster, accounts))


def classify_pairs(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rows of :func:`classify_users` that have an account, by an inner join."""
    return classify(match_users(roster.filter(F.col("email").isNotNull()), accounts, "inner"))


def classify_new(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """The roster rows of :func:`classify_users` with outcome ``create``, by an anti join."""
    active = roster.filter(F.col("suspended") == "off")
    return spread_join(active, accounts.select("primary_email"), "email", "primary_email", "left_anti").withColumn(
        "outcome", F.lit("create"))


def user_actions(classified: DataFrame) -> DataFrame:
    """``email, region, action`` for every row or pair to create or update."""
    return classified.filter(F.col("outcome").isin(*ACTIONS)).select(
        "email", "region", F.col("outcome").alias("action")
    )


def users_to_create(classified: DataFrame, keep_version: bool = False) -> DataFrame:
    """The ``user_create`` change set, roster values exactly as stored."""
    cols = CREATE_COLUMNS + (["updated_at"] if keep_version else [])
    return classified.filter(F.col("outcome") == "create").select(*cols)


def users_to_update(classified: DataFrame, keep_version: bool = False) -> DataFrame:
    """The ``user_update`` change set: roster values keyed by the account.

    ``changepassword`` is always ``off``; passwords are not carried.
    """
    cols = [
        F.col(c) if c != "changepassword" else F.lit("off").alias("changepassword")
        for c in UPDATE_COLUMNS
    ]
    if keep_version:
        cols.append(F.col("updated_at"))
    return classified.filter(F.col("outcome") == "update").select(*cols)


def distinct_groups(classified: DataFrame) -> DataFrame:
    """The ``group`` change set: distinct ``(group_email, region)`` of live rows.

    Every row except the dropped ones counts, changed or not; nulls are values.
    """
    return (
        classified.filter(F.col("outcome") != "dropped")
        .select("group_email", "region")
        .distinct()
    )


def region_action_summary(classified: DataFrame) -> DataFrame:
    """Rows per roster region and outcome (dropped, create, update, none)."""
    return classified.groupBy("region", "outcome").agg(F.count("*").alias("rows"))


def update_field_changes(classified: DataFrame) -> DataFrame:
    """Per region: updates, and how many of them change each attribute."""
    def n(flag: str):
        return F.sum(F.col(flag).cast("bigint"))

    return (
        classified.filter(F.col("outcome") == "update")
        .groupBy("region")
        .agg(
            F.count("*").alias("updates"),
            n("first_name_changed").alias("first_name"),
            n("last_name_changed").alias("last_name"),
            n("org_unit_changed").alias("org_unit"),
            n("suspension_changed").alias("suspension"),
        )
    )


def always_updated_accounts(classified: DataFrame) -> DataFrame:
    """Updated pairs with a null compared attribute; they never settle.

    ``null_fields`` lists, in ascending order, the attributes with a null on
    either side in any of the pair's update rows.
    """
    flags = {
        "first_name": F.col("firstname").isNull() | F.col("given_name").isNull(),
        "last_name": F.col("lastname").isNull() | F.col("family_name").isNull(),
        "org_unit": F.col("org").isNull() | F.col("org_unit_path").isNull(),
        "suspension": F.col("is_suspended").isNull(),
    }
    per_pair = (
        classified.filter(F.col("outcome") == "update")
        .groupBy("email", "primary_email")
        .agg(*[F.max(c.cast("int")).alias(k) for k, c in flags.items()])
    )
    names = F.array(*[F.when(F.col(k) == 1, F.lit(k)) for k in sorted(flags)])
    return (
        per_pair.select(
            "email", "primary_email", F.filter(names, lambda x: x.isNotNull()).alias("null_fields")
        ).filter(F.size("null_fields") > 0)
    )


def directory_only_accounts(accounts: DataFrame, roster: DataFrame) -> DataFrame:
    """Accounts no roster row asks for (exact email).  They are never deleted."""
    wanted = roster.select("email").filter(F.col("email").isNotNull()).distinct()
    return accounts.join(
        wanted, accounts["primary_email"] == wanted["email"], "left_anti"
    ).select("primary_email", "org_unit_path", "is_suspended")


def case_only_email_matches(roster: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roster emails that miss an account only by case or surrounding spaces.

    Such a row would create a second account for the same person.
    """
    emails = roster.select("email").filter(F.col("email").isNotNull()).distinct()
    acc = accounts.select("primary_email")
    unmatched = emails.join(acc, emails["email"] == acc["primary_email"], "left_anti")
    def norm(c: str):
        return F.lower(F.trim(F.col(c)))

    return (
        unmatched.withColumn("__n", norm("email"))
        .join(acc.withColumn("__n", norm("primary_email")), "__n")
        .select("email", "primary_email")
    )


def region_root(path: str, ou_prefix: str = "/Students"):
    """``<prefix>/<region>`` of an OU path under the prefix, else null."""
    pattern = "^(\\Q" + ou_prefix.rstrip("/") + "\\E/[^/]+)"
    root = F.regexp_extract(F.col(path), pattern, 1)
    return F.when(root != "", root)


def account_region_moves(classified: DataFrame, ou_prefix: str = "/Students") -> DataFrame:
    """Updates that move an account into another region's OU subtree.

    ``from_ou_root`` is the region root of the account's current OU and
    ``to_ou_root`` that of the roster's OU (null when an OU is outside the
    prefix, e.g. ``/Former``).  Such accounts leave one region group and join
    another when groups are synced.  Of an account's updates only the one that
    is applied counts: the newest, ties ordered by values as in the apply step.
    """
    moved = ~region_root("org_unit_path", ou_prefix).eqNullSafe(region_root("org", ou_prefix))
    values = ["updated_at", "firstname", "lastname", "org", "suspended"]
    applied = (
        classified.filter(F.col("outcome") == "update")
        .groupBy("email", "org_unit_path")
        .agg(F.max(F.struct(*values, "region")).alias("__u"))
        .select("email", "org_unit_path", "__u.org", "__u.region")
    )
    return applied.filter(moved).select(
        "email",
        "region",
        region_root("org_unit_path", ou_prefix).alias("from_ou_root"),
        region_root("org", ou_prefix).alias("to_ou_root"),
    )
