"""Admin grant reconciliation for one role.

A roster grant ``(user, OU)`` is satisfied by a held grant of the role whose
lower-cased assignee equals ``user`` exactly and whose OU equals ``OU``, two
null OUs counting as equal.  The roster side is not lower-cased, so a
mixed-case roster user is never satisfied, and a grant on a parent OU does not
count.  Nothing is ever revoked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions.columns import ancestor_paths
from rostersync.operators.joins import spread_join


def snapshot_role_grants(grants: DataFrame, role: str) -> DataFrame:
    """Held grants of one role (exact name), whole-directory grants included."""
    return grants.filter(F.col("role_name") == F.lit(role)).select(
        "role_assignment_id", "assigned_to", "assigned_to_lower", "assigned_org_unit"
    )


# Stands for a null OU inside a grant key; no real OU path holds this text.
NULL_OU = "\u0000null-ou"


def grant_key(person: Column | str, org_unit: Column | str) -> Column:
    """One text key for ``(person, OU)`` in which two null OUs are equal."""
    p = F.col(person) if isinstance(person, str) else person
    o = F.col(org_unit) if isinstance(org_unit, str) else org_unit
    return F.concat(p, F.lit("\u0001"), F.coalesce(o, F.lit(NULL_OU)))


def _keyed_roster(roster_admins: DataFrame) -> DataFrame:
    return roster_admins.withColumn("__rk", grant_key("admin_email", "org_unit"))


def match_admins(roster_admins: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Each roster grant with every held grant satisfying it (left join).

    Joined on one ``(person, OU)`` key through :func:`spread_join`, so a grant
    repeated on a large share of the roster doesn't pile into one task.
    """
    g = role_grants.select(
        "role_assignment_id", "assigned_to", "assigned_to_lower", "assigned_org_unit"
    ).withColumn("__gk", grant_key("assigned_to_lower", "assigned_org_unit"))
    return spread_join(_keyed_roster(roster_admins), g, "__rk", "__gk", "left").select(
        "admin_email",
        "org_unit",
        "region",
        "assigned_to",
        "assigned_org_unit",
        F.col("role_assignment_id").isNotNull().alias("in_directory"),
    )


def admins_to_create(roster_admins: DataFrame, role_grants: DataFrame) -> DataFrame:
    """The ``admin_create`` change set: roster grants no held grant satisfies.

    Held keys are made distinct before the anti join, so the build side
    holds each key once; often repeated roster grants are treated as in :func:`match_admins`.
    """
    held = (
        role_grants.select(grant_key("assigned_to_lower", "assigned_org_unit").alias("__gk"))
        .filter(F.col("__gk").isNotNull())
        .distinct()
    )
    return spread_join(_keyed_roster(roster_admins), held, "__rk", "__gk", "left_anti").select(
        "admin_email", "org_unit", "region"
    )


def unrequested_admin_grants(role_grants: DataFrame, roster_admins: DataFrame) -> DataFrame:
    """Held grants of the role that no roster row asks for."""
    asked = (
        roster_admins.select(grant_key("admin_email", "org_unit").alias("__rk"))
        .filter(F.col("__rk").isNotNull())
        .distinct()
    )
    held = role_grants.withColumn("__gk", grant_key("assigned_to_lower", "assigned_org_unit"))
    return spread_join(held, asked, "__gk", "__rk", "left_anti").select(
        "role_assignment_id", "assigned_to", "assigned_org_unit"
    )


def parent_only_admin_grants(creates: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Grants to create although the person holds the role on an ancestor OU.

    Each create is expanded to its proper ancestor OUs, which turns the
    prefix test into an equi-join on ``(person, ancestor)``.
    """
    wanted = (
        creates.filter(F.col("org_unit").isNotNull())
        .select("admin_email", "org_unit")
        .distinct()
        .select(
            "admin_email",
            "org_unit",
            F.explode(ancestor_paths("org_unit", include_self=False)).alias("held_org_unit"),
        )
    )
    held = (
        role_grants.filter(F.col("assigned_org_unit").isNotNull())
        .select(
            F.col("assigned_to_lower").alias("admin_email"),
            F.col("assigned_org_unit").alias("held_org_unit"),
        )
        .distinct()
    )
    return wanted.join(held, ["admin_email", "held_org_unit"]).select(
        "admin_email", "org_unit", "held_org_unit"
    )


def apply_admin_grants(role_grants: DataFrame, creates: DataFrame, role: str) -> DataFrame:
    """Next set of held grants: held plus created, one row per (person, OU)."""
    held = role_grants.select("assigned_to", "assigned_org_unit")
    added = creates.select(
        F.col("admin_email").alias("assigned_to"), F.col("org_unit").alias("assigned_org_unit")
    )
    return (
        held.unionByName(added)
        .distinct()
        .withColumn("role_name", F.lit(role))
    )


def admin_grant_coverage(
    roster_admins: DataFrame, next_grants: DataFrame, org_units: DataFrame
) -> DataFrame:
    """What each roster admin can reset after the admin cycle.

    Per person named by the roster (lower-cased): ``ou_grants``, the distinct
    OUs of their grants; ``directory_wide``, whether one grant has no OU
    (whole-directory scope); ``units_covered``, the org units of the tree that
    some grant covers (the unit or an ancestor of it; the root covers every
    path, a whole-directory grant every unit).  Units are counted once per
    covering OU; of a person's grants only the outermost ones count, whose
    subtrees are apart, so their counts add up and no grant meets single units.
    """
    people = roster_admins.select(F.lower("admin_email").alias("person")).distinct()
    grants = (
        next_grants.select(
            F.lower("assigned_to").alias("person"), F.col("assigned_org_unit").alias("ou")
        )
        .distinct()
        .join(people, "person", "left_semi")
    )
    per_person = grants.groupBy("person").agg(
        F.countDistinct("ou").cast("bigint").alias("ou_grants"),
        F.max(F.col("ou").isNull()).alias("directory_wide"),
    )
    subtree_sizes = (
        org_units.select("orgUnitPath").distinct()
        .select(F.explode(ancestor_paths("orgUnitPath")).alias("ou"))
        .groupBy("ou").agg(F.count("*").alias("units"))
    )
    under = grants.filter(F.col("ou").isNotNull()).select(
        "person", F.col("ou").alias("inner"), F.explode(ancestor_paths("ou", include_self=False)).alias("ou")
    )
    nested = under.join(grants, ["person", "ou"], "left_semi").select("person", F.col("inner").alias("ou"))
    outermost = grants.filter(F.col("ou").isNotNull()).join(nested, ["person", "ou"], "left_anti")
    covered = outermost.join(subtree_sizes, "ou").groupBy("person").agg(F.sum("units").alias("some_units"))
    total = org_units.agg(F.countDistinct("orgUnitPath").alias("all_units"))
    return (
        people.join(per_person, "person", "left")
        .join(covered, "person", "left")
        .crossJoin(F.broadcast(total))  # one row
        .withColumn("units_covered", F.when(F.col("directory_wide"), F.col("all_units")).otherwise(F.col("some_units")))
        .select(
            "person",
            F.coalesce("ou_grants", F.lit(0)).cast("bigint").alias("ou_grants"),
            F.coalesce("directory_wide", F.lit(False)).alias("directory_wide"),
            F.coalesce("units_covered", F.lit(0)).cast("bigint").alias("units_covered"),
        )
    )


def admin_access_review(role_grants: DataFrame, directory: DataFrame, accounts: DataFrame) -> DataFrame:
    """For every held grant: is its holder active, is it redundant, how many active pupils it reaches.

    ``directory`` has the accounts of all domains, ``accounts`` the pupils.  A grant is
    redundant if its holder has a wider one, or an equal one with a smaller id.  Pupils are
    counted per org unit once, and grants look the number up.
    """
    holders = directory.select(
        F.col("primary_email").alias("assigned_to_lower"),
        F.when(F.col("is_suspended"), "suspended").otherwise("active").alias("holder"))
    scopes = role_grants.filter(F.col("assigned_to_lower").isNotNull()).groupBy(
        F.col("assigned_to_lower").alias("p"), F.col("assigned_org_unit").alias("u")
    ).agg(F.min("role_assignment_id").alias("first_id"))
    everywhere = scopes.filter(F.col("u").isNull()).select("p", F.lit(True).alias("everywhere"))
    nested = (
        scopes.select("p", F.col("u").alias("inner"), F.explode(ancestor_paths("u", include_self=False)).alias("u"))
        .join(scopes, ["p", "u"], "left_semi").select("p", F.col("inner").alias("u")).distinct()
        .withColumn("nested", F.lit(True))
    )
    scopes = scopes.join(everywhere, "p", "left").join(nested, ["p", "u"], "left").select(
        "p", "u", "first_id",
        ((F.col("everywhere") & F.col("u").isNotNull()) | F.coalesce("nested", F.lit(False))).alias("covered"))
    active = accounts.filter(~F.coalesce("is_suspended", F.lit(False)))
    reached = (
        active.groupBy("org_unit_path").agg(F.count("*").alias("n"))
        .select(F.explode(ancestor_paths("org_unit_path")).alias("assigned_org_unit"), "n")
        .groupBy("assigned_org_unit").agg(F.sum("n").alias("under"))
    )
    same = F.col("assigned_to_lower").eqNullSafe(F.col("p")) & F.col("assigned_org_unit").eqNullSafe(F.col("u"))
    return (
        role_grants.join(holders, "assigned_to_lower", "left")
        .join(scopes, same, "left")
        .join(reached, "assigned_org_unit", "left")
        .crossJoin(F.broadcast(active.agg(F.count("*").alias("all_pupils"))))  # one row
        .select(
            "role_assignment_id", "assigned_to", "assigned_org_unit",
            F.coalesce("holder", F.lit("missing")).alias("holder"),
            F.coalesce(F.coalesce("covered", F.lit(False)) | (F.col("role_assignment_id") > F.col("first_id")),
                       F.lit(False)).alias("redundant"),
            F.when(F.col("assigned_org_unit").isNull(), F.col("all_pupils"))
            .otherwise(F.coalesce("under", F.lit(0))).alias("active_pupils"))
    )


def reset_helpers(pupils: DataFrame, grants: DataFrame, directory: DataFrame) -> DataFrame:
    """For every active pupil, how many admins can reset the password, and where the nearest ones sit.

    ``grants`` are held grants (assigned_to, assigned_org_unit); a null unit is the whole
    directory.  An admin counts if ``directory`` has an account of that name which isn't
    suspended.  Of an admin's grants only the outermost count towards ``admins``, so the
    numbers of the units above a pupil add up and no grant meets single pupils.
    """
    active = directory.where(~F.coalesce("is_suspended", F.lit(False))).select(F.col("primary_email").alias("admin"))
    held = grants.select(F.lower("assigned_to").alias("admin"), F.col("assigned_org_unit").alias("unit")).distinct().join(
        active, "admin", "left_semi")
    everywhere = held.where(F.col("unit").isNull()).select("admin")
    local = held.where(F.col("unit").isNotNull())
    nested = (
        local.select("admin", F.col("unit").alias("inner"), F.explode(ancestor_paths("unit", include_self=False)).alias("unit"))
        .join(local, ["admin", "unit"], "left_semi").select("admin", F.col("inner").alias("unit"), F.lit(True).alias("covered"))
        .union(local.join(everywhere, "admin", "left_semi").select("admin", "unit", F.lit(True))).distinct()
    )
    units = local.join(nested, ["admin", "unit"], "left").groupBy("unit").agg(
        F.count("*").alias("here"), F.count_if(F.col("covered").isNull()).alias("outermost"))
    staying = pupils.where(~F.coalesce("is_suspended", F.lit(False))).select("primary_email", "org_unit_path")
    paths = (
        staying.select("org_unit_path").distinct()
        .select(F.col("org_unit_path").alias("path"), F.explode(ancestor_paths("org_unit_path")).alias("unit"))
        .join(units, "unit").groupBy("path")
        .agg(F.sum("outermost").alias("above"), F.max(F.struct(F.length("unit").alias("n"), "unit", "here")).alias("nearest"))
    )
    return (
        staying.join(paths, F.col("org_unit_path") == F.col("path"), "left")
        .crossJoin(F.broadcast(everywhere.agg(F.count("*").alias("everywhere"))))  # one row
        .select("primary_email", "org_unit_path",
                (F.coalesce("above", F.lit(0)) + F.col("everywhere")).alias("admins"),
                F.col("nearest.unit").alias("nearest_unit"),
                F.coalesce("nearest.here", "everywhere").alias("nearest_admins"))
    )
