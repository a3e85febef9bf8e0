"""Saved account snapshots: joins that don't move them, and comparison by digests."""

from pyspark.sql import functions as F

from rostersync.operators import users as usr
from rostersync.sources import account_snapshots as snaps
from tests.conftest import bag

COLUMNS = "primary_email string, given_name string, family_name string, org_unit_path string, is_suspended boolean"


def made_up(spark, n, changed=()):
    """Made-up accounts 0 to n - 1; those in ``changed`` have no given name."""
    return spark.createDataFrame(
        [(f"p{i}@pupils.example.org", None if i in changed else "Ann", "Lee", "/Students/North", i % 2 == 0) for i in range(n)], COLUMNS)


def test_joins_leave_the_bucketed_accounts_where_they_are(spark, scratch):
    saved = snaps.save_in_buckets(made_up(spark, 50), f"{scratch}/accounts", 8)
    roster = spark.createDataFrame(
        [("p1@pupils.example.org", "Ann", "Lee", "/Students/North", "off"), ("new@pupils.example.org", "Bo", "Li", "/Students/North", "off"),
         (None, "Cy", "Ng", "/", "off")],
        "email string, firstname string, lastname string, org string, suspended string").withColumn("region", F.lit("North"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (usr.classify_users(roster, saved), usr.directory_only_accounts(saved, roster)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(email" in plan
            assert "hashpartitioning(primary_email" not in plan
        assert bag(usr.user_actions(usr.classify_users(roster, saved))) == {
            ("new@pupils.example.org", "North", "create"): 1, (None, "North", "create"): 1}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_only_ranges_with_changes_are_compared(spark, scratch):
    snaps.save_with_digests(made_up(spark, 3000), f"{scratch}/before")
    now = made_up(spark, 3001, changed=(7, 8)).where("primary_email <> 'p9@pupils.example.org'")
    snaps.save_with_digests(now, f"{scratch}/now")
    assert snaps.differing_ranges(spark, f"{scratch}/before", f"{scratch}/now").count() == 4
    assert bag(snaps.changed_accounts(spark, f"{scratch}/before", f"{scratch}/now")) == {
        ("p7@pupils.example.org", "changed", ("given_name",)): 1, ("p8@pupils.example.org", "changed", ("given_name",)): 1,
        ("p9@pupils.example.org", "removed", ()): 1, ("p3000@pupils.example.org", "added", ()): 1}


def test_equal_and_empty_snapshots_have_no_changes(spark, scratch):
    for name, rows in (("a", 20), ("b", 20), ("none", 0)):
        snaps.save_with_digests(made_up(spark, rows), f"{scratch}/{name}")
    assert snaps.changed_accounts(spark, f"{scratch}/a", f"{scratch}/b").count() == 0
    assert {r.change for r in snaps.changed_accounts(spark, f"{scratch}/none", f"{scratch}/a").collect()} == {"added"}
