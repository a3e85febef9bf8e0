"""The change-set sink: partitioning, reruns, read-back and the apply ledger."""

import datetime as dt

from pyspark.sql import functions as F

from rostersync.sources.change_sets import (
    change_set_report,
    latest_run,
    read_change_set,
    record_applied,
    unapplied,
    write_change_sets,
)

# Made-up admin grants with awkward region names.
ROWS = [
    ("a@x.org", "/S/M", "MIDDLE EAST"),
    ("b@x.org", "/S/A", "a/b"),
    ("c@x.org", "/S/0", "007"),
    ("d@x.org", "/S/N", "North"),
    ("e@x.org", "/S/N", "NORTH"),
    ("f@x.org", "/S/N", None),
]


def _grants(spark, rows):
    return spark.createDataFrame(rows, "admin_email string, org_unit string, region string")


def test_partition_values_read_back_as_text(spark, scratch):
    run = write_change_sets(spark, {"admin_create": _grants(spark, ROWS)}, scratch)
    back = read_change_set(spark, scratch, "admin_create", run)
    got = {(r.admin_email, r.region, r.region_key) for r in back.collect()}
    assert got == {
        ("a@x.org", "MIDDLE EAST", "middle east"),
        ("b@x.org", "a/b", "a/b"),
        ("c@x.org", "007", "007"),
        ("d@x.org", "North", "north"),
        ("e@x.org", "NORTH", "north"),
    }
    one = read_change_set(spark, scratch, "admin_create", run, region_key="north")
    assert one.count() == 2
    assert read_change_set(spark, scratch, "admin_create", run, region_key="nowhere").count() == 0


def test_report_counts_rows_left_out(spark):
    rep = {(r.region_key, r.rows) for r in change_set_report("admin_create", _grants(spark, ROWS)).collect()}
    assert rep == {("middle east", 1), ("a/b", 1), ("007", 1), ("north", 2), (None, 1)}
    none_left = change_set_report("admin_create", _grants(spark, ROWS[:1]))
    assert (None, 0) in {(r.region_key, r.rows) for r in none_left.collect()}


def test_only_latest_run_is_readable(spark, scratch):
    write_change_sets(spark, {"admin_create": _grants(spark, ROWS[:4])}, scratch)
    write_change_sets(spark, {"admin_create": _grants(spark, ROWS[3:4])}, scratch)
    assert read_change_set(spark, scratch, "admin_create").count() == 1
    empty = _grants(spark, ROWS).filter(F.lit(False))
    last = write_change_sets(spark, {"admin_create": empty}, scratch)
    assert latest_run(spark, scratch, "admin_create") == last
    assert read_change_set(spark, scratch, "admin_create").count() == 0


def test_strings_survive_csv(spark, scratch):
    # Made-up values that CSV tends to damage.
    rows = [("x@x.org", 'Jo "J", x', "a\nb", "  pad  ", "NA", "007", "", "R",
             dt.datetime(2026, 9, 1, 1, 2, 3, 456789))]
    df = spark.createDataFrame(
        rows, "email string, firstname string, lastname string, suspended string, org string, "
              "password string, changepassword string, region string, updated_at timestamp"
    ).select("email", "firstname", "lastname", "suspended", "org", "password",
             "changepassword", "region", "updated_at")
    run = write_change_sets(spark, {"user_create": df}, scratch)
    back = read_change_set(spark, scratch, "user_create", run).drop("region_key").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.collect()]


def test_ledger_marks_applied_regions(spark, scratch):
    run = write_change_sets(spark, {"admin_create": _grants(spark, ROWS)}, scratch)
    rows = read_change_set(spark, scratch, "admin_create", run)
    record_applied(scratch, run, "admin_create", rows.filter(F.col("region_key") == "north"))
    left = {r.region_key for r in unapplied(spark, scratch, run, "admin_create", rows).collect()}
    assert left == {"middle east", "a/b", "007"}
