"""The incremental preparation of the user change sets."""

import datetime as dt

from rostersync.plans import incremental, jobs

AT = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def test_states_and_last_change_rows_are_saved_by_email(spark, scratch, monkeypatch):
    # Made-up accounts.
    email = "ann@pupils.example.org"
    tables = {
        "roster_users": ([(email, "Ann", "Poe", "/S", "off", "x1", "on", "g@x.org", "North", 1, AT)],
                         "email string, firstname string, lastname string, org string, suspended string, password string, "
                         "changepassword string, group_email string, region string, student_id long, updated_at timestamp"),
        "directory_users": ([(email, "An", "Poe", "/S", "False")],
                            "primaryEmail string, givenName string, familyName string, orgUnitPath string, suspended string"),
        "directory_reports": ([(1, AT, email, "Anne", "Poe", "/S", "False")],
                              "reportId long, reportedAt timestamp, primaryEmail string, givenName string, familyName string, "
                              "orgUnitPath string, suspended string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    given = {}
    monkeypatch.setattr(incremental, "prepare_changes", lambda last, roster, history, *rest: given.update(
        owner=last, primary_email=history) or last)
    jobs.incremental_prep_users(spark, scratch)
    for key, table in given.items():
        assert table.count() > 0
        assert "Exchange" not in table.groupBy(key).count()._jdf.queryExecution().executedPlan().toString(), key
