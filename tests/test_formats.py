"""Reading the exports as they arrive: JSON roster layouts and the directory CSV."""

import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameReader

from rostersync.sources.schemas import MissingColumnError
from rostersync.sources.text_formats import (
    ROSTER_ADMINS_JSON, EmptyExportError, read_directory_csv, read_roster_json,
)

# Made-up roster records for the tests.
RECORDS = [
    {"email": "a@x.org", "firstname": "Ann", "lastname": "NA", "org": "/S/N", "suspended": "off",
     "password": "007", "changepassword": "on", "group_email": "n@x.org", "region": "North",
     "student_id": 1, "updated_at": "2026-09-01T10:00:00.123456Z"},
    {"email": None, "firstname": " Bo", "lastname": "", "org": "/S/N/", "suspended": None,
     "password": 1234, "changepassword": None, "group_email": None, "region": None,
     "student_id": 2, "updated_at": "2026-09-02T10:00:00Z"},
    {"email": "c@x.org ", "firstname": "Cý", "lastname": "Poe, \"Jr\"", "org": "/S/W",
     "suspended": "ON", "password": "0071234", "changepassword": "off",
     "group_email": "w@x.org", "region": "west ", "student_id": 3,
     "updated_at": "2026-09-03T10:00:00Z"},
]
EXPECT = {
    ("a@x.org", "Ann", "NA", "/S/N", "off", "007", "on", "n@x.org", "North", 1),
    (None, " Bo", "", "/S/N/", None, "1234", None, None, None, 2),
    ("c@x.org ", "Cý", "Poe, \"Jr\"", "/S/W", "ON", "0071234", "off", "w@x.org", "west ", 3),
}


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _rows(df):
    return {tuple(r)[:10] for r in df.collect()}


def test_records_layout(spark, scratch):
    path = _write(scratch, "roster.json", json.dumps(RECORDS, indent=2))
    df = read_roster_json(spark, path)
    assert _rows(df) == EXPECT
    assert df.count() == 3
    assert [f.dataType.simpleString() for f in df.schema.fields][-2:] == ["bigint", "timestamp"]


def test_column_layout(spark, scratch):
    cols = {c: {str(i): r[c] for i, r in enumerate(RECORDS)} for c in RECORDS[0]}
    path = _write(scratch, "roster.json", json.dumps(cols, indent=2))
    assert _rows(read_roster_json(spark, path)) == EXPECT
    compact = _write(scratch + "/c", "roster.json", json.dumps(cols))
    assert _rows(read_roster_json(spark, compact)) == EXPECT


def test_column_layout_with_keys_in_another_order(spark, scratch):
    cols = {c: {str(i): r[c] for i, r in enumerate(RECORDS)} for c in RECORDS[0]}
    cols["org"] = dict(reversed(list(cols["org"].items())))
    del cols["student_id"]["1"]
    path = _write(scratch, "roster.json", json.dumps(cols))
    got = _rows(read_roster_json(spark, path))
    expect = {r if r[1] != " Bo" else r[:9] + (None,) for r in EXPECT}
    assert got == expect


def test_line_layout(spark, scratch):
    path = _write(scratch, "roster.jsonl", "\n".join(json.dumps(r) for r in RECORDS) + "\n")
    assert _rows(read_roster_json(spark, path)) == EXPECT


def test_timestamps_keep_microseconds(spark, scratch):
    path = _write(scratch, "roster.json", json.dumps(RECORDS))
    ts = {r.student_id: r.updated_at for r in read_roster_json(spark, path, "records").collect()}
    assert ts[1].microsecond == 123456


def test_empty_array_gives_full_schema(spark, scratch):
    path = _write(scratch, "roster.json", "[]")
    df = read_roster_json(spark, path)
    assert df.count() == 0 and len(df.columns) == 11


def test_missing_column_is_named(spark, scratch):
    broken = [{k: v for k, v in r.items() if k != "org"} for r in RECORDS]
    path = _write(scratch, "roster.json", json.dumps(broken))
    with pytest.raises(MissingColumnError, match="org"):
        read_roster_json(spark, path)


# A made-up directory export: shuffled columns, dotted names, one unused
# column, quoting, NA, null (empty field) and an empty string (quoted).
DIRECTORY_CSV = (
    'orgUnitPath,suspended,name.familyName,creationTime,primaryEmail,name.givenName\n'
    '/S/N,True,"Poe, ""Jr""",x,a@x.org,  Ann \n'
    '"/S/N\nline",false,NA,x,b@x.org,null\n'
    '/S/W,,"",x,c@x.org,\n'
    '/S/W,yes,Lee,x,d@x.org,Dee\n'
)


def test_directory_csv_binds_by_name(spark, scratch):
    path = _write(scratch, "dir.csv", DIRECTORY_CSV)
    got = {tuple(r) for r in read_directory_csv(spark, path).collect()}
    assert got == {
        ("a@x.org", "  Ann ", 'Poe, "Jr"', "/S/N", True),
        ("b@x.org", "null", "NA", "/S/N\nline", False),
        ("c@x.org", None, "", "/S/W", None),
        ("d@x.org", "Dee", "Lee", "/S/W", None),
    }


def test_directory_csv_missing_column(spark, scratch):
    text = "primaryEmail,givenName,familyName,suspended\na@x.org,A,B,False\n"
    path = _write(scratch, "dir.csv", text)
    with pytest.raises(MissingColumnError, match="orgUnitPath"):
        read_directory_csv(spark, path)


# Made-up texts that hold every mark the formats use.
HARD = ["plain", "", None, '"', '""', "}", "{", "],[", "a\nb", "\r\n", "\\\\", '\\\\"', 'x},{"email":"y"', ",", "NA", " 007 ", "é\u0301"]


@pytest.fixture(params=[250, 1 << 20])
def small_blocks(spark, request):
    """Files are read in blocks of so many bytes."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _hard_rows(columns, n=120):
    rng = random.Random(3)
    return [{c: rng.choice(HARD) for c in columns} for _ in range(n)]


@pytest.mark.parametrize("indent", [None, 2])
def test_one_json_array_in_many_blocks(spark, scratch, small_blocks, indent):
    columns = ["user", "OU", "region"]
    rows = _hard_rows(columns)
    path = _write(scratch, "admins.json", json.dumps(rows, indent=indent))
    got = read_roster_json(spark, path, table=ROSTER_ADMINS_JSON).collect()
    assert Counter(map(tuple, got)) == Counter(tuple(r[c] for c in columns) for r in rows)


@pytest.mark.parametrize("indent", [None, 2])
def test_one_column_document_in_many_blocks(spark, scratch, small_blocks, indent):
    columns = ["user", "OU", "region"]
    rows = _hard_rows(columns)
    document = {"note": {}, **{c: {str(i): r[c] for i, r in enumerate(rows)} for c in columns}, "rows": len(rows)}
    path = _write(scratch, "admins.json", json.dumps(document, indent=indent))
    got = read_roster_json(spark, path, table=ROSTER_ADMINS_JSON)
    assert Counter(map(tuple, got.collect())) == Counter(tuple(r[c] for c in columns) for r in rows)


def test_no_task_holds_a_whole_column_document(spark, scratch, small_blocks, monkeypatch):
    cells = {str(i): "x" * 50 for i in range(100)}
    path = _write(scratch, "admins.json", json.dumps({c: cells for c in ("user", "OU", "region")}))
    read, whole = DataFrameReader.text, []
    monkeypatch.setattr(DataFrameReader, "text", lambda self, *a, **k: whole.append(k.get("wholetext")) or read(self, *a, **k))
    assert read_roster_json(spark, path, table=ROSTER_ADMINS_JSON).count() == 100
    assert not any(whole)


@pytest.mark.parametrize("text,fault", [
    ('{"user": {"0": "a", "1": {"x": "b"}}, "OU": {}, "region": {}}', "nested values"),
    ('{"user": {"0": "a"}, "OU": {"0": "b"}, "region": {"0": "c"}', "ends inside an object"),
])
def test_broken_column_document_fails(spark, scratch, text, fault):
    # Deliberately broken exports.
    with pytest.raises(Exception, match=fault):
        read_roster_json(spark, _write(scratch, "admins.json", text), table=ROSTER_ADMINS_JSON)


def test_empty_columns_give_no_rows(spark, scratch):
    path = _write(scratch, "admins.json", '{"user": {}, "OU": { }, "region": {}}')
    assert read_roster_json(spark, path, table=ROSTER_ADMINS_JSON).collect() == []


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_csv_in_many_blocks(spark, scratch, small_blocks, end):
    columns = ["orgUnitPath", "primaryEmail", "name.givenName", "familyName", "suspended"]
    rows = _hard_rows(columns)
    field = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    lines = [",".join(columns)] + [",".join(field(r[c]) for c in columns) for r in rows]
    path = _write(scratch, "users.csv", "")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join(lines) + end)
    got = read_directory_csv(spark, path).select("primary_email", "given_name", "family_name", "org_unit_path").collect()
    want = Counter(tuple(r[c] for c in ("primaryEmail", "name.givenName", "familyName", "orgUnitPath")) for r in rows)
    assert Counter(map(tuple, got)) == want


def test_many_tasks_read_one_file(spark, scratch, small_blocks):
    path = _write(scratch, "admins.json", json.dumps(_hard_rows(["user", "OU", "region"])))
    size = int(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    tasks = spark.read.text(path, lineSep="}").rdd.getNumPartitions()
    assert tasks >= os.path.getsize(path) // size


def test_file_that_ends_inside_quotes_fails(spark, scratch):
    # Deliberately broken export: the last field never ends.
    path = _write(scratch, "users.csv", DIRECTORY_CSV + '/S/W,yes,Lee,x,e@x.org,"Dee\n')
    with pytest.raises(Exception, match="ends inside quotes"):
        read_directory_csv(spark, path)


def test_empty_file_is_an_error(spark, scratch):
    for name, read in (("users.csv", read_directory_csv), ("roster.json", read_roster_json)):
        with pytest.raises(EmptyExportError, match=name):
            read(spark, _write(scratch, name, ""))


@pytest.mark.parametrize("scan,columns,missing", [
    ("scan_roster_users", "email string, firstname string, lastname string, suspended string, "
     "password string, changepassword string, group_email string, region string", "org"),
    ("scan_directory_users", "primaryEmail string, givenName string, familyName string, "
     "suspended string", "orgUnitPath"),
    ("scan_roster_admins", "user string, region string", "OU"),
    ("scan_directory_admins", "roleAssignmentId bigint, role string, assignedToUser string, "
     "scopeType string", "orgUnit"),
    ("scan_group_members", "group_email string, member_email string", "member_role"),
])
def test_scans_name_the_missing_column(spark, scan, columns, missing):
    from rostersync.sources import tables

    raw = spark.createDataFrame([], columns)
    with pytest.raises(MissingColumnError, match=missing):
        getattr(tables, scan)(raw)
