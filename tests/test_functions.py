"""Column functions and join helpers against brute-force versions."""

import pytest
from pyspark.sql import functions as F

from rostersync.functions.columns import ancestor_paths, differs, email_domain, flag_on, parse_true_false
from rostersync.operators.joins import heavy_keys, spread_join
from tests.conftest import bag

PATHS = ["/", "/Students", "/Students/North", "/Students/North/A", "/Students/Northwest",
         "/Students/North/", "//x", "", "a/b", "/a//b", "/Students/North A/Grade 01", None]


def covers(unit, path, root_covers_all):
    if root_covers_all and unit == "/" and path.startswith("/"):
        return True
    return path == unit or path.startswith(unit + "/")


@pytest.mark.parametrize("include_self", [True, False])
@pytest.mark.parametrize("root_covers_all", [True, False])
def test_ancestor_paths_match_rule(spark, include_self, root_covers_all):
    df = spark.createDataFrame([(p,) for p in PATHS], "p string")
    got = {r.p: r.a for r in df.select(
        "p", ancestor_paths("p", include_self, root_covers_all).alias("a")).collect()}
    candidates = {p for p in PATHS if p is not None} | {"/"}
    for p in PATHS:
        if p is None:
            assert got[p] is None
            continue
        want = {u for u in candidates if covers(u, p, root_covers_all)
                and (include_self or u != p)}
        # Every covering unit among the candidates is produced, and every
        # produced path does cover p.
        assert want <= set(got[p])
        assert all(covers(u, p, root_covers_all) and (include_self or u != p) for u in got[p])


def test_flags_and_differs(spark):
    rows = [("on", "True", "a", "a"), ("ON", "false", "a", None), (None, "yes", None, None),
            ("off", None, "a", "b")]
    df = spark.createDataFrame(rows, "s string, t string, a string, b string")
    got = [tuple(r) for r in df.select(
        flag_on("s"), parse_true_false("t"), differs("a", "b")).collect()]
    assert got == [(True, True, False), (False, False, True), (False, None, True),
                   (False, None, True)]


def test_email_domain(spark):
    df = spark.createDataFrame([("a@Pupils.Example.org",), ("pupils.example.org",), (None,)], "e string")
    assert [r[0] for r in df.select(email_domain("e")).collect()] == ["pupils.example.org", None, None]


@pytest.fixture()
def skewed(spark):
    """A third of the rows have one key, copies among them, and a third have none."""
    left = spark.range(0, 3000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 3 == 1, F.concat(
            F.lit("k"), (F.col("id") % 40).cast("string"))).alias("key"), F.floor(F.col("id") / 100).alias("v"))
    right = spark.createDataFrame([("hot", 1), ("k1", 2), ("k2", 3), ("zz", 4), (None, 5)], "rkey string, v int")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield left, right
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("min_rows", [500, 10_000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_gives_the_rows_of_a_plain_join(skewed, how, min_rows):
    left, right = skewed
    plain = left.join(right, left["key"] == right["rkey"], how)
    assert bag(spread_join(left, right, "key", "rkey", how, min_rows)) == bag(plain)


def test_heavy_and_null_keys_do_not_move(skewed):
    left, right = skewed
    assert heavy_keys(left, "key", 500) == ["hot"]
    joined = spread_join(left, right, "key", "rkey", "left", 500)
    tasks = joined.groupBy("key", F.spark_partition_id().alias("p")).count().collect()
    for key in ("hot", None):
        counts = [r["count"] for r in tasks if r["key"] == key]
        assert len(counts) == 6 and max(counts) < 200
    # Each side is shuffled once, for the other keys.
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_key_that_the_other_side_repeats_is_not_copied(skewed, spark):
    left, _ = skewed
    right = spark.range(1500).select(F.lit("hot").alias("rkey"))
    joined = spread_join(left.where("v < 2"), right, "key", "rkey", "inner", 10)
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == left.where("v < 2 and key = 'hot'").count() * 1500


def test_cli_lists_every_job(capsys):
    from rostersync.__main__ import _jobs, main

    main(["--list"])
    out = capsys.readouterr().out
    assert all(name in out for name in _jobs())
    assert "user_actions" in out and "continuous_directory_reconcile" in out


def test_ou_tree_closure_handles_cycles_and_missing_parents(spark):
    from rostersync.operators.org_tree import ou_tree_closure
    from rostersync.session import checkpoint_root

    checkpoint_root(spark)
    # Made-up tree: a chain, a parent that is no unit, and a three-unit cycle.
    links = {"/": None, "/a": "/", "/a/b": "/a", "/a/b/c": "/a/b", "/x": "/missing",
             "p": "q", "q": "r", "r": "p"}
    units = spark.createDataFrame(
        [(u, f"id{i}", parent, u, None) for i, (u, parent) in enumerate(links.items())],
        "orgUnitPath string, orgUnitId string, parentOrgUnitPath string, name string, "
        "description string")
    got = {(r.ancestor, r.descendant): r.depth for r in ou_tree_closure(units).collect()}

    want = {}
    for unit in links:
        want[(unit, unit)] = 0
        node, depth = links[unit], 1
        while node is not None and (node, unit) not in want:
            want[(node, unit)] = depth
            node, depth = links.get(node), depth + 1
    assert got == want


def test_newest_row_is_whole_without_times_and_with_ties(spark):
    from rostersync.operators.apply import latest_by_key

    schema = "email string, firstname string, org string, updated_at timestamp"
    rows = [("a", "Ann", "/x", None), ("a", "Ann", "/y", None), ("b", None, "/z", None)]
    for parts in (1, 3):
        got = latest_by_key(spark.createDataFrame(rows, schema).repartition(parts), "email", ["firstname", "org"])
        assert sorted(map(tuple, got.collect()), key=repr) == [("a", "Ann", "/y"), ("b", None, "/z")]


def test_coverage_of_overlapping_and_whole_directory_grants(spark):
    from rostersync.operators.admins import admin_grant_coverage

    units = spark.createDataFrame([("/",), ("/a",), ("/a/b",), ("/a/b/c",), ("/d",)], "orgUnitPath string")
    roster = spark.createDataFrame([("x",), ("Y",), ("z",), ("none",)], "admin_email string")
    grants = spark.createDataFrame(
        [("x", "/a"), ("X", "/a/b"), ("x", "/d"), ("y", None), ("y", "/d"), ("z", "/missing")],
        "assigned_to string, assigned_org_unit string")
    got = {r.person: tuple(r)[1:] for r in admin_grant_coverage(roster, grants, units).collect()}
    assert got == {"x": (3, False, 4), "y": (1, True, 5), "z": (1, False, 0), "none": (0, False, 0)}


def test_cluster_without_shared_folder_is_refused():
    from types import SimpleNamespace

    from rostersync.session import checkpoint_root

    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda *_: None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
