"""Landing jobs on hand-built rows: upsert laws, versioned batches, URL registration, messages."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from forgewatch.operators.landing import land_messages, merge_issues, upsert_contributors
from forgewatch.plans.versioned import apply_batch, compact, read_current
from forgewatch.session import scratch_dir
from forgewatch.sources.schemas import SCHEMAS
from forgewatch.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1)


def at(days):
    return T0 + dt.timedelta(days=days)


def contributors(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["contributors"])


def test_null_never_overwrites(spark):
    # Made-up profile fetches for the test.
    rows = [
        ("c1", 1, None, "ann", "ann@x.io", None, "Ann", "ACME", "User", at(0), at(1)),
        ("c1", 1, None, "ann", None, "ann@x.io", None, "@acme", "User", at(0), at(2)),  # later fetch lost email
        ("c1", 1, None, "ann", None, "ann@x.io", None, "@acme", "User", at(0), at(2)),  # exact repeat
        ("c2", 2, None, "bob", None, None, None, None, "Bot", at(0), at(1)),
    ]
    got = {r.cntrb_id: r for r in upsert_contributors(Tables.of(spark, contributors=contributors(spark, rows)))
           .collect()}
    assert got["c1"].cntrb_email == "ann@x.io"
    assert got["c1"].cntrb_canonical == "ann@x.io"
    assert got["c1"].cntrb_company == "@acme"
    assert got["c1"].cntrb_full_name == "Ann"
    assert got["c1"].data_collection_date == at(2)
    assert got["c2"].cntrb_email is None


def _issue(issue_id, title, state, dcd, closed=None, body="b"):
    return (issue_id, 10, issue_id, issue_id, 7, None, "r1", None, title, body, state, f"u/{issue_id}",
            ["bug"], [], at(0), dcd, closed, dcd)


def test_issue_merge_maps_state_and_replaces_nul(spark):
    # Made-up issue rows: one with a NUL in its title, one GitLab 'opened'.
    rows = [_issue(1, "crash\u0000here", "opened", at(1)), _issue(1, None, "closed", at(2), closed=at(2)),
            _issue(2, "fine", "opened", at(1))]
    df = spark.createDataFrame(rows, SCHEMAS["issues"])
    got = {r.issue_id: r for r in merge_issues(df).collect()}
    assert got[1].issue_title == "crash�here"
    assert got[1].issue_state == "closed"
    assert got[2].issue_state == "open"


def test_batches_in_any_split_and_replay_agree(spark):
    rows = [_issue(1, "a", "open", at(1)), _issue(1, None, "closed", at(3), closed=at(3)),
            _issue(2, "b", "open", at(2)), _issue(2, "b2", "open", at(4)), _issue(3, None, "open", at(5))]
    df = spark.createDataFrame(rows, SCHEMAS["issues"])
    whole = sorted(map(tuple, merge_issues(df).collect()))
    base = scratch_dir(spark, "issues-versioned")
    batches = [[0, 2], [1], [3, 4]]
    for i, idx in enumerate(batches):
        apply_batch(spark, base, spark.createDataFrame([rows[j] for j in idx], SCHEMAS["issues"]), f"b{i}",
                    merge_issues, ["issue_id"])
    apply_batch(spark, base, spark.createDataFrame([rows[1]], SCHEMAS["issues"]), "b1", merge_issues, ["issue_id"])  # replay
    assert sorted(map(tuple, read_current(spark, base).select(*merge_issues(df).columns).collect())) == whole
    local = base.removeprefix("file:")
    assert len([d for d in os.listdir(local) if d.startswith("version=")]) == 3


def test_a_small_batch_writes_only_its_own_rows(spark):
    """Also when changes are folded: twelve batches of one row rewrite none of the first 500."""
    base = scratch_dir(spark, "small-batches")
    rows = spark.createDataFrame([(i, "old") for i in range(500)] + [(None, "old")], "id long, name string")

    def newest(r):
        return r.groupBy("id").agg(F.min("name").alias("name"))
    apply_batch(spark, base, rows, "all", lambda r: r, ["id"])
    want = {i: "old" for i in [*range(500), None]}
    for n, i in enumerate([7, None, 7, 8, 9, 10, 11, 12, 13, 900]):
        want[i] = f"n{9 - n}"
        apply_batch(spark, base, spark.createDataFrame([(i, want[i])], rows.schema), f"b{n}", newest, ["id"])
    apply_batch(spark, base, rows.limit(0), "none", newest, ["id"])
    apply_batch(spark, base, rows, "b3", newest, ["id"])  # a replay, whatever it brings
    assert {r.id: r.name for r in read_current(spark, base).collect()} == want
    log = spark.read.parquet(f"{base}/_log").orderBy("version").collect()
    assert log[0].rows == 501 and max(r.rows for r in log[1:]) < 12 and any(r.batch_id is None for r in log)
    # A change of most rows makes a new bulk.
    changed = rows.filter("id < 300").select("id", F.lit("a").alias("name"))
    apply_batch(spark, base, changed, "most", newest, ["id"])
    compact(spark, base)
    assert {r.id: r.name for r in read_current(spark, base).collect()} == want | {i: "a" for i in range(300)}
    assert spark.read.parquet(f"{base}/_log").agg(F.max_by("rows", "version")).first()[0] == len(want)


def test_messages_keep_latest_edit_and_drop_orphans(spark):
    # Made-up comments for the test: an edited one with a NUL, an orphan and a review comment.
    msgs = spark.createDataFrame([
        (1, 10, 100, 1, "u1", "first\u0000", at(0), 5, None, None, None, None, at(0)),
        (1, 10, 100, 1, "u1", "edited", at(0), 5, None, None, None, None, at(1)),
        (2, 10, 101, 1, None, "orphan", at(0), 99, None, None, None, None, at(0)),
        (3, 10, 102, 1, "u2", "review note", at(0), None, 7, 70, None, None, at(0)),
    ], SCHEMAS["messages"])
    issues = spark.createDataFrame([_issue(5, "t", "open", at(0))], SCHEMAS["issues"])
    prs = spark.createDataFrame([], SCHEMAS["pull_requests"]).unionByName(
        spark.createDataFrame([(7, 10, 7, 7, None, "open", "NONE", "t", None, at(0), at(0), None, None,
                                None, None, [], [], [], [], [], [], at(0))], SCHEMAS["pull_requests"]))
    out = land_messages(Tables.of(spark, messages=msgs, issues=issues, pull_requests=prs))
    got = {r.msg_id: r for r in out["messages"].collect()}
    assert set(got) == {1, 3}
    assert got[1].msg_text == "edited" and got[3].parent_type == "review"
    assert out["orphans"].count() == 1


def test_generic_upsert_and_insert_only(spark):
    from forgewatch.functions.current import dedupe_by_key
    from forgewatch.operators.landing import upsert
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", None)], "k long, v string, w string")
    # A repeated key in the batch (first wins), a null over a value, and a new key.
    batch = spark.createDataFrame([(1, None, "y"), (1, "z", "q"), (3, "c", "c"), (3, "c", "c")],
                                  "k long, v string, w string")
    first = dedupe_by_key(batch, ["k"], [F.monotonically_increasing_id()])
    merged = {r.k: (r.v, r.w) for r in upsert(target, first, ["k"]).collect()}
    assert merged == {1: ("a", "y"), 2: ("b", None), 3: ("c", "c")}
    inserted = {r.k: (r.v, r.w) for r in upsert(target, batch, ["k"], update=False).collect()}
    assert inserted == {1: ("a", "x"), 2: ("b", None), 3: ("c", "c")}
    assert dedupe_by_key(batch).count() == 3
