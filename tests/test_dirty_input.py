"""Input as it lands in practice: one odd row neither ends a query nor takes other rows with it.

Payloads, patches and lists here are made up for the tests.
"""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from forgewatch.operators import commits, repos
from forgewatch.plans.marts import commit_rollups
from forgewatch.sources.payloads import load_repo_lists, normalize_issues
from forgewatch.sources.tables import Tables
from forgewatch.streaming.jobs import stream_upsert_issues


def test_weeks_of_a_year_add_up_to_its_days(spark, sf_small):
    weeks = commits.commit_calendar_year(spark, sf_small, interval="week")
    ends = weeks.agg(F.min("period_start"), F.date_add(F.max("period_start"), 6)).first()
    days = Tables(spark, sf_small).commits.dropDuplicates(["cmt_id"]).filter(
        F.col("cmt_committer_date").between(ends[0], min(ends[1], ends[0].replace(month=12, day=31))))
    got, want = weeks.agg(F.sum("added")).first()[0], days.agg(F.sum("cmt_added")).first()[0]
    assert got == want > 0


def test_empty_badge_list(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    badges = t.repo_info.withColumn("badge_json", F.lit("[]"))
    assert {r.name for r in repos.best_practices_badge(t.with_frames(repo_info=badges)).collect()} == {None}


def test_exclusions_keep_commits_without_email(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    t = t.with_frames(commits=t.commits.withColumn("cmt_author_email", F.lit(None).cast("string")))
    assert commit_rollups(t, exclude=["x@y.z", "q.io"]).count() == commit_rollups(t).count() > 0


def test_exclusions_of_a_group_leave_other_groups_alone(spark, sf_tiny):
    t = Tables(spark, sf_tiny)
    before = commit_rollups(t).filter("level = 'group' AND grain = 'year'").select("repo_group_id", "email").distinct()
    rows = {(r.repo_group_id, r.email) for r in before.collect()}
    email = max({e for _, e in rows if e}, key=lambda e: sum(other == e for _, other in rows))
    group = min(g for g, e in rows if e == email)
    domain = next(e for g, e in sorted(rows, key=repr) if e and g != group).split("@")[1]
    entries = spark.createDataFrame([(group, f" {email.upper()}"), (group, domain), (-1, email)], "repo_group_id long, entry string")
    after = commit_rollups(t, group_exclusions=entries).filter("level = 'group' AND grain = 'year'")
    kept = {(g, e) for g, e in rows if g != group or not e or not (e.lower() == email or e.lower().endswith(domain))}
    assert {(r.repo_group_id, r.email) for r in after.collect()} == kept and len(kept) < len(rows)


def test_repo_lists_with_quotes_and_bad_ids(spark, workdir):
    with open(f"{workdir}/groups.csv", "w") as f:
        f.write('repo_group_id,repo_group_name\n1,"Acme, Inc"\nx7,Bad\n2,Plain\n')
    got = sorted(map(tuple, load_repo_lists(spark, f"{workdir}/groups.csv", "groups").collect()))
    assert got == [(1, "Acme, Inc"), (2, "Plain")]


@pytest.mark.parametrize("labels", ['[{"id": 9, "name": "bug", "color": "f00"}]', '["bug"]'])
def test_label_objects_become_names(spark, labels):
    body = '{"id": 5, "number": 1, "title": "t", "state": "open", "labels": %s}' % labels
    df = spark.createDataFrame([(1, "github", "issue", 1, body)], "repo_id long, platform string, kind string, seq long, body string")
    assert normalize_issues(df).first().labels == ["bug"]


def test_stream_reads_a_folder_of_part_files(spark, sf_tiny, workdir):
    spark.read.parquet(f"{sf_tiny}/issues.parquet").repartition(3).write.parquet(f"{workdir}/parts/issues.parquet")
    shutil.copytree(sf_tiny, f"{workdir}/file", ignore=lambda _, names: [n for n in names if n != "issues.parquet"])
    both = [sorted(map(str, stream_upsert_issues(spark, f"{workdir}/{kind}").select("issue_id", "issue_state").collect()))
            for kind in ("parts", "file")]
    assert both[0] == both[1] and both[0]
