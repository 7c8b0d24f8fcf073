from pyspark.sql import functions as F

from golden import golden, ts
from sprintlens.plans.sprint import SprintAnalysis


def messages(df):
    return [r["message"] for r in df.collect()]


def test_latest_commit_per_repo_keeps_ties_and_repeats(spark):
    a = SprintAnalysis(golden(spark))
    rows = a.latest_commit_per_repo().collect()
    assert [r.message for r in rows] == ["m02", "m03", "m06", "m14", "m14"]
    assert rows[0].commit_date == ts("2025-03-14 20:00:00")


def test_latest_commit_per_repo_author(spark):
    a = SprintAnalysis(golden(spark))
    assert messages(a.latest_commit_per_repo_author()) == ["m02", "m03", "m06", "m16", "m14", "m14"]


def test_top_repos_and_authors(spark):
    a = SprintAnalysis(golden(spark))
    assert [tuple(r) for r in a.top_repos().collect()] == [
        ("alpha-INTERNO", 3), ("eps-INTERNO-PUBLICO", 3), ("beta-publico", 1)]
    assert [tuple(r) for r in a.top_authors().collect()] == [
        ("ana", 3), ("org bot", 2), ("bruno", 1), ("carla", 1)]
    assert [tuple(r) for r in a.top_repos(k=1).collect()] == [("alpha-INTERNO", 3)]


def test_absence_reports(spark):
    a = SprintAnalysis(golden(spark))
    assert [r.author for r in a.absent_authors().collect()] == ["Zeca", "carla", "Érica"]
    assert messages(a.late_commits()) == ["m12", "m09", "m06"]
    assert [r.repo_name for r in a.late_repos().collect()] == ["beta-publico", "gamma-Interno"]
    assert [tuple(r) for r in a.late_repo_collaborators().collect()] == [
        ("beta-publico", "carla"), ("beta-publico", "davi"),
        ("gamma-Interno", "Zeca"), ("gamma-Interno", "bruno"), ("gamma-Interno", "Érica")]
    assert [tuple(r) for r in a.repo_rosters().collect()] == [
        ("beta-publico", 2, "carla, davi"), ("gamma-Interno", 3, "Zeca, bruno, Érica")]
    assert tuple(a.sprint_summary().collect()[0]) == (5, 3, 2)


def test_active_authors_exclude_absent(spark):
    a = SprintAnalysis(golden(spark))
    active = {r.author for r in a.active_authors().collect()}
    absent = {r.author for r in a.absent_authors().collect()}
    assert active == {"ana", "bruno", "org bot"}
    assert not active & absent


def test_empty_table_gives_zero_summary(spark):
    a = SprintAnalysis(golden(spark).limit(0))
    assert tuple(a.sprint_summary().collect()[0]) == (0, 0, 0)
    assert a.latest_commit_per_repo().count() == 0


def test_dirty_rows_only_change_rosters(spark):
    clean, dirty = SprintAnalysis(golden(spark)), SprintAnalysis(golden(spark, dirty=True))
    assert messages(dirty.latest_commit_per_repo()) == messages(clean.latest_commit_per_repo())
    assert messages(dirty.late_commits()) == messages(clean.late_commits())
    rosters = {r.repo_name: r.collaborators for r in dirty.repo_rosters().collect()}
    assert rosters["gamma-Interno"] == "Zeca, bruno, hugo, Érica"


def test_delays_and_profiles(spark):
    a = SprintAnalysis(golden(spark))
    delays = {r.message: r.delay_seconds for r in a.late_commit_delays().collect()}
    assert delays == {"m06": 0, "m09": 1, "m12": (ts("2025-06-01 00:00:00") - ts("2025-03-15 04:59:59")).total_seconds()}
    prof = {r.author: (r.num_late_commits, r.num_late_repos) for r in a.absent_author_late_profile().collect()}
    assert prof == {"Zeca": (1, 1), "carla": (1, 1), "Érica": (1, 1)}
    collab = [tuple(r) for r in a.absent_author_collaborators().collect()]
    assert ("carla", "beta-publico", "davi") in collab
    assert all(r[0] != r[2] for r in collab)


def test_collaborators_of_many_absent_people_stay_in_place(spark, monkeypatch):
    rows = [("team-publico", f"p{i:02}", "2025-03-10 12:00:00", "in time") for i in range(30)]
    rows += [(r, f"q{i:02}", "2025-04-01 12:00:00", "late") for i in range(20) for r in ("team-publico", "own-publico")[: 1 + i % 2]]
    a = SprintAnalysis(spark.createDataFrame(rows, "repo_name string, author string, date string, message string"))
    people = {r: {x[1] for x in rows if x[0] == r} for r in ("team-publico", "own-publico")}
    want = sorted((who, r, c) for r in people for who in people[r] if who[0] == "q" for c in people[r] - {who})
    found = a.absent_author_collaborators()
    assert [tuple(r) for r in found.collect()] == want
    # Sorting the result itself would shuffle a row for each pair of people.
    assert "rangepartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr("sprintlens.plans.sprint.MAX_BROADCAST_NAMES", 10)
    assert [tuple(r) for r in a.absent_author_collaborators().collect()] == want


def test_counts(spark):
    a = SprintAnalysis(golden(spark))
    c = a.scoped_commit_count().collect()[0]
    # 12 scoped rows; m06 sits exactly on the deadline.
    assert c.num_on_time - c.num_active == 1
    assert (c.num_scoped, c.num_on_time, c.num_after) == (12, 7, 5)
    r = a.scoped_repo_count().collect()[0]
    assert (r.num_repos, r.num_on_time_repos) == (4, 3)


def test_repo_authors_exact_name(spark):
    a = SprintAnalysis(golden(spark, dirty=True))
    assert [r.author for r in a.repo_authors("gamma-Interno").collect()] == ["Zeca", "bruno", "hugo", "Érica"]
    assert a.repo_authors("GAMMA-INTERNO").count() == 0


def test_no_python_udf_in_plans(spark):
    a = SprintAnalysis(golden(spark))
    for df in (a.latest_commit_per_repo(), a.late_commits(), a.repo_rosters(), a.sprint_summary()):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "CartesianProduct" not in plan
    assert F  # functions module stays importable for ad-hoc checks
