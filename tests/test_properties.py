"""Random small commit tables against a direct Python reading of the rules."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sprintlens.params import Scope, Sprint
from sprintlens.plans.sprint import SprintAnalysis
from sprintlens.sources.tables import COMMITS_SCHEMA

S = datetime(2025, 3, 5)
E = datetime(2025, 3, 15, 4, 59, 59)
SCOPE = Scope(("%INTERNO%", "%PUBLICO%"), ("Org Bot",))

# Made-up names and times chosen to hit the traps: case, accents, trailing
# space, the deadline second, the start second, and times on both sides.
REPOS = ["a-INTERNO", "b-publico", "c-PÚBLICO", "sandbox", None]
AUTHORS = ["ana", "Ana", "ana ", "Érica", "Org Bot", "org bot", None]
TIMES = [S - timedelta(seconds=1), S, S + timedelta(days=3), E - timedelta(seconds=1), E, E + timedelta(seconds=1),
         E + timedelta(days=40), None]

rows_strategy = st.lists(
    st.tuples(st.sampled_from(REPOS), st.sampled_from(AUTHORS), st.sampled_from(TIMES), st.sampled_from(["m1", "m2", None])),
    min_size=0,
    max_size=25,
)


def as_text(t):
    return None if t is None else t.strftime("%Y-%m-%dT%H:%M:%SZ")


def brute(rows):
    scoped = [r for r in rows if r[1] is not None and r[1] != "Org Bot" and r[0] is not None
              and ("interno" in r[0].lower() or "publico" in r[0].lower())]
    on_time = [r for r in scoped if r[2] is not None and S <= r[2] <= E]
    best = {}
    for r in on_time:
        best[r[0]] = max(best.get(r[0], r[2]), r[2])
    latest = sorted((r for r in on_time if r[2] == best[r[0]]), key=lambda r: (r[0], r[2], r[1], r[3] or ""))
    active = {r[1] for r in scoped if r[2] is not None and S <= r[2] < E}
    after = [r for r in scoped if r[2] is not None and r[2] >= E]
    absent = sorted({r[1] for r in after} - active)
    late = [r for r in after if r[1] in absent]
    late_repos = sorted({r[0] for r in late})
    rosters = [(repo, sorted({r[1] for r in scoped if r[0] == repo})) for repo in late_repos]
    return latest, absent, late, late_repos, rosters


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_reports_match_the_rules(spark, rows):
    df = spark.createDataFrame([(r, a, as_text(t), m) for r, a, t, m in rows], COMMITS_SCHEMA).repartition(3)
    a = SprintAnalysis(df, Sprint(S, E), SCOPE)
    latest, absent, late, late_repos, rosters = brute(rows)
    got_latest = [(r.repo_name, r.author, r.commit_date, r.message) for r in a.latest_commit_per_repo().collect()]
    assert sorted(got_latest, key=repr) == sorted(latest, key=repr)
    assert [r.author for r in a.absent_authors().collect()] == absent
    got_late = sorted(((r.repo_name, r.author, r.commit_date, r.message) for r in a.late_commits().collect()), key=repr)
    assert got_late == sorted(((r[0], r[1], r[2], r[3]) for r in late), key=repr)
    assert [r.repo_name for r in a.late_repos().collect()] == late_repos
    got_rosters = [(r.repo_name, r.collaborators) for r in a.repo_rosters().collect()]
    assert got_rosters == [(repo, ", ".join(names)) for repo, names in rosters]
    # The other join forms give the same answers.
    assert sorted(map(tuple, a.latest_commit_per_repo_by_join().collect()), key=repr) == sorted(got_latest, key=repr)
    assert [r.author for r in a.absent_authors_by_anti_join().collect()] == absent
    assert sorted(map(tuple, a.late_commits_by_semi_join().collect()), key=repr) == sorted(
        ((r.author, r.repo_name, r.commit_date, r.message) for r in a.late_commits().collect()), key=repr)
    summary = tuple(a.sprint_summary().collect()[0])
    assert summary == (len(latest), len(absent), len(late_repos))
