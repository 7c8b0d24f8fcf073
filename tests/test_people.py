"""Reports about people and copied repositories against plain loops over made-up commits."""

import math
import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest

from sprintlens.params import Scope
from sprintlens.plans import copies, delays, people
from sprintlens.plans.calendar import CalendarAnalysis
from sprintlens.sources.tables import COMMITS_SCHEMA, SPRINTS_SCHEMA

UTC = timezone.utc
NAMES = ["ana", "Ana", "ana ", "Érica", "Érica", "bruno", "carla", "Org Bot", "org bot", "davi", "hugo", None]
REPOS = ["a-INTERNO", "b-publico", "c-INTERNO", "sandbox", None]
# Ten-day sprints every two weeks, an overlapping one, one with an equal start and a reversed one.
DAYS = [(i, date(2025, 1, 1) + timedelta(14 * i), 10) for i in range(6)] + [(50, date(2025, 1, 20), 14), (7, date(2025, 1, 15), 3), (9, date(2025, 2, 1), -5)]
CALENDAR = [(i, "s", d, d + timedelta(n), "04:59:59", None) for i, d, n in DAYS]
SPRINTS = [
    (i, datetime(d.year, d.month, d.day, tzinfo=UTC), datetime(d.year, d.month, d.day, 4, 59, 59, tzinfo=UTC) + timedelta(n))
    for i, d, n in DAYS
    if n >= 0
]


def _fold(name):
    return unicodedata.normalize("NFC", name.strip()).lower()


def _made_up():
    rng = random.Random(5)
    rows = []
    for name in NAMES:
        for _ in range(rng.randrange(4, 40)):
            at = datetime(2024, 12, 20, tzinfo=UTC) + timedelta(seconds=rng.randrange(rng.choice([20, 60, 110]) * 86400))
            if rng.random() < 0.2:
                at = rng.choice(rng.choice(SPRINTS)[1:])
            rows.append((rng.choice(REPOS), name, at, "m"))
    gaps = [0, 7200, 7201, 7199, 90000, 1, 7200, 7200]
    at = datetime(2025, 3, 1, 20, tzinfo=UTC)
    for gap in gaps:
        at += timedelta(seconds=gap)
        rows.append(("a-INTERNO", "night owl", at, "m"))
    rows += [("b-publico", name, datetime(2025, 1, day, tzinfo=UTC), "m") for name, day in (("quitter", 5), (" Quitter", 2), ("early", 1))]
    return rows + rows[:20]


ROWS = _made_up()
SCOPED = [(r, a, t) for r, a, t, _ in ROWS if r and r != "sandbox" and a and a != "Org Bot"]


@pytest.fixture(scope="module")
def commits(spark):
    rows = [(r, a, t.isoformat(), m) for r, a, t, m in ROWS] + [("a-INTERNO", "ana", "no date", "m")]
    return spark.createDataFrame(rows, COMMITS_SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def analysis(spark, commits):
    return CalendarAnalysis(commits, spark.createDataFrame(CALENDAR, SPRINTS_SCHEMA))


def _absent(start, end):
    active = {a for _, a, t in SCOPED if start <= t < end}
    return {a for _, a, t in SCOPED if t >= end} - active, active


def _utc(value):
    return value.astimezone(UTC)


def test_team_contributions(analysis):
    want = {}
    for i, start, end in SPRINTS:
        for repo in {r for r, _, t in SCOPED if start <= t <= end}:
            made = Counter(_fold(a) for r, a, t in SCOPED if r == repo and start <= t <= end)
            for member in {_fold(a) for r, a, t in SCOPED if r == repo and t <= end}:
                want[i, repo, member] = (made[member], made[member] / sum(made.values()))
    found = people.team_contributions_by_sprint(analysis)
    got = found.collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and len(got) == len(want)
    # Once each member stands beside each sprint, no task holds them in an aggregate.
    above, *below = found._jdf.queryExecution().optimizedPlan().toString().split("Generate inline")
    assert below and "Aggregate" not in above


@pytest.mark.parametrize("as_of", [None, datetime(2025, 2, 20, tzinfo=UTC), datetime(2024, 1, 1, tzinfo=UTC)])
def test_dropped_out_authors(analysis, as_of):
    found = defaultdict(list)
    for _, author, t in SCOPED:
        found[_fold(author)].append((t, author))
    want = set()
    for name, own in found.items():
        missed = sorted((s, i) for i, s, e in SPRINTS if s > max(own)[0] and (as_of is None or e <= as_of))
        if missed:
            names = sorted({a for _, a in own}, key=str.encode)
            want.add((name, tuple(names), max(own)[0], missed[0][1], len(missed)))
    got = people.dropped_out_authors(analysis, as_of).collect()
    assert {(r[0], tuple(r[1]), _utc(r[2]), r[3], r[4]) for r in got} == want
    assert bool(want) == (as_of is None or as_of.year == 2025)


def test_mistaken_absences(analysis):
    want = set()
    for i, start, end in SPRINTS:
        absent, active = _absent(start, end)
        for author in absent:
            if names := sorted((a for a in active if _fold(a) == _fold(author)), key=str.encode):
                want.add((i, author, tuple(names)))
    got = people.mistaken_absences_by_sprint(analysis).collect()
    assert want and {(r[0], r[1], tuple(r[2])) for r in got} == want


def test_work_sessions(commits):
    want = []
    for author in {a for _, a, _ in SCOPED}:
        times = sorted(t for _, a, t in SCOPED if a == author)
        cuts = [0, *(k for k in range(1, len(times)) if times[k] - times[k - 1] > timedelta(hours=2)), len(times)]
        want += [(author, times[a], times[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]
    got = [(r[0], _utc(r[1]), _utc(r[2]), r[3]) for r in people.work_sessions_by_author(commits).collect()]
    assert sorted(got) == sorted(want)
    assert [n for a, _, _, n in sorted(got) if a == "night owl"] == [2, 2, 4]


def test_delay_percentiles_answer_every_period(spark, analysis, scratch):
    delays.write_delay_summaries(analysis, f"{scratch}/delays")
    got = {tuple(r[:2]): r for r in delays.late_delay_percentiles(spark, f"{scratch}/delays").collect()}
    ordered = sorted(SPRINTS, key=lambda s: (s[1], s[0]))
    own = []
    for _, start, end in ordered:
        absent, _ = _absent(start, end)
        own.append([min(t for _, a, t in SCOPED if a == p and t >= end) - end for p in absent])
    for i in range(len(ordered)):
        for j in range(i, len(ordered)):
            values = sorted(d.total_seconds() for part in own[i : j + 1] for d in part)
            row = got.pop((ordered[i][0], ordered[j][0]), None)
            assert (row is None) == (not values)
            if values:
                assert row.num_delays == len(values)
                for q, value in zip((0.5, 0.9, 0.99), row[3:]):
                    assert sum(v < value for v in values) / len(values) <= q + 0.01
                    assert sum(v <= value for v in values) / len(values) >= q - 0.01
    assert not got


@pytest.mark.parametrize("share", [0.5, 0.2, 0.9])
def test_copied_repositories(spark, share):
    rng = random.Random(3)
    template = [("teacher", 1_700_000_000 + k, f"template {k}") for k in range(4)]
    held = {}
    for k in range(25):
        own = [(rng.choice("abc"), 1_710_000_000 + rng.randrange(10**6), rng.choice([None, "m"])) for _ in range(rng.randrange(12))]
        copied = [c for c in rng.choice(list(held.values())) if rng.random() < rng.random() * 1.3] if held else []
        held[f"r{k}-INTERNO"] = set(template + own + copied)
    held["half-INTERNO"], held["whole-INTERNO"] = {("x", 5 * 10**9, "m"), ("y", 5 * 10**9, "m")}, {("x", 5 * 10**9, "m")}
    rows = [(r, a, str(t), m) for r, own in held.items() for a, t, m in own for _ in range(rng.randrange(1, 3))]
    want = {
        (a, b, len(x), len(x & y), len(x & y) / len(x))
        for a, x in held.items() for b, y in held.items() if a != b and len(x & y) > share * len(x)
    }
    got = copies.copied_repositories(spark.createDataFrame(rows, COMMITS_SCHEMA), Scope(), share).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want and math.isclose(max(r.share for r in got), 1)
