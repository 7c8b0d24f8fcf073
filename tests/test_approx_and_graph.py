import os
import random
from datetime import datetime

from pyspark.sql import functions as F

from sprintlens.operators.components import bipartite_components
from sprintlens.operators.sketches import frequent_keys, heavy_hitters
from sprintlens.plans.inputs import load_inputs
from sprintlens.plans.risk import absence_risk_scores
from sprintlens.plans.calendar import CalendarAnalysis
from sprintlens.sources.jdbc import slice_predicates


def test_heavy_hitter_bounds_against_exact_counts(spark):
    # Made-up skewed keys: one key holds a third of the rows, the rest a long tail.
    rng = random.Random(7)
    keys = ["hot"] * 3000 + [f"k{rng.randint(0, 400)}" for _ in range(6000)] + [f"t{i}" for i in range(3000)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "repo_name string").repartition(6)
    exact = {r.repo_name: r["count"] for r in df.groupBy("repo_name").count().collect()}
    n = len(keys)
    k = 50
    est, total = heavy_hitters(df, "repo_name", k=k)
    assert total.collect()[0].total_rows == n
    for r in est.collect():
        assert 0 <= exact[r.repo_name] - r.estimate <= n / (k + 1) * 1.0 + 1e-9
    reported = {r.repo_name: r.estimate for r in frequent_keys(df, "repo_name").collect()}
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in reported
        if c < 0.005 * n:
            assert key not in reported
    for key, e in reported.items():
        assert abs(exact[key] - e) <= 0.005 * n


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, r in pairs:
        parent[find(("a", a))] = find(("r", r))
    groups = {}
    for a, _ in pairs:
        groups.setdefault(find(("a", a)), set()).add(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


def test_components_match_union_find(spark):
    # Made-up graph: a long chain, a star, isolated pairs and repeats.
    pairs = [(f"p{i:03d}", f"r{i // 2}") for i in range(60)]
    pairs += [(f"p{i:03d}", f"r{(i + 1) // 2}") for i in range(0, 30)]
    pairs += [("zed", "solo"), ("Ana", "star"), ("bob", "star"), ("Ana", "star"), ("ana ", "other")]
    df = spark.createDataFrame(pairs, "author string, repo_name string")
    got = {r.author: (r.component, r.component_size) for r in bipartite_components(df, "author", "repo_name").collect()}
    assert got == _union_find(pairs)


def test_slice_predicates_cover_every_row_once(spark):
    # Made-up names, including NULL, empty text and names on the boundaries.
    names = [None, "", "0", "12", "5x", "A", "Alpha", "N", "Zeta", "a", "beta", "n", "zz", "Érica", "'quoted'"]
    df = spark.createDataFrame([(n,) for n in names], "repo_name string")
    df.createOrReplaceTempView("slices_src")
    for column in ("repo_name", "lower(repo_name)"):
        total = []
        for p in slice_predicates(column):
            total += [r.repo_name for r in spark.sql(f"select repo_name from slices_src where {p}").collect()]
        assert sorted(total, key=str) == sorted(names, key=str)


def test_risk_scores_rank_held_out_absence(spark, data_root):
    tables = load_inputs(spark, os.path.join(data_root, "sf0.01"))
    cal = CalendarAnalysis(tables.commits, tables.sprints, tables.scope)
    valid = cal.valid().orderBy("deadline_ts").collect()
    held = valid[-3]  # a late sprint with later commits to judge it by
    scores = absence_risk_scores(tables.commits, tables.sprints, tables.scope, as_of=held.start_ts)
    outcome = cal.author_sprint_activity().where(F.col("sprint_id") == held.sprint_id).where(
        F.col("active") | F.col("is_absent")
    )
    rows = scores.join(outcome, "author").select("risk_score", "is_absent").collect()
    pos = [r.risk_score for r in rows if r.is_absent]
    neg = [r.risk_score for r in rows if not r.is_absent]
    assert pos and neg
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc > 0.6, auc


def test_repo_author_estimates_within_five_percent(spark, data_root):
    from sprintlens.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    exact = {r.repo_name: len(r.collaborators) for r in jobs.all_repo_rosters(spark, folder).collect()}
    for rsd in (None, 0.01):
        got = {r.repo_name: r.approx_authors for r in jobs.approx_repo_author_counts(spark, folder, rsd).collect()}
        assert set(got) == set(exact)
        assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
