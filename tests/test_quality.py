import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sprintlens.functions.names import fold_text
from sprintlens.plans import quality
from sprintlens.plans.inputs import load_inputs
from sprintlens.sources.tables import COMMITS_SCHEMA


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return load_inputs(spark, os.path.join(data_root, "odd"))


def test_name_variants_match_python_fold(odd):
    rows = odd.commits.select("author").collect()
    per_name = Counter(r.author for r in rows if r.author is not None)
    groups = {}
    for name, n in per_name.items():
        groups.setdefault(fold_text(name), []).append((name, n))
    expected = sorted(
        (k, sorted(v for v, _ in names), len(names), sum(n for _, n in names))
        for k, names in groups.items() if len(names) >= 2
    )
    got = [(r.folded_name, r.variants, r.num_variants, r.num_rows) for r in quality.author_name_variants(odd.commits).collect()]
    assert got == expected
    assert got, "the odd table holds name variants"


def test_made_up_variants(spark):
    # Made-up names: composed and decomposed accents, case and trailing space.
    names = ["Érica", "Érica", "érica ", "Zeca", "zeca", "Ana"]
    df = spark.createDataFrame([("r", n, "2025-03-05", "m") for n in names], COMMITS_SCHEMA)
    got = {r.folded_name: r.num_variants for r in quality.author_name_variants(df).collect()}
    assert got == {"érica": 3, "zeca": 2}


def test_profile_and_audit_add_up(odd):
    total = odd.commits.count()
    profile = {r.date_form: r.num_rows for r in quality.date_format_profile(odd.commits).collect()}
    assert sum(profile.values()) == total
    audit = quality.scope_audit(odd.commits, odd.scope).collect()[0]
    failures = quality.date_parse_failures(odd.commits).count()
    assert audit.total_rows == total
    assert audit.bad_date == failures == profile["invalid"]
    assert audit.null_date == profile["null"]


def test_duplicates_count_every_copy(odd):
    dup = quality.duplicate_commits(odd.commits)
    copies = dup.agg(F.sum("num_copies")).collect()[0][0]
    distinct = odd.commits.distinct().count()
    # Rows beyond the first copy of each duplicated row explain the gap.
    assert odd.commits.count() - distinct == copies - dup.count()
