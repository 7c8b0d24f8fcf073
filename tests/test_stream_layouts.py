"""Streams read the commit table as one file and as a folder of part files."""

import os

from sprintlens.plans import jobs
from sprintlens.sources.tables import read_table


def test_both_layouts_are_read_in_full(spark, data_root, tmp_path):
    single = os.path.join(data_root, "sf0.001")
    commits = read_table(spark, single, "commits")
    commits.repartition(3).write.parquet(str(tmp_path / "commits.parquet"))
    for base in (single, str(tmp_path)):
        assert jobs.commits_incremental_load(spark, base).count() == commits.count()


def test_live_reports_resume_in_a_given_folder(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    runs = [jobs.on_time_counts_stream(spark, folder, str(tmp_path / "live")).collect() for _ in range(2)]
    assert runs[0] == runs[1] == jobs.repo_commit_counts(spark, folder).collect() != []
    assert len(list((tmp_path / "live" / "on_time_counts").glob("batch_id=*"))) == 1
