"""Which reference statement states which report."""

from sprintlens.plans.sql import calendar, quality, sprint

REFERENCE_SQL = {
    "kept_commits": sprint.KEPT_COMMITS,
    "scoped_commits": sprint.SCOPED_COMMITS,
    "on_time_commits": sprint.ON_TIME_COMMITS,
    "active_commits": sprint.ACTIVE_COMMITS,
    "after_deadline_commits": sprint.AFTER_DEADLINE_COMMITS,
    "latest_commit_per_repo": sprint.LATEST_COMMIT_PER_REPO,
    "latest_commit_per_repo_author": sprint.LATEST_COMMIT_PER_REPO_AUTHOR,
    "groupwise_max_join": sprint.LATEST_COMMIT_PER_REPO,
    "anti_join_authors": sprint.ABSENT_AUTHORS,
    "semi_join_authors": sprint.LATE_COMMITS,
    "repo_latest_on_time": sprint.REPO_LATEST_ON_TIME,
    "repo_commit_counts": sprint.REPO_COMMIT_COUNTS,
    "author_commit_counts": sprint.AUTHOR_COMMIT_COUNTS,
    "top_repos": sprint.TOP_REPOS,
    "top_authors": sprint.TOP_AUTHORS,
    "active_authors": sprint.ACTIVE_AUTHORS,
    "absent_authors": sprint.ABSENT_AUTHORS,
    "late_commits": sprint.LATE_COMMITS,
    "late_repos": sprint.LATE_REPOS,
    "late_repo_collaborators": sprint.LATE_REPO_COLLABORATORS,
    "repo_rosters": sprint.REPO_ROSTERS,
    "sprint_summary": sprint.SPRINT_SUMMARY,
    "late_commit_delays": sprint.LATE_COMMIT_DELAYS,
    "absent_author_late_profile": sprint.ABSENT_AUTHOR_LATE_PROFILE,
    "absent_author_collaborators": sprint.ABSENT_AUTHOR_COLLABORATORS,
    "repo_author_pairs": sprint.REPO_AUTHOR_PAIRS,
    "all_repo_rosters": sprint.ALL_REPO_ROSTERS,
    "repo_authors": sprint.REPO_AUTHORS,
    "scoped_commit_count": sprint.SCOPED_COMMIT_COUNT,
    "scoped_repo_count": sprint.SCOPED_REPO_COUNT,
    "on_time_report": sprint.LOCAL_ON_TIME_REPORT,
    "late_report": sprint.LOCAL_LATE_REPORT,
    "report_export": sprint.REPORT_EXPORT_MANIFEST,
    "sprint_report": sprint.SPRINT_SUMMARY,
    "on_time_counts_stream": sprint.REPO_COMMIT_COUNTS,
    "absent_authors_stream": sprint.ABSENT_AUTHORS,
    "late_commits_stream": sprint.LATE_COMMITS,
    "latest_commit_stream": sprint.LATEST_COMMIT_PER_REPO,
    "sprint_summary_stream": sprint.SPRINT_SUMMARY,
    "commits_ingest": quality.NORMALIZED_COMMITS,
    "commits_incremental_load": quality.NORMALIZED_COMMITS,
    "commits_stream_ingest": quality.NORMALIZED_COMMITS,
    "date_parse_failures": quality.DATE_PARSE_FAILURES,
    "date_format_profile": quality.DATE_FORMAT_PROFILE,
    "duplicate_commits": quality.DUPLICATE_COMMITS,
    "scope_audit": quality.SCOPE_AUDIT,
    "local_commit_times": quality.LOCAL_COMMIT_TIMES,
    "author_name_variants": quality.AUTHOR_NAME_VARIANTS,
    "sprint_bounds": calendar.SPRINT_BOUNDS,
    "latest_commit_per_repo_by_sprint": calendar.LATEST_COMMIT_PER_REPO_BY_SPRINT,
    "top_repos_by_sprint": calendar.TOP_REPOS_BY_SPRINT,
    "top_authors_by_sprint": calendar.TOP_AUTHORS_BY_SPRINT,
    "absent_authors_by_sprint": calendar.ABSENT_AUTHORS_BY_SPRINT,
    "late_commits_by_sprint": calendar.LATE_COMMITS_BY_SPRINT,
    "late_repos_by_sprint": calendar.LATE_REPOS_BY_SPRINT,
    "repo_rosters_by_sprint": calendar.REPO_ROSTERS_BY_SPRINT,
    "absence_counts": calendar.ABSENCE_COUNTS,
    "all_sprints_summary": calendar.ALL_SPRINTS_SUMMARY,
    "repo_sprint_activity": calendar.REPO_SPRINT_ACTIVITY,
    "author_sprint_activity": calendar.AUTHOR_SPRINT_ACTIVITY,
    "deadline_second_commits": calendar.DEADLINE_SECOND_COMMITS,
    "sprint_report_by_id": calendar.SPRINT_REPORT_BY_ID,
    "deadline_rush_by_sprint": calendar.DEADLINE_RUSH_BY_SPRINT,
    "deadline_countdown_by_sprint": calendar.DEADLINE_COUNTDOWN_BY_SPRINT,
    "late_return_by_sprint": calendar.LATE_RETURN_BY_SPRINT,
    "repo_inactivity_by_sprint": calendar.REPO_INACTIVITY_BY_SPRINT,
    "deadline_extension_effects": calendar.DEADLINE_EXTENSION_EFFECTS,
}
