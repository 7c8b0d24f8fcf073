"""Report parameters: the sprint window and the scope rules.

A sprint runs from its start instant ``S`` to its deadline ``E``; both are
UTC instants.  Three windows derive from them and are deliberately kept apart:

* on time: ``S <= t <= E`` (a commit exactly at the deadline is on time),
* active:  ``S <= t <  E`` (only these clear a person of absence),
* after:   ``t >= E`` with no upper bound (a commit exactly at ``E`` is late too).

The scope decides which commits count: repositories whose name matches any
case-insensitive SQL ``LIKE`` pattern, minus a list of excluded author names
that are matched exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, time, timezone
from zoneinfo import ZoneInfo


def _as_utc(value: datetime) -> datetime:
    """Naive datetimes are read as UTC; aware ones are converted to UTC."""
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


@dataclass(frozen=True)
class Sprint:
    """A sprint window given by two UTC instants.

    Raises ``ValueError`` when the start lies after the deadline, because such
    a window would silently turn every later committer into an absent person.
    """

    start: datetime
    deadline: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", _as_utc(self.start))
        object.__setattr__(self, "deadline", _as_utc(self.deadline))
        if self.start > self.deadline:
            raise ValueError(
                f"sprint start {self.start.isoformat()} lies after its deadline "
                f"{self.deadline.isoformat()}"
            )

    @classmethod
    def from_calendar(
        cls,
        start_date: date,
        end_date: date,
        cutoff: time | str = "04:59:59",
        time_zone: str | None = None,
    ) -> "Sprint":
        """Build a sprint the way the calendar states it: the start day at
        midnight and the deadline day at the cut-off time, both read in
        ``time_zone`` (UTC when ``None``)."""
        if isinstance(cutoff, str):
            cutoff = time.fromisoformat(cutoff)
        zone = ZoneInfo(time_zone) if time_zone else timezone.utc
        start = datetime.combine(start_date, time(0, 0, 0), tzinfo=zone)
        deadline = datetime.combine(end_date, cutoff, tzinfo=zone)
        return cls(start, deadline)


@dataclass(frozen=True)
class Scope:
    """Which commits the reports look at.

    ``repo_patterns``: SQL ``LIKE`` patterns (``%`` any text, ``_`` one
    character) matched against the whole repository name, ignoring letter
    case but not accents.  ``excluded_authors``: names removed from every
    report, compared exactly (case, white space and Unicode form matter).

    Raises ``ValueError`` for a pattern whose backslash quotes neither ``%``, ``_``
    nor another backslash.
    """

    repo_patterns: tuple[str, ...] = ("%INTERNO%", "%PUBLICO%")
    excluded_authors: tuple[str, ...] = ("Org Bot", "Course Staff")

    def __post_init__(self) -> None:
        object.__setattr__(self, "repo_patterns", tuple(self.repo_patterns))
        object.__setattr__(self, "excluded_authors", tuple(self.excluded_authors))
        for pattern in self.repo_patterns:
            if not re.fullmatch(r"(?s:[^\\]|\\[%_\\])*", pattern):
                raise ValueError(f"invalid escape in repository pattern {pattern!r}")


# The sprint the reports use when none is given: 2025-03-05 00:00:00 to
# 2025-03-15 04:59:59 UTC.
DEFAULT_SPRINT = Sprint(datetime(2025, 3, 5, 0, 0, 0), datetime(2025, 3, 15, 4, 59, 59))

# The default scope: repositories tagged INTERNO or PUBLICO, without the
# organisation bot and the course staff account.
DEFAULT_SCOPE = Scope()
