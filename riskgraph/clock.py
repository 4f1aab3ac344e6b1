"""As-of timestamp helpers. Jobs never read the wall clock, so every run is reproducible."""

from __future__ import annotations

from datetime import datetime, timedelta

DEFAULT_AS_OF = "2025-07-01T00:00:00"

DAYS_PER_YEAR = 365


def subtract_years(as_of: str, years: int) -> str:
    """Return the ISO date `years` years before `as_of`, counting 365 days per year."""
    timestamp = datetime.fromisoformat(as_of) - timedelta(days=DAYS_PER_YEAR * years)
    return timestamp.date().isoformat()


def format_run_version(timestamp: str) -> str:
    """Format a run's start timestamp as its version string, e.g. 20250701T000000."""
    return datetime.fromisoformat(timestamp).strftime("%Y%m%dT%H%M%S")
