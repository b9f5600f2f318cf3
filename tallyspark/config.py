"""Parameters of the channel report.

Every date, channel list, label and threshold the reports use lives here, so a
team can point the same code at other channels or another week.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, timedelta


def sunday_on_or_before(d: date) -> date:
    # Python's weekday(): Monday 0 .. Sunday 6.
    return d - timedelta(days=(d.weekday() + 1) % 7)


@dataclass(frozen=True)
class ReportConfig:
    """One weekly run of the channel report."""

    as_of: date = date(2026, 4, 15)
    # Activity counts from this date on for the "since start" flags.
    start: date = date(2025, 12, 1)
    # The tracked channels (matched on lower(name), untrimmed) and connection type.
    tracked_channels: tuple[str, ...] = ("orbit", "lumen")
    tracked_type: str = "oauth2"
    # Wider channel list of the acquisition report.
    acquisition_channels: tuple[str, ...] = (
        "orbit",
        "lumen",
        "shopfront",
        "cartwheel",
        "tillpoint",
        "beatbox",
        "craftmarket",
    )
    # Substring that marks a segment action type (case-sensitive).
    segment_marker: str = "segment"
    # Recent segment activity cut-off of the retention-by-behaviour split.
    behavior_since: date = date(2026, 1, 1)
    # Upgrade report: base month, prior activity window [from, to), plan move.
    upgrade_base_month: date = date(2026, 1, 1)
    upgrade_window: tuple[date, date] = (date(2025, 10, 1), date(2026, 1, 1))
    upgrade_from_plan: str = "standard"
    upgrade_to_plan: str = "premium"
    free_plan: str = "free"
    funnel_days: int = 30
    retention_offsets: tuple[int, ...] = (0, 1, 2, 4, 8, 12)
    churn_edges: tuple[int, int, int] = (7, 30, 60)
    geography_limit: int = 40
    daily_adds_days: int = 7
    # External comparison values of the scorecard.
    benchmarks: dict = field(
        default_factory=lambda: {"scale": 5000.0, "engagement": 50.0, "top_attachment": 25.0}
    )

    @property
    def snapshot_month(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def active_week(self) -> date:
        return sunday_on_or_before(self.as_of)

    @property
    def adds_from(self) -> date:
        """First of the days whose connections count as daily adds."""
        return self.as_of - timedelta(days=self.daily_adds_days - 1)

    @property
    def primary_channel(self) -> str:
        return self.tracked_channels[0]

    def at(self, as_of: date) -> "ReportConfig":
        """The same report evaluated at another run date."""
        return replace(self, as_of=as_of)


DEFAULT_REPORT = ReportConfig()
