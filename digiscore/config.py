"""Defaults of the scoring, segmentation and monitoring rules, and the drop calendar."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The seven raw inputs of a daily drop and their columns, in delivery order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id", "kyc_completed_digital", "onboard_date", "primary_branch_id", "has_robo_advice"),
    "statements": ("customer_id", "delivery_mode"),
    "channel_events": ("customer_id", "ts", "channel", "event", "session_id"),
    "trades": ("customer_id", "ts", "order_id", "product", "notional", "channel"),
    "tickets": ("ticket_id", "customer_id", "opened_ts", "opened_via", "resolved_via", "resolve_secs"),
    "marketing": ("customer_id", "ts", "event", "campaign_id"),
    "auth_events": ("customer_id", "ts", "method", "status"),
}
RAW_TABLES: tuple[str, ...] = tuple(RAW_COLUMNS)

# The event-time column of each timestamped raw table.
TIMESTAMP_COLUMN: dict[str, str] = {
    "channel_events": "ts",
    "trades": "ts",
    "tickets": "opened_ts",
    "marketing": "ts",
    "auth_events": "ts",
}

# Activity tables read by the feature build, in that order.
ACTIVITY_TABLES: tuple[str, ...] = ("trades", "channel_events", "marketing", "tickets")

# Channel values that count as digital: for trades, and for ticket resolutions.
DIGITAL_TRADE_CHANNELS: tuple[str, ...] = ("web", "app")
DIGITAL_RESOLUTION_CHANNELS: tuple[str, ...] = ("app", "web", "chat")
LOGIN_EVENT = "login"
WEBINAR_EVENT = "webinar_attended"
ELECTRONIC_DELIVERY = "electronic"

# The model inputs, in model-vector order.
MODEL_INPUTS: tuple[str, ...] = (
    "pct_trades_digital_90d",
    "app_logins_30d",
    "e_statement_flag",
    "robo_advice_flag",
    "webinars_90d",
    "pct_tickets_resolved_digital_90d",
    "avg_notional_90d",
)

FEATURE_COLUMNS: tuple[str, ...] = (
    "customer_id",
    "has_robo_advice",
    "robo_advice_flag",
    "trades_total_90d",
    "trades_digital_90d",
    "avg_notional_90d",
    "pct_trades_digital_90d",
    "app_logins_30d",
    "webinars_90d",
    "e_statement_flag",
    "tickets_resolved_digital_90d",
    "tickets_total_90d",
    "pct_tickets_resolved_digital_90d",
    "asof_date",
)


@dataclass(frozen=True)
class ScoreWeights:
    """Weights and caps of the CDI formula: 100 * (channel, product, engagement, service)."""

    channel: float = 0.4
    product: float = 0.3
    engagement: float = 0.2
    service: float = 0.1
    login_cap: float = 30.0
    webinar_cap: float = 4.0
    e_statement_share: float = 0.6
    robo_share: float = 0.4


@dataclass(frozen=True)
class ModelConfig:
    """Segment model settings: principal components, clusters, seed, training partitions."""

    components: int = 6
    clusters: int = 4
    seed: int = 42
    training_partitions: int = 90
    max_iter: int = 30
    tol: float = 1e-4
    # Relative error allowed in the reported silhouette; None reports the exact value.
    silhouette_error: float | None = None
    # The same as an absolute number.
    silhouette_tolerance: float | None = None


@dataclass(frozen=True)
class MonitorConfig:
    """Monitoring settings: hysteresis delta, PSI bins and alarm limits."""

    hysteresis_delta: float = 10.0
    psi_bins: int = 10
    psi_epsilon: float = 1e-6
    psi_limit: float = 0.2
    churn_limit: float = 0.25
    trend_days: int = 7
    band_width: int = 20


ACTIVITY_WINDOW_DROPS = 90


@dataclass(frozen=True)
class Calendar:
    """The dates a report runs on.

    The defaults describe the shipped drops: 120 daily drops from 2025-06-01 to
    2025-09-28, reported on the last drop, with a two-week history window.
    """

    run_date: str = "2025-09-28"
    history_start: str = "2025-09-15"
    span_start: str = "2025-06-01"

    @property
    def previous_date(self) -> str:
        return shift_date(self.run_date, -1)

    def history_dates(self) -> list[str]:
        return date_range(self.history_start, self.run_date)

    def span_dates(self) -> list[str]:
        return date_range(self.span_start, self.run_date)


def shift_date(day: str, days: int) -> str:
    return (_dt.date.fromisoformat(day) + _dt.timedelta(days=days)).isoformat()


def date_range(start: str, end: str) -> list[str]:
    first, last = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    if last < first:
        return []
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


@dataclass(frozen=True)
class Settings:
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    model: ModelConfig = field(default_factory=ModelConfig)
    monitor: MonitorConfig = field(default_factory=MonitorConfig)
