"""Detector configuration and default values."""

from dataclasses import dataclass

# Sort columns that put deliveries in the order in which they were read.
ARRIVAL_ORDER = ("arrival_time", "record_id")


@dataclass(frozen=True)
class Limits:
    """Time limits for late-event filtering, deduplication and windowing, in whole seconds.

    Attributes:
        window_seconds: Length of an event-time window.
        allowed_lateness_seconds: How long after its end a window still accepts payments.
        late_limit_seconds: Maximum lag behind the card's watermark that the late-event filter accepts.
            Defaults to the window length plus the allowed lateness.
        max_step_seconds: How far a single event can advance its card's watermark.
        card_ttl_seconds: A card's watermark expires this long after its last event time.
        dedup_horizon_seconds: An event id stays in deduplication state this long after the retained event's time.
        state_grace_seconds: Streams retain expired state this much longer than their slowest source
            partition needs it, to tolerate broker clock skew. A row further behind fails the job.
        expiring: If false, arrival time is ignored: state never expires and windows never close.
    """

    window_seconds: int = 60
    allowed_lateness_seconds: int = 120
    late_limit_seconds: int | None = None
    max_step_seconds: int = 300
    card_ttl_seconds: int = 3600
    dedup_horizon_seconds: int = 600
    state_grace_seconds: int = 60
    expiring: bool = True

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if value is not None and value < 0:
                raise ValueError(f"{name} must not be negative, got {value}")
        if self.window_seconds == 0:
            raise ValueError("window_seconds must be positive")

    @property
    def max_lag_seconds(self) -> int:
        """The lag above which an event is rejected as late."""
        if self.late_limit_seconds is None:
            return self.window_seconds + self.allowed_lateness_seconds
        return self.late_limit_seconds


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the four alert rules, evaluated per card and window."""

    min_payments: int = 6
    amount_above: int = 5_000_000
    min_countries: int = 2
    min_merchants: int = 4


@dataclass(frozen=True)
class Topics:
    """Names of the input topic and the three output topics."""

    raw: str = "transactions.raw"
    processed: str = "transactions.processed"
    alerts: str = "fraud.alerts"
    rejects: str = "invalid.events"
