"""Mapping of a product's event types to engagement and lifecycle stages."""

from dataclasses import dataclass
from typing import NamedTuple

# Columns of the users table used to segment reports.
SEGMENTS = ("channel", "plan", "country")

# Funnel stage labels used in reports.
SIGNUP = "Signed up"
ONBOARDING = "Completed onboarding"
KEY_ACTION = "First key action"
ACTIVE = "Became active"


class Stage(NamedTuple):
    """One step of the activation funnel: its flag column, report label and event types."""

    column: str
    label: str
    types: tuple[str, ...]


@dataclass(frozen=True)
class Vocabulary:
    """Event types that represent engagement and lifecycle milestones. Names must match exactly."""

    engagement: tuple[str, ...] = (
        "session_start",
        "feature_used",
        "report_viewed",
        "project_updated",
    )
    signup: str = "signup"
    onboarding: str = "onboarding_completed"
    key_action: str = "first_key_action"
    churn: str = "churned"

    def __post_init__(self) -> None:
        if isinstance(self.engagement, str) or not self.engagement:
            raise ValueError("engagement must be a non-empty sequence of event types")
        object.__setattr__(self, "engagement", tuple(self.engagement))

    @property
    def known_types(self) -> tuple[str, ...]:
        """All configured event types, in typical lifecycle order."""
        return (
            self.signup,
            self.onboarding,
            self.key_action,
            *self.engagement,
            self.churn,
        )

    @property
    def stages(self) -> tuple[Stage, ...]:
        """The activation funnel stages, in order."""
        return (
            Stage("signed_up", SIGNUP, (self.signup,)),
            Stage("onboarded", ONBOARDING, (self.onboarding,)),
            Stage("first_key_action", KEY_ACTION, (self.key_action,)),
            Stage("became_active", ACTIVE, self.engagement),
        )


DEFAULT_VOCABULARY = Vocabulary()
