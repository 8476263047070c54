"""Programme-specific configuration: call script, calling schedule and membership rules.

Operators take these as arguments, so a new campaign needs only new configuration.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import NamedTuple

# Default reporting timestamp.
AS_OF = datetime(2021, 6, 1, tzinfo=timezone.utc)


class StateRule(NamedTuple):
    """Assigns ``state`` to calls made on ``day`` whose ``column`` contains ``text`` (case-insensitive)."""

    day: date
    column: str
    text: str
    state: str


# Calling schedule for October 2020. The first matching rule takes precedence.
OCTOBER_SCHEDULE = (
    StateRule(date(2020, 10, 2), "service_account", "1", "MI"),
    StateRule(date(2020, 10, 5), "voter_id", "mi", "MI"),
    StateRule(date(2020, 10, 5), "voter_id", "az", "AZ"),
    StateRule(date(2020, 10, 6), "service_account", "1", "FL"),
    StateRule(date(2020, 10, 9), "service_account", "1", "WI"),
    StateRule(date(2020, 10, 9), "service_account", "2", "AZ"),
    StateRule(date(2020, 10, 11), "service_account", "2", "AZ"),
    StateRule(date(2020, 10, 13), "service_account", "1", "WI"),
    StateRule(date(2020, 10, 13), "service_account", "2", "AZ"),
    StateRule(date(2020, 10, 16), "service_account", "1", "MI"),
    StateRule(date(2020, 10, 16), "service_account", "2", "AZ"),
    StateRule(date(2020, 10, 18), "service_account", "1", "PA"),
    StateRule(date(2020, 10, 18), "service_account", "2", "FL"),
    StateRule(date(2020, 10, 19), "service_account", "1", "PA"),
    StateRule(date(2020, 10, 19), "service_account", "2", "PA"),
    StateRule(date(2020, 10, 20), "service_account", "1", "PA"),
    StateRule(date(2020, 10, 20), "service_account", "2", "WI"),
    StateRule(date(2020, 10, 23), "service_account", "1", "AZ"),
    StateRule(date(2020, 10, 23), "service_account", "2", "WI"),
)


@dataclass(frozen=True)
class Campaign:
    """Phone-bank campaign configuration: script questions, answer scoring and call targeting."""

    # Question names. All except the scale question's checkbox variants are also used as LIKE patterns.
    scale_question: str = "candidate_scale"
    scale_checkboxes: int = 9
    final_question: str = "final_rating"
    ballot_question: str = "ballot_ready"
    friends_question: str = "if_yes_to_vt_3_friends_names"

    # Keywords that identify an answer to any question as the call's disposition.
    disposition_words: tuple[str, ...] = (
        "wrong",
        "moved",
        "talking",
        "refused",
        "deceased",
        "disconnected",
        "spanish",
    )
    conversation_phrase: str = "talking to correct person"
    # Dispositions that remove a phone number from the call list, highest priority first.
    removal_words: tuple[str, ...] = (
        "deceased",
        "refused",
        "wrong",
        "moved",
        "disconnected",
    )

    # Ballot answers that mean the voter was walked through a vote plan.
    completed_ballot_answers: tuple[str, ...] = (
        "complete",
        "unregistered_wi",
        "unregistered_mi",
        "unregistered_pa",
        "unregistered_nc",
        "unregistered_az",
        "unregistered_fl",
    )

    # The rating threshold for the positive ID count is one point lower than for the positive ID rate.
    positive_from: int = 6
    positive_rate_from: int = 7
    undecided_rating: int = 5
    persuadable_ratings: tuple[int, ...] = (2, 3, 4, 5)

    # Calls whose voter ID and line contain these substrings belong to a phone bank reported elsewhere.
    unreported_voters: str = "tx"
    unreported_lines: str = "2"

    schedule: tuple[StateRule, ...] = OCTOBER_SCHEDULE
    unscheduled_state: str = "TBD"

    @property
    def scale_questions(self) -> list[str]:
        """The names of the scale question and its checkbox variants."""
        checkbox_values = range(1, self.scale_checkboxes + 1)
        return [
            self.scale_question,
            *(f"{self.scale_question}_checkbox_value_{n}" for n in checkbox_values),
        ]


@dataclass(frozen=True)
class MembershipRules:
    """Thresholds that determine a hub member's lifecycle stage."""

    hot_days: int = 7
    new_days: int = 60
    active_days: int = 60
    min_signups: int = 3


CAMPAIGN = Campaign()
MEMBERSHIP_RULES = MembershipRules()
