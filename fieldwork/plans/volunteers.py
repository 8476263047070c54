"""Reports on volunteer activity across the whole programme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators import volunteers
from fieldwork.operators.contacts import master_contacts
from fieldwork.operators.feed import filter_registered_hubs
from fieldwork.operators.roster import get_roster_contacts
from fieldwork.plans.forms import form_submissions
from fieldwork.plans.hubs import hub_signups
from fieldwork.sources.tables import read_tables


def volunteer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one activity profile per email, to find active volunteers who are not on any hub's roster."""
    sessions, roster, hubs, master = read_tables(
        spark, data_dir, "caller_sessions", "roster", "hubs", "master_contacts"
    )
    return volunteers.build_volunteer_profiles(
        sessions,
        hub_signups(spark, data_dir),
        form_submissions(spark, data_dir),
        filter_registered_hubs(get_roster_contacts(roster), hubs),
        master_contacts(master),
    )
