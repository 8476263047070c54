"""Schema definitions for the input tables and job logs."""

from __future__ import annotations

# Roster columns, in sheet order.
ROSTER_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "date_joined",
    "total_signups",
    "total_attendances",
    "first_signup",
    "first_attendance",
    "days_since_last_signup",
    "days_since_last_attendance",
    "status",
)

# Master contact list columns, in sheet order.
CONTACT_COLUMNS = ("first_name", "last_name", "email", "phone")

# Number of title, instruction and header rows before a sheet's first contact row.
ROSTER_PREAMBLE_ROWS = 3
MASTER_PREAMBLE_ROWS = 2

# Composite key that identifies a worksheet.
WORKSHEET_KEY = ("spreadsheet_id", "worksheet")

# Delivery outcome of one message. ``origin`` and ``row_seq`` identify its source roster or form row.
RECEIPT_SCHEMA = """
    message_id string, channel string, origin string, row_seq bigint, first_name string, last_name string,
    recipient string, outcome string, attempts int, error string, traceback string"""


def _string_columns_ddl(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} string" for name in names)


SCHEMAS = {
    "call_results": """
        id bigint, voter_phone string, voter_id string, date_called date, service_account string,
        caller_login string, dial_result string, loaded_at timestamp_ltz""",
    "script_results": """
        call_result_id bigint, question string, answer string, loaded_at timestamp_ltz""",
    "caller_sessions": """
        email string, caller_name string, session_date date, service_account string,
        minutes_in_ready double, no_contact bigint, remove_number_from_list bigint,
        talked_to_correct_person bigint""",
    "participations": """
        id bigint, created_date timestamp_ltz, user_id bigint, user__given_name string,
        user__family_name string, user__email_address string, user__phone_number string,
        status string, timeslot_id bigint, event_id bigint, attended boolean,
        start_date timestamp_ltz, loaded_at timestamp_ltz""",
    "hub_events": "id bigint, title string, creator__email_address string",
    "hubs": "hub_name string, hub_email string, spreadsheet_id string",
    "roster": f"hub string, row_seq bigint, {_string_columns_ddl(ROSTER_COLUMNS)}",
    "sync_control": "hub string, date_of_sync_success string",
    "source_registry": "source_seq bigint, spreadsheet_id string, worksheet string, status string",
    "sheet_rows": """
        spreadsheet_id string, worksheet string, row_seq bigint, cells array<string>,
        added_at timestamp_ltz""",
    "master_contacts": f"row_seq bigint, {_string_columns_ddl(CONTACT_COLUMNS)}",
    "template_runs": "spreadsheet_id string, paragraph int, pos int, run_text string, url string",
    "hub_errors": """
        log_date date, script string, hub string, error string, traceback string,
        other_messages string""",
    "record_errors": """
        log_date date, hub string, row_seq bigint, first_name string, last_name string,
        email string, error string, traceback string""",
    "crm_outbox": """
        message_id string, hub string, row_seq bigint, email string, joined_at timestamp_ltz,
        payload string""",
    "mail_outbox": """
        message_id string, spreadsheet_id string, row_seq bigint, recipient string,
        subject string, html_body string""",
    "merge_journal": """
        spreadsheet_id string, worksheet string, source_seq bigint, row_seq bigint,
        first_name string, last_name string, email string, phone string, email_row bigint,
        phone_row bigint, action string, synced_date string""",
    "delivered_sheets": "spreadsheet_id string, worksheet string, last_row bigint",
    "campaign_schedule": "rule_no int, date_called date, field string, pattern string, state string",
    "delivery_receipts": f"{RECEIPT_SCHEMA}, log_date date",
}
