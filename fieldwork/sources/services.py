"""Built-in connection for ``deliver_outboxes``: CRM requests over HTTP and email over SMTP."""

from __future__ import annotations

import json
import os
import smtplib
import ssl
import urllib.error
import urllib.request
from collections.abc import Callable
from contextlib import ExitStack, suppress
from dataclasses import dataclass
from email.message import EmailMessage
from pathlib import Path

from fieldwork.operators.delivery import CRM, DeliveryPolicy, Message, Send

# HTTP status codes that mean the CRM rejected the payload itself. All other failures are retryable.
_PAYLOAD_REFUSED = (400, 409, 413, 422)


@dataclass(frozen=True)
class Services:
    """CRM and SMTP connection settings. Executors need this package, for example through ``--py-files``.

    Credentials are callables evaluated on the executors, so no secrets are serialized with a task:
    ``crm_authorization`` returns a hub's Authorization header, and ``smtp_login`` a username and password.
    """

    crm_url: str
    crm_authorization: Callable[[str], str]
    smtp_host: str
    sender: str
    smtp_port: int = 587
    smtp_login: Callable[[], tuple[str, str]] | None = None
    timeout_seconds: float = 30.0

    @classmethod
    def from_file(cls, path: str) -> tuple[Services, DeliveryPolicy]:
        """Load the service settings and delivery ``policy`` from a JSON file.

        Instead of credentials, the file names environment variables that are read on the executors:
        ``crm_keys_variable`` for a JSON object mapping each hub to its Authorization header, and the
        optional ``smtp_login_variable`` for a JSON array of the username and password.
        """
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        policy = DeliveryPolicy(**settings.pop("policy", {}))
        crm_keys_var = settings.pop("crm_keys_variable")
        smtp_login_var = settings.pop("smtp_login_variable", None)
        return (
            cls(
                crm_authorization=lambda hub: json.loads(os.environ[crm_keys_var])[hub],
                smtp_login=smtp_login_var
                and (lambda: json.loads(os.environ[smtp_login_var])),
                **settings,
            ),
            policy,
        )

    def connect(self) -> Send:
        """Create a per-task connection that sends both CRM and email messages."""
        return _SmtpConnection(self)


class _SmtpConnection:
    """Sends CRM and email messages, reusing one SMTP session and reconnecting after it fails."""

    def __init__(self, services: Services) -> None:
        self._services = services
        self._server = None
        self._cleanup = ExitStack()

    def __call__(self, message: Message) -> None:
        (self._subscribe if message.channel == CRM else self._mail)(message)

    def close(self) -> None:
        self._server = None
        with suppress(OSError):
            self._cleanup.close()

    def _session(self) -> smtplib.SMTP:
        if self._server is None:
            services = self._services
            client = smtplib.SMTP(
                services.smtp_host, services.smtp_port, timeout=services.timeout_seconds
            )
            self._server = self._cleanup.enter_context(client)
            if services.smtp_login:
                self._server.starttls(context=ssl.create_default_context())
                try:
                    self._server.login(*services.smtp_login())
                except (LookupError, ValueError) as error:
                    raise ConnectionError("No usable SMTP login") from error
        return self._server

    def _subscribe(self, message: Message) -> None:
        try:
            authorization = self._services.crm_authorization(message.account)
        except (LookupError, ValueError) as error:
            raise ConnectionError(f"No CRM key for hub {message.account}") from error
        headers = {
            "Content-Type": "application/json",
            "Idempotency-Key": message.message_id,
        }
        request = urllib.request.Request(
            self._services.crm_url, message.body.encode(), headers
        )
        request.add_unredirected_header("Authorization", authorization)
        try:
            urllib.request.urlopen(
                request, timeout=self._services.timeout_seconds
            ).close()
        except OSError as error:
            if (
                isinstance(error, urllib.error.HTTPError)
                and error.code in _PAYLOAD_REFUSED
            ):
                raise
            raise ConnectionError(str(error)) from error

    def _mail(self, message: Message) -> None:
        content = json.loads(message.body)
        email = EmailMessage()
        email["From"], email["To"], email["Subject"] = (
            self._services.sender,
            message.recipient,
            content["subject"],
        )
        email["Message-ID"] = (
            f"<{message.message_id}@{email['From'].addresses[0].domain}>"
        )
        email.set_content(content["html_body"], subtype="html")
        # The recipient is untrusted input from a public form, so guard against injection of extra addresses.
        if len(email["To"].addresses) != 1:
            raise ValueError(f"Not one email address: {message.recipient!r}")
        try:
            self._session().send_message(email)
        except OSError as error:
            recipient_errors = (
                error.recipients.values()
                if isinstance(error, smtplib.SMTPRecipientsRefused)
                else ()
            )
            if any(status >= 500 for status, _ in recipient_errors):
                raise
            self.close()
            raise ConnectionError(str(error)) from error
