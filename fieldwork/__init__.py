"""Spark jobs and reports for volunteer outreach programmes.

``functions``  column expressions for text, dates and numbers
``operators``  DataFrame transformations
``models``     turnout, reach, lapse, segment and contact-match models
``sources``    readers and idempotent writers
``plans``      read-only reports over a directory of tables
``jobs``       batch jobs that publish tables, logs and outboxes
``streaming``  Structured Streaming equivalents
"""

__version__ = "0.1.0"
