"""Reports on forms, their responses and their welcome templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldwork.operators import forms, templates
from fieldwork.plans.hubs import hub_signups
from fieldwork.sources.tables import read_table


def form_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first name and email from every form response, regardless of form layout."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return forms.form_submissions(sheet_rows, forms.form_layouts(sheet_rows))


def latest_form_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first name and email from the last row of each form."""
    return forms.latest_response(form_submissions(spark, data_dir))


def template_link_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each template paragraph into plain-text spans and link spans with their URLs."""
    return templates.link_spans(read_table(spark, data_dir, "template_runs"))


def template_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every welcome template as HTML."""
    return templates.render_html(read_table(spark, data_dir, "template_runs"))


def form_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each form is ready for mailing and count responses that would get no welcome email."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return forms.form_readiness(sheet_rows, template_html(spark, data_dir))


def volunteer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each form's respondents who signed up for and attended an event within 60 days."""
    return forms.volunteer_funnel(
        form_submissions(spark, data_dir), hub_signups(spark, data_dir)
    )
