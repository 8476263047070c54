"""Identity resolution for contact records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.text import blank_to_null
from fieldwork.operators.components import connected_components
from fieldwork.operators.contacts import MATCH_KEYS, SOURCE_ROW, normalize_master
from fieldwork.operators.joins import skew_safe_join
from fieldwork.operators.neighbours import find_one_edit_pairs
from fieldwork.operators.ordering import number_rows
from fieldwork.schemas import CONTACT_COLUMNS
from fieldwork.session import materialize


def union_contact_records(contacts: DataFrame, master: DataFrame) -> DataFrame:
    """Union conformed sign-up rows with master rows. Master rows have a null ``source_seq``."""
    return contacts.select(*SOURCE_ROW, *CONTACT_COLUMNS).unionByName(
        normalize_master(master), allowMissingColumns=True
    )


def find_placeholder_values(records: DataFrame, min_names: int = 5) -> DataFrame:
    """Find emails and phones shared by at least ``min_names`` distinct last names."""
    return (
        records.withColumn("name", blank_to_null(F.lower(F.trim("last_name"))))
        .unpivot(["source_seq", "name"], list(MATCH_KEYS), "field", "value")
        .dropna(subset=["value"])
        .groupBy("field", "value")
        .agg(
            F.count_distinct("name").alias("names"),
            F.count("*").alias("records"),
            F.count_if(F.isnull("source_seq")).alias("master_rows"),
        )
        .filter(F.col("names") >= min_names)
    )


def detect_shifted_phone_columns(records: DataFrame) -> DataFrame:
    """Count each source's phones that other sources link to the same row's or an adjacent row's email.

    ``is_shifted`` is true if matches in either direction number at least two and exceed same-row matches.
    """
    offsets = {"own_phones": 0, "phones_of_row_above": -1, "phones_of_row_below": 1}
    offset = F.col("step")
    source = F.struct("source_seq")
    signups = records.dropna(subset=["source_seq"]).select(*SOURCE_ROW, *MATCH_KEYS)
    numbered_rows = number_rows(signups, ["source_seq"], ["row_seq"], "n")
    candidate_pairs = (
        numbered_rows.withColumnRenamed("email", "own_email")
        .withColumn("step", F.explode(F.lit(list(offsets.values()))))
        .withColumn("n", F.col("n") + offset)
        .join(numbered_rows.select("source_seq", "n", "email"), ["source_seq", "n"])
        .filter((offset == 0) | ~F.equal_null("email", "own_email"))
    )
    source_bounds = records.groupBy(*MATCH_KEYS).agg(
        F.min(source).alias("first"), F.max(source).alias("last")
    )
    in_other_source = (F.col("first") != source) | (F.col("last") != source)
    shifted_count = F.greatest("phones_of_row_above", "phones_of_row_below")
    return (
        skew_safe_join(candidate_pairs, source_bounds, MATCH_KEYS)
        .groupBy("source_seq")
        .agg(
            *(
                F.count_if(in_other_source & (offset == n)).alias(name)
                for name, n in offsets.items()
            )
        )
        .withColumn("is_shifted", shifted_count > F.greatest("own_phones", F.lit(1)))
    )


def link_records(records: DataFrame) -> DataFrame:
    """Assign the same ``person`` ID to all records linked transitively by email or phone.

    The graph stays small because edges are only needed where a phone appears with multiple emails.
    """
    anchors = records.groupBy("phone").agg(F.min("email").alias("anchor"))
    with_anchors = materialize(skew_safe_join(records, anchors, ["phone"]))
    edges = (
        with_anchors.filter(F.col("email") != F.col("anchor"))
        .select("email", "anchor")
        .distinct()
    )
    components = connected_components(edges.toDF("node", "anchor"))

    person_id = F.coalesce(
        F.concat(F.lit("e"), F.coalesce("component", "node")),
        F.concat(F.lit("p"), "phone"),
        F.concat_ws(":", F.lit("r"), *SOURCE_ROW),
    )
    return skew_safe_join(
        with_anchors.withColumn("node", F.coalesce("email", "anchor")),
        components,
        ["node"],
    ).select(*SOURCE_ROW, *CONTACT_COLUMNS, person_id.alias("person"))


def _cluster_key_columns(first_record: Column) -> list[Column]:
    return [first_record[column].alias(f"cluster_{column}") for column in SOURCE_ROW]


def build_identity_clusters(linked_records: DataFrame) -> DataFrame:
    """Label each record with its cluster's size and first record, preferring a master row."""
    clusters = linked_records.groupBy("person").agg(
        *_cluster_key_columns(F.min(F.struct(*SOURCE_ROW))),
        F.count("*").alias("cluster_size"),
    )
    return skew_safe_join(
        linked_records.select(*SOURCE_ROW, "person"), clusters, ["person"]
    ).drop("person")


def build_golden_contacts(linked_records: DataFrame) -> DataFrame:
    """Build one golden record per person from each field's mode, with counts to detect over-merging."""
    field = F.col("field")
    value = F.col("value")
    frequency = F.col("votes")
    value_counts = (
        linked_records.unpivot(
            ["person", *SOURCE_ROW], list(CONTACT_COLUMNS), "field", "value"
        )
        .groupBy("person", "field", "value")
        .agg(
            F.count("*").alias("votes"),
            F.count_if(F.isnull("source_seq")).alias("master_votes"),
            F.min(F.struct(*SOURCE_ROW)).alias("first_record"),
        )
    )

    def has_value(name: str) -> Column:
        return (field == name) & value.isNotNull()

    sort_key = F.struct((-frequency).alias("most_votes_first"), value)
    # Each record is counted once per field, even if null, so one field's total is the record count.
    is_first_field = field == CONTACT_COLUMNS[0]
    return (
        value_counts.groupBy("person")
        .agg(
            *_cluster_key_columns(F.min("first_record")),
            *(
                F.min(F.when(has_value(name), sort_key))["value"].alias(name)
                for name in CONTACT_COLUMNS
            ),
            F.sum(F.when(is_first_field, frequency)).alias("records"),
            F.sum(F.when(is_first_field, F.col("master_votes"))).alias("master_rows"),
            F.count_if(has_value("email")).alias("emails"),
            F.count_if(has_value("phone")).alias("phones"),
        )
        .drop("person")
    )


def find_email_typos(master: DataFrame) -> DataFrame:
    """Find all pairs of master emails that are one edit apart, with the first row number of each."""
    emails = (
        normalize_master(master)
        .dropna(subset=["email"])
        .groupBy(F.col("email").alias("text"))
        .agg(F.min("row_seq").alias("id"))
    )
    email_structs = [
        F.struct(F.col(f"{side}_text").alias("email"), F.col(f"{side}_id").alias("row"))
        for side in ("left", "right")
    ]
    first = F.least(*email_structs)
    second = F.greatest(*email_structs)
    return (
        find_one_edit_pairs(emails)
        .select(first["email"], second["email"], first["row"], second["row"])
        .toDF("email_a", "email_b", "row_a", "row_b")
    )
