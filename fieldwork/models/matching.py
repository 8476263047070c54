"""Fuzzy record linkage between sign-ups and the master list when neither email nor phone matches.

No manual labelling is needed. When both records have an email, email equality is the label and the
model sees only names and phones. When both have a phone, the roles of email and phone are swapped.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.text import any_of, blank_to_null
from fieldwork.models.logistic import fit_probability_column
from fieldwork.operators.contacts import (
    MATCH_KEYS,
    SOURCE_ROW,
    match_contacts,
    normalize_master,
)
from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import materialize_as_parquet, get_shuffle_partitions

# Maps each match field to the identifier it is derived from.
_MATCH_FIELDS = {"name": None, "mailbox": "email", "number": "phone"}
_SCORED_FIELDS = {**_MATCH_FIELDS, "mailbox_digits": "email"}

# Blocks with more contacts than this are split on an additional match field.
MAX_BLOCK_CONTACTS = 20

# Edit distances are capped. Fields over the length limit are compared only for equality (distance 0 or the cap).
_MAX_EDIT_DISTANCE = 3
_MAX_FIELD_LENGTH = 64

# Each record has dozens of blocking keys, so limit how many records' keys one task sorts.
_RECORDS_PER_TASK = 50_000


def _normalize_field(pattern: str, text: Column | str) -> Column:
    return blank_to_null(F.regexp_replace(F.lower(text), pattern, ""))


def _build_match_record() -> Column:
    """Build a struct of identifiers and match fields: name, email local part and phone without area code."""
    punctuation = r"[^\p{L}\p{N}]+"
    local_part = F.substring_index("email", "@", 1)
    first_name = _normalize_field(punctuation, "first_name")
    last_name = _normalize_field(punctuation, "last_name")
    return F.struct(
        *MATCH_KEYS,
        F.concat(first_name, F.lit(" "), last_name).alias("name"),
        _normalize_field(punctuation, local_part).alias("mailbox"),
        _normalize_field("[^0-9]+", local_part).alias("mailbox_digits"),
        F.right("phone", F.lit(7)).alias("number"),
    )


def _is_mixed_block() -> Column:
    return F.col("contacts").between(1, F.col("members") - 1)


def _build_single_field_blocks(records: DataFrame) -> DataFrame:
    """Return each record's block ``key`` and ``contacts`` count, for blocks with both sign-ups and contacts.

    Blocking keys hash a field's value and each single-character deletion, so values one edit apart share a key.
    Keys are generated once per distinct value, and those unique to one value collapse into a single block.
    Records share a ``pattern`` if they have the same value for the field and are missing the same other fields.
    """
    null_signature = F.hash(
        *(F.isnull(f"record.{field}") for field in _SCORED_FIELDS)
    ).alias("lacking")
    exploded_fields = F.posexplode(
        F.array(*(f"record.{field}" for field in _MATCH_FIELDS))
    ).alias("clue", "text")
    field_values = records.select(
        "id", "is_contact", null_signature, exploded_fields
    ).dropna()
    value_hash = F.xxhash64("clue", "text").alias("spelling")
    delete_positions = F.sequence(
        F.lit(0),
        F.when(F.length("text") <= _MAX_FIELD_LENGTH, F.length("text")).otherwise(0),
    )
    blocking_keys = F.transform(
        delete_positions,
        lambda pos: F.xxhash64(
            "clue", F.concat(F.left("text", pos - 1), F.substr("text", pos + 1))
        ),
    )
    block_window = Window.partitionBy("key")
    blocks = (
        field_values.groupBy("clue", "text")
        .agg(F.count_if("is_contact").alias("contacts"), F.count("*").alias("members"))
        .select(
            "contacts",
            "members",
            value_hash,
            F.explode(F.array_distinct(blocking_keys)).alias("key"),
        )
        .repartition(
            max(
                get_shuffle_partitions(records),
                math.ceil(records.count() / _RECORDS_PER_TASK),
            ),
            "key",
        )
        .select(
            "spelling",
            F.when(F.count("*").over(block_window) > 1, F.col("key")).alias("key"),
            *(
                F.sum(count_col).over(block_window).alias(count_col)
                for count_col in ("contacts", "members")
            ),
        )
        .filter(_is_mixed_block())
        .groupBy("spelling")
        .agg(F.collect_set(F.struct("key", "contacts")).alias("blocks"))
    )
    hashed = field_values.select("id", "is_contact", "clue", "lacking", value_hash)
    assignments = skew_safe_join(
        hashed, blocks.hint("merge"), ["spelling"], "inner"
    ).select("*", F.inline("blocks"))
    return assignments.select(
        "id",
        "is_contact",
        "clue",
        F.xxhash64("spelling", "lacking").alias("pattern"),
        F.coalesce("key", F.xxhash64("spelling")).alias("key"),
        "contacts",
    )


def _assign_blocks(
    records: DataFrame, block_contacts: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sign-ups and the contacts to compare under each blocking ``key``.

    A block holds records within one edit on some match fields. An oversized block, such as a common
    name, is split on additional fields until it is small enough or no fields remain. To cover records that no
    additional field distinguishes, the first contact of each pattern is kept as a representative (``stands_in``).
    """
    blocks = _build_single_field_blocks(records)
    oversized_variants = None
    signups = []
    contacts = []
    for n_fields in range(1, len(_MATCH_FIELDS) + 1):
        is_oversized = (F.col("contacts") > block_contacts) & (
            n_fields < len(_MATCH_FIELDS)
        )
        blocks = materialize_as_parquet(
            blocks.withColumn("pattern", F.when(is_oversized, F.col("pattern")))
        )
        oversized = blocks.filter(is_oversized).select(
            "id", "is_contact", "clue", "pattern", "key"
        )
        retained_contacts = blocks.filter(~is_oversized & F.col("is_contact")).select(
            "key", "id", F.lit(False)
        )
        representatives = (
            oversized.filter("is_contact")
            .groupBy("key", "pattern")
            .agg(F.min("id"), F.lit(True))
            .drop("pattern")
        )
        contacts.append(
            retained_contacts.union(representatives).toDF(
                "key", "master_row", "stands_in"
            )
        )
        signups.append(
            blocks.filter(~F.col("is_contact")).select(
                "key", "id", is_oversized.alias("in_crowd")
            )
        )

        if oversized.isEmpty():
            break
        if oversized_variants is None:
            oversized_variants = oversized.toDF(
                "id", "is_contact", "further_clue", "further_pattern", "further_key"
            )
        field_combinations = (
            oversized.filter(F.col("clue") < len(_MATCH_FIELDS) - 1)
            .join(oversized_variants.hint("merge"), ["id", "is_contact"])
            .filter(F.col("further_clue") > F.col("clue"))
        )
        sub_blocks = field_combinations.select(
            "id",
            "is_contact",
            F.col("further_clue").alias("clue"),
            *(
                F.xxhash64(name, f"further_{name}").alias(name)
                for name in ("pattern", "key")
            ),
        )
        sizes = sub_blocks.groupBy("key").agg(
            F.count_if("is_contact").alias("contacts"), F.count("*").alias("members")
        )
        blocks = skew_safe_join(
            sub_blocks,
            sizes.filter(_is_mixed_block()).drop("members").hint("merge"),
            ["key"],
            "inner",
        )
    return reduce(DataFrame.union, signups), reduce(DataFrame.union, contacts)


def _edit_distance(clue: str) -> Column:
    """Return the pair's edit distance on field ``clue``, capped at ``_MAX_EDIT_DISTANCE``; null if either is null."""
    left = F.col(f"signup.{clue}")
    right = F.col(f"contact.{clue}")
    # levenshtein returns -1 above its threshold, which pmod maps to the cap.
    capped = F.pmod(
        F.levenshtein(left, right, _MAX_EDIT_DISTANCE - 1), _MAX_EDIT_DISTANCE + 1
    )
    distance = F.when(
        F.greatest(F.length(left), F.length(right)) <= _MAX_FIELD_LENGTH, capped
    ).otherwise(_MAX_EDIT_DISTANCE)
    return F.when(left == right, 0).when(left != right, distance).alias(clue)


def _compare_candidate_pairs(
    signups: DataFrame, master: DataFrame, block_contacts: int
) -> DataFrame:
    """Compute comparison vectors for the candidate pairs in each block, aggregating them map-side.

    Coincidental near matches, such as phones one digit apart, grow quadratically with input size, so they
    are never shuffled or stored individually. An ``unmatched`` record keeps its lowest ``master_row`` per
    comparison vector, and ``pairs`` counts the distinct training pairs that a row represents.
    """
    records = signups.select("id", F.lit(False), "signup").union(
        master.select("master_row", F.lit(True), "contact")
    )
    signup_blocks, contact_blocks = _assign_blocks(
        records.toDF("id", "is_contact", "record"), block_contacts
    )
    # Matched records are only needed for training, which excludes pairs with a block representative.
    signup_blocks = signup_blocks.join(signups.hint("merge"), "id").filter(
        F.col("unmatched") | ~F.col("in_crowd")
    )
    contact_blocks = contact_blocks.join(master.hint("merge"), "master_row")
    comparisons = skew_safe_join(
        signup_blocks, contact_blocks.hint("merge"), ["key"], "inner"
    ).select(
        "id",
        "master_row",
        "unmatched",
        "stands_in",
        *(
            (F.col(f"signup.{key}") == F.col(f"contact.{key}")).alias(key)
            for key in MATCH_KEYS
        ),
        *map(_edit_distance, _SCORED_FIELDS),
    )
    min_distance = F.least(*_MATCH_FIELDS)
    n_similar = sum(
        F.when(F.col(field) < _MAX_EDIT_DISTANCE, 1).otherwise(0)
        for field in _MATCH_FIELDS
    )
    is_training_pair = ~F.col("stands_in") & (min_distance <= 1)
    # Values one edit apart share exactly one key, and those at the cap share none. Other pairs may recur across blocks.
    may_repeat = is_training_pair & ((min_distance == 0) | (n_similar > 1))
    return (
        comparisons.groupBy(
            F.when(F.col("unmatched") | may_repeat, F.col("id")).alias("id"),
            F.when(may_repeat, F.col("master_row")).alias("partner"),
            "unmatched",
            *MATCH_KEYS,
            *_SCORED_FIELDS,
        )
        .agg(
            F.min("master_row").alias("master_row"),
            F.count_if(is_training_pair).alias("pairs"),
        )
        .withColumn(
            "pairs", F.when(F.col("partner").isNull(), F.col("pairs")).otherwise(1)
        )
        .drop("partner")
    )


def _fit_match_probability(comparisons: DataFrame) -> Column:
    def label_pairs(label_key: str, feature_key: str) -> DataFrame:
        """Label pairs that blocking on the other fields would find, skipping label near misses as possible typos."""
        (label_field,) = (
            field for field, source in _MATCH_FIELDS.items() if source == label_key
        )
        is_unambiguous = F.col(label_key) | (F.col(label_field) > 1)
        is_candidate = any_of(
            F.col(field) <= 1 for field in _MATCH_FIELDS if field != label_field
        )
        features = (
            F.lit(None).alias(field) if source == label_key else field
            for field, source in _SCORED_FIELDS.items()
        )
        return comparisons.filter(
            is_unambiguous & is_candidate & ~F.col(feature_key).eqNullSafe(True)
        ).select(F.col(label_key).alias("same_person"), "pairs", *features)

    examples = label_pairs("email", "phone").union(label_pairs("phone", "email"))
    indicators = [
        F.col(field) > threshold
        for field in _SCORED_FIELDS
        for threshold in range(_MAX_EDIT_DISTANCE)
    ]
    return fit_probability_column(
        examples,
        "same_person",
        [*indicators, *map(F.isnotnull, _SCORED_FIELDS)],
        copies="pairs",
    )


def score_matches(
    contacts: DataFrame, master: DataFrame, block_contacts: int = MAX_BLOCK_CONTACTS
) -> DataFrame:
    """Return each unmatched row's most likely ``master_row`` and ``p_match`` (null and zero with no candidate).

    Records are deduplicated before comparison, keeping the first of any duplicate master rows.
    """
    is_unmatched = F.coalesce("email_row", "phone_row").isNull().alias("unmatched")
    source_rows = materialize_as_parquet(
        match_contacts(contacts, master).select(
            *SOURCE_ROW, _build_match_record().alias("signup"), is_unmatched
        )
    )
    signups = materialize_as_parquet(
        source_rows.select("signup", "unmatched")
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    master_records = materialize_as_parquet(
        normalize_master(master)
        .groupBy(_build_match_record().alias("contact"))
        .agg(F.min("row_seq").alias("master_row"))
    )

    comparisons = materialize_as_parquet(
        _compare_candidate_pairs(signups, master_records, block_contacts)
    )
    probability = _fit_match_probability(comparisons.filter(F.col("pairs") > 0))
    best_matches = (
        comparisons.filter("unmatched")
        .groupBy("id")
        .agg(F.min(F.struct((-probability).alias("doubt"), "master_row")).alias("best"))
    )
    scored = best_matches.join(signups.filter("unmatched").hint("merge"), "id").select(
        "signup", "best"
    )
    return skew_safe_join(source_rows.filter("unmatched"), scored, ["signup"]).select(
        *SOURCE_ROW,
        "best.master_row",
        F.zeroifnull(-F.col("best.doubt")).alias("p_match"),
    )
