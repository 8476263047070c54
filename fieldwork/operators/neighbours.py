"""Find all string pairs at edit distance 1 without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.joins import skew_safe_join
from fieldwork.session import get_shuffle_partitions

# Hashing every variant directly is quadratic in string length, so longer ones are hashed incrementally.
_MAX_DIRECT_HASH_LENGTH = 200
# Sentinel ``gap`` values: no deletion, and a deletion anywhere within a run of repeated characters.
_NO_GAP, _ANY_GAP = 0, -1


def _char_at(position: Column) -> Column:
    return F.get("chars", position - 1)


def _pair_hash(first_pos: Column, second_pos: Column) -> Column:
    return F.hash(_char_at(first_pos), F.lit(0), _char_at(second_pos)).cast("bigint")


def _hash_deletion_variants(strings: DataFrame) -> DataFrame:
    """Hash each string and its distinct single-deletion variants; ``gap`` is the deleted position.

    Long variants are hashed as the sum of their bigram hashes, so a deletion only changes the terms
    around the deleted position.
    """
    gap, length = F.col("gap"), F.size("chars")
    positions = F.sequence(F.lit(_NO_GAP), length)
    bigram_sum = F.aggregate(
        positions, F.lit(0).cast("bigint"), lambda acc, i: acc + _pair_hash(i, i + 1)
    )
    hash_delta = (
        _pair_hash(gap - 1, gap + 1)
        - _pair_hash(gap - 1, gap)
        - _pair_hash(gap, gap + 1)
    )
    incremental_hash = F.col("pair_sum") + F.when(gap == _NO_GAP, 0).otherwise(
        hash_delta
    )
    direct_hash = F.xxhash64(
        F.concat(F.left("text", gap - 1), F.substr("text", gap + 1))
    )
    is_long = length - (gap != _NO_GAP).cast("int") > _MAX_DIRECT_HASH_LENGTH
    return (
        strings.repartition(get_shuffle_partitions(strings), "id")
        .withColumn("chars", F.split("text", ""))
        .withColumn("pair_sum", F.when(length > _MAX_DIRECT_HASH_LENGTH, bigram_sum))
        .withColumn("gap", F.explode(positions))
        .filter((gap == _NO_GAP) | ~F.equal_null(_char_at(gap), _char_at(gap - 1)))
        .select(
            F.when(is_long, incremental_hash).otherwise(direct_hash).alias("variant"),
            F.when(_char_at(gap) == _char_at(gap + 1), _ANY_GAP)
            .otherwise(gap)
            .alias("gap"),
            "id",
        )
    )


def _is_one_edit_apart(left: str, right: str) -> Column:
    """Check for an edit distance of 1 by comparing the suffixes after the first mismatch.

    The built-in ``levenshtein`` takes quadratic time even when it is given a threshold.
    """
    mismatch_pos = F.array_position(
        F.zip_with(F.split(left, ""), F.split(right, ""), F.equal_null), False
    )

    def get_suffix(text: str, other: str) -> Column:
        return F.substr(
            text,
            (mismatch_pos + (F.length(text) >= F.length(other)).cast("int")).cast(
                "int"
            ),
        )

    return (F.col(left) != F.col(right)) & (
        get_suffix(left, right) == get_suffix(right, left)
    )


def find_one_edit_pairs(strings: DataFrame) -> DataFrame:
    """Return all string pairs that differ by one insertion, deletion or substitution, lower id first.

    ``strings`` must have a unique ``text`` and a compact ``id`` per row; the result has ``left_id``,
    ``right_id``, ``left_text`` and ``right_text``. Candidates are found by symmetric deletion: a pair
    matches after deleting the same position from both strings, or one character from the longer. The
    self-join shuffles only variant hashes, and a shared prefix or email domain alone yields no candidates.
    """
    variants = _hash_deletion_variants(strings)
    left = variants.toDF("variant", "left_gap", "left_id")
    # Spark's size estimate ignores the explode, so force a sort-merge join to prevent a broadcast.
    right = variants.toDF("variant", "right_gap", "right_id").hint("merge")
    gaps_compatible = (F.col("left_gap") == F.col("right_gap")) | (
        F.least("left_gap", "right_gap") <= _NO_GAP
    )
    candidates = (
        left.join(right, "variant")
        .filter(gaps_compatible & (F.col("left_id") < F.col("right_id")))
        .select("left_id", "right_id")
        .distinct()
    )
    for side in ("left", "right"):
        text_lookup = strings.select("id", "text").toDF(f"{side}_id", f"{side}_text")
        candidates = skew_safe_join(candidates, text_lookup, [f"{side}_id"], "inner")
    return candidates.filter(_is_one_edit_apart("left_text", "right_text"))
