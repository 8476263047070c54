"""Analysis of voters' script answers and of rating changes during a call."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.numbers import answer_number, safe_rate
from fieldwork.operators.joins import distinct_keys, skew_safe_join
from fieldwork.operators.ordering import sort_report
from fieldwork.session import materialize
from fieldwork.settings import CAMPAIGN, Campaign


def _filter_rating_answers(answers: DataFrame, campaign: Campaign) -> DataFrame:
    """Return initial and final rating answers with an ``is_final`` flag and the parsed ``number``."""
    is_initial = F.col("question").ilike(campaign.scale_question)
    is_final = F.col("question").ilike(campaign.final_question)
    return answers.filter(is_initial | is_final).select(
        "call_result_id",
        is_final.alias("is_final"),
        answer_number("answer").alias("number"),
    )


def pair_ratings(answers: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Aggregate (initial, final) rating pairs to one row per call and persuadable initial rating.

    ``pairs`` and ``final_total`` equal the count and sum over a join of initial to final answers.
    They are computed by multiplication to avoid quadratic row growth on calls with many answers.
    """
    is_final = F.col("is_final")
    rating = F.col("number")
    initial_structs = (
        F.struct(
            F.lit(score).alias("initial_rating"),
            F.count_if(~is_final & (rating == score)).cast("double").alias("weight"),
        )
        for score in campaign.persuadable_ratings
    )
    calls = (
        _filter_rating_answers(answers, campaign)
        .groupBy("call_result_id")
        .agg(
            F.array(*initial_structs).alias("initial"),
            F.bool_or(is_final).alias("has_final"),
            F.count(F.when(is_final, rating)).alias("finals"),
            F.sum(F.when(is_final, rating.cast("double"))).alias("final_sum"),
        )
    )
    weight = F.col("weight")
    return (
        calls.select("*", F.inline("initial"))
        .filter(weight > 0)
        .select(
            "call_result_id",
            "initial_rating",
            "has_final",
            (weight * F.col("finals")).alias("pairs"),
            (weight * F.col("final_sum")).alias("final_total"),
        )
    )


def persuasion_effectiveness(pairs: DataFrame) -> DataFrame:
    """Compute the call count, share of calls with a final rating, and mean shift per initial rating."""
    mean_final = safe_rate(F.sum("final_total"), F.sum("pairs"))
    report = pairs.groupBy("initial_rating").agg(
        F.count("*").alias("total_ids"),
        safe_rate(F.count_if("has_final"), F.count("*")).alias("second_id_rate"),
        (mean_final - F.col("initial_rating")).alias("avg_id_shift"),
    )
    return sort_report(report, "initial_rating")


def rating_transitions(answers: DataFrame, campaign: Campaign = CAMPAIGN) -> DataFrame:
    """Count calls per (initial, final) rating pair, with each pair's share of its initial rating's total."""
    is_final = F.col("is_final")
    rating = F.col("number")
    ratings = materialize(
        _filter_rating_answers(answers, campaign)
        .filter(
            F.when(is_final, rating.isNotNull()).otherwise(
                rating.isin(*campaign.persuadable_ratings)
            )
        )
        .distinct()
    )
    initial = ratings.filter(~is_final).select(
        "call_result_id", rating.alias("initial_rating")
    )
    final = ratings.filter(is_final).select(
        "call_result_id", rating.alias("final_rating")
    )
    # A call has at most one initial row per persuadable rating, so the join fan-out is bounded.
    pairs = skew_safe_join(final, initial, ["call_result_id"], "inner")
    unpaired = initial.join(
        distinct_keys(final.select("call_result_id")), "call_result_id", "left_anti"
    )
    counts = (
        pairs.unionByName(unpaired, allowMissingColumns=True)
        .groupBy("initial_rating", "final_rating")
        .agg(F.count("*").alias("calls"))
    )
    totals = counts.groupBy("initial_rating").agg(F.sum("calls").alias("total"))
    return skew_safe_join(counts, totals, ["initial_rating"], null_safe=True).select(
        "initial_rating",
        "final_rating",
        "calls",
        safe_rate("calls", "total").alias("share"),
    )


def top_script_answers(answers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` answers per question by call count, ignoring case and surrounding spaces."""
    normalized = answers.select(
        "call_result_id", *(F.trim(F.lower(c)).alias(c) for c in ("question", "answer"))
    ).filter((F.col("question") != "") & (F.col("answer") != ""))

    # Also count every call under a null answer, which holds the question's total and always ranks first.
    counts = (
        normalized.withColumn("answer", F.explode(F.array("answer", F.lit(None))))
        .groupBy("question", "answer")
        .agg(F.count_distinct("call_result_id").alias("calls"))
    )
    # Spark pushes the rank limit down to each task, so only a few rows per task reach the window.
    rank_window = Window.partitionBy("question").orderBy(
        F.desc("calls"), F.asc_nulls_first("answer")
    )
    return (
        counts.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n + 1)
        .select(
            "question",
            (F.col("rank") - 1).alias("place"),
            "answer",
            "calls",
            safe_rate("calls", F.first("calls").over(rank_window)).alias("share"),
        )
        .filter(F.col("place") > 0)
    )
