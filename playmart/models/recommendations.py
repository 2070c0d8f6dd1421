"""Artist recommendations from the charts of each user's taste community."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import DAY_MS
from playmart.graphs.communities import find_communities, count_user_artist_plays
from playmart.models.evaluation import EvaluationResult, get_holdout_start_day
from playmart.operators.joins import lookup_join
from playmart.operators.numbering import top_per_group, with_row_numbers
from playmart.operators.plays import plays
from playmart.operators.relational import union_labelled, unseen_rows
from playmart.schemas import BIGINT, DOUBLE, INT, TEXT, TableSpec, columns
from playmart.scratch import materialize

RECOMMENDATIONS = TableSpec(
    "recommendations", columns(user_id=BIGINT, rec_rank=INT, artist=TEXT, score=DOUBLE)
)

_GLOBAL_COMMUNITY = "everyone"
_CHART_ENTRIES_PER_TASK = 10_000


def recommend(
    events: DataFrame, size: int = 10, held_out_days: int = 14
) -> EvaluationResult:
    """``size`` unheard artists for each user, learned from all but the last ``held_out_days``.

    Users are grouped into communities by what they play. An artist's score for a user is its
    number of listeners in the user's community, plus a fraction that grows with its listeners
    overall. The metric is the share of users who went on to play a recommended artist, among those
    who played any artist new to them. The baseline recommends by listeners overall.
    """
    played = plays(events, "user_id", "artist", "ts")
    in_training = F.col("ts") < get_holdout_start_day(played, held_out_days) * DAY_MS
    heard = count_user_artist_plays(played.filter(in_training))
    communities = find_communities(heard)
    offers = _generate_candidates(heard, communities.users, size)

    def best(entries: DataFrame) -> DataFrame:
        scored = entries.groupBy("user_id", "artist").agg(F.max("score").alias("score"))
        top = top_per_group(
            scored, "rec_rank", [F.desc("score"), "artist"], ["user_id"], size
        )
        return top.select(*RECOMMENDATIONS.schema.names)

    rows = materialize(best(offers))
    baseline = best(offers.filter(F.col("chart") == _GLOBAL_COMMUNITY))
    shares = _compute_hit_rates(
        _find_discovered_artists(played.filter(~in_training), heard), rows, baseline
    )
    return EvaluationResult(rows, "share of users with a hit", *shares)


def _generate_candidates(
    heard: DataFrame, communities: DataFrame, size: int
) -> DataFrame:
    """The top of each user's community chart and of everyone's, without what they have heard.

    A user who knows n artists finds their best ``size`` new ones within a chart's first
    n + ``size`` places. So the result is exact, though no user is scored against all artists.
    """
    both_charts = F.explode(
        F.array(F.col("community").cast("string"), F.lit(_GLOBAL_COMMUNITY))
    )
    members = communities.select("user_id", both_charts.alias("chart"))
    votes = lookup_join(heard, members, ["user_id"]).groupBy("chart", "artist").count()
    overall = heard.groupBy("artist").agg(
        (1 - 1 / (F.count("*") + 1)).alias("fraction")
    )
    peers = F.when(F.col("chart") != _GLOBAL_COMMUNITY, F.col("count")).otherwise(0)
    scored = lookup_join(votes, overall, ["artist"], skewed_like=heard).select(
        "chart", "artist", (F.col("fraction") + peers).alias("score")
    )
    charts = materialize(
        with_row_numbers(scored, "place", [F.desc("score"), "artist"], ["chart"])
    )

    depths = heard.groupBy("user_id").agg((F.count("*") + size).alias("depth"))
    starts = F.explode(
        F.sequence(F.lit(1), "depth", F.lit(_CHART_ENTRIES_PER_TASK).cast("long"))
    )
    end = F.least("depth", F.col("start") + (_CHART_ENTRIES_PER_TASK - 1))
    places = (
        members.join(depths, "user_id")
        .withColumn("start", starts)
        .repartition("user_id", "start")
        .select("user_id", "chart", F.explode(F.sequence("start", end)).alias("place"))
    )
    entries = lookup_join(places, charts, ["chart", "place"]).drop("place")
    return materialize(entries.join(heard, ["user_id", "artist"], "left_anti"))


def _find_discovered_artists(later_plays: DataFrame, heard: DataFrame) -> DataFrame:
    """The known artists that known users went on to play for the first time."""
    pair = ["user_id", "artist"]
    found = materialize(unseen_rows(later_plays.select(*pair), heard, pair))
    known = found
    for side in pair:
        known = lookup_join(
            known, heard.select(side).distinct(), [side], "left_semi", found
        )
    return known


def _compute_hit_rates(
    discovered: DataFrame, model: DataFrame, baseline: DataFrame
) -> tuple:
    lists = {"model": model, "baseline": baseline}
    judged = discovered.join(
        union_labelled("list", lists), ["user_id", "artist"], "left"
    )
    hits = [
        F.max(F.col("list").eqNullSafe(name).cast("int")).alias(name) for name in lists
    ]
    return tuple(judged.groupBy("user_id").agg(*hits).agg(*map(F.avg, lists)).first())
