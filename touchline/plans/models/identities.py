"""Entity resolution for team names across results and ratings.

String similarity misses renamed teams and wrongly links different teams with similar names. Date
co-occurrence is a stronger signal: apart from periodic rating lists, a team is rated on the days it plays.
A rating is an *orphan* if its name has no match that day. A name that played on nearly all of another
name's orphan days is treated as the same team.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.components import connected_components
from touchline.operators.containment import containment_join
from touchline.operators.joins import lookup
from touchline.operators.ranking import top_n
from touchline.operators.similarity import edit_distance_join
from touchline.plans.quality.names import name_mentions
from touchline.runtime import run_in_parallel, materialize

MAX_EDITS = 2

# Expected fraction of orphan days on which the true team has a match; the rest are missing results.
HIT_RATE = 0.85

# Matches cluster in international weeks, so two teams share a day this many times more often than by chance.
CROWDING = 3

# The minimum log-odds to accept a calendar link, and the prior log-odds for two similarly spelled names.
MIN_LOG_ODDS = 3.0
SIMILAR_LOG_ODDS = -1.0

# Rarity is a logarithm, scaled and rounded to an integer so that sums don't depend on summation order.
_RARITY_UNITS = 10


def learn_aliases(results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Map each ``alias`` to its canonical ``team``, the name under which the team plays most often.

    ``evidence`` is ``calendar`` or ``spelling``; ``shared_days`` counts the orphan days that a
    calendar link explains. The inputs must be clean rows with no aliases applied.
    """
    # Aggregate to one row per name and day, so each per-name window is bounded by the number of dates.
    daily_activity = (
        name_mentions(results, ratings)
        .groupBy(F.col("team").alias("name"), "day")
        .agg(F.expr("bool_or(plays) AS plays"), F.expr("bool_or(NOT plays) AS rated"))
        .transform(materialize, "diary")
    )
    name_stats = (
        daily_activity.groupBy("name")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("count_if(plays) AS match_days"),
            F.expr("bool_or(rated) AS rated"),
        )
        .transform(materialize, "usage")
    )
    match_days = daily_activity.filter("plays").select("name", "day")
    num_names = name_stats.count() + 1
    orphans = materialize(_find_orphan_days(daily_activity), "orphans")
    similar_pairs, cooccurring_pairs = run_in_parallel(
        results.sparkSession,
        lambda: materialize(_find_similar_names(name_stats), "similar"),
        lambda: materialize(
            find_cooccurring_names(orphans, match_days, num_names), "synchronous"
        ),
    )
    candidates = similar_pairs.selectExpr(
        "name", "partner", f"{SIMILAR_LOG_ODDS}D AS prior"
    ).unionByName(cooccurring_pairs.withColumn("prior", F.lit(-math.log(num_names))))
    calendar_links = materialize(
        _link_by_calendar(candidates, orphans, match_days), "calendar-links"
    )
    spelling_links = _link_by_spelling(similar_pairs, name_stats).join(
        calendar_links, "name", "left_anti"
    )
    return _cluster_names(calendar_links.unionByName(spelling_links), name_stats)


def _find_orphan_days(daily_activity: DataFrame) -> DataFrame:
    """Find ratings with no same-day match, excluding rating list days, when most rated teams didn't play."""
    rated = daily_activity.filter("rated")
    days = rated.groupBy("day").agg(
        F.expr("count_if(NOT plays) > greatest(count(*) / 2, 2) AS is_list")
    )
    list_days = materialize(days.filter("is_list"), "list-days")
    return (
        rated.filter("NOT plays")
        .join(list_days, "day", "left_anti")
        .select("name", "day")
    )


def _find_similar_names(name_stats: DataFrame) -> DataFrame:
    """Pair each name that appears in only one source with all other names within ``MAX_EDITS`` edits."""
    single_source = name_stats.filter("match_days = 0 OR NOT rated")
    pairs = edit_distance_join(
        single_source,
        name_stats.selectExpr("name AS partner"),
        "name",
        "partner",
        MAX_EDITS,
    )
    return pairs.filter("name <> partner")


def find_cooccurring_names(
    orphans: DataFrame, match_days: DataFrame, num_names: int
) -> DataFrame:
    """Pair each ``name`` with every ``partner`` that played on all days in one of its probes (sets of orphan days).

    The containment join avoids generating rows for teams that only share a few days with a name.
    """
    probes = materialize(_build_probes(orphans, match_days, num_names), "probes")
    return containment_join(
        probes.selectExpr(
            "name AS owner", "transform(days, day -> unix_date(day)) AS elements"
        ),
        match_days.selectExpr("name AS holder", "unix_date(day) AS element"),
    ).toDF("name", "partner")


def _build_probes(
    orphans: DataFrame, match_days: DataFrame, num_names: int
) -> DataFrame:
    """Build probes: lists of ``days`` that start at each orphan day of a name and continue with its next rarest.

    A day is rare if few of the ``num_names`` names played on it. Each probe is just long enough to expect
    about one false positive across all teams and all of the name's probes. Probe length therefore grows
    with the number of teams and does not depend on how far apart the days are.
    """
    rarity = (
        F.round(_RARITY_UNITS * F.log(num_names / F.count("*")))
        .cast("long")
        .alias("rarity")
    )
    day_rarity = materialize(
        match_days.groupBy("day").agg(rarity).filter("rarity > 0"), "day-rarity"
    )
    name_window = Window.partitionBy("name")
    preceding_rarity = F.sum("rarity").over(
        name_window.orderBy(F.desc("rarity"), "day")
    ) - F.col("rarity")
    required_rarity = _RARITY_UNITS * F.log(num_names * F.count("*").over(name_window))
    # Normalize by the name's required rarity so that each probe spans a window range of 1.
    normalized = orphans.join(day_rarity, "day").withColumns(
        {
            "start": preceding_rarity / required_rarity,
            "share": F.col("rarity") / required_rarity,
        }
    )
    probe_window = name_window.orderBy("start").rangeBetween(0, 1)
    probes = normalized.withColumns(
        {
            "days": F.collect_list("day").over(probe_window),
            "reach": F.sum("share").over(probe_window),
        }
    )
    return probes.filter("reach >= 1").select("name", "days")


def _link_by_calendar(
    candidates: DataFrame, orphans: DataFrame, match_days: DataFrame
) -> DataFrame:
    """Score candidates over all of a name's orphan days, and keep the best partner if it meets ``MIN_LOG_ODDS``.

    A shared day is down-weighted by how often the partner played that year, so a team that plays
    daily contributes no evidence.
    """
    yearly_match_days = F.count("*").over(Window.partitionBy("partner", F.year("day")))
    random_hit_rate = F.least(CROWDING * yearly_match_days / 365, F.lit(HIT_RATE))
    schedule = (
        match_days.withColumnRenamed("name", "partner")
        .join(candidates.select("partner").distinct(), "partner", "left_semi")
        .withColumn("hit", F.log(HIT_RATE / random_hit_rate))
    )
    scored = (
        candidates.groupBy("name", "partner")
        .agg(F.max("prior").alias("prior"))
        .join(orphans, "name")
        .join(schedule, ["partner", "day"], "left")
        .groupBy("name", "partner")
        .agg(
            F.count("hit").alias("shared_days"),
            (
                F.max("prior") + F.sum(F.coalesce("hit", F.lit(math.log(1 - HIT_RATE))))
            ).alias("log_odds"),
        )
    )
    accepted = scored.filter(F.col("log_odds") >= MIN_LOG_ODDS)
    best = top_n(accepted, ["name"], [F.round("log_odds", 6).desc(), "partner"], 1)
    return best.select("name", "partner", "shared_days")


def _link_by_spelling(similar_pairs: DataFrame, name_stats: DataFrame) -> DataFrame:
    """Link each name too rare for calendar matching to the closest much more frequent name by edit distance."""
    pair_counts = lookup(
        similar_pairs,
        name_stats,
        "name",
        "days",
        "inner",
        own_days="name",
        partner_days="partner",
    )
    likely_typos = pair_counts.filter(
        "own_days <= greatest(3, partner_days / 100) AND partner_days >= 5 * own_days"
    )
    nearest = top_n(
        likely_typos, ["name"], ["distance", F.desc("partner_days"), "partner"], 1
    )
    return nearest.selectExpr("name", "partner", "0L AS shared_days")


def _cluster_names(links: DataFrame, name_stats: DataFrame) -> DataFrame:
    """Group linked names into connected components, using the name with the most match days as canonical."""
    links = materialize(links, "links")
    members = (
        connected_components(links, "name", "partner")
        .withColumnRenamed("node", "name")
        .join(name_stats, "name")
    )
    canonical_names = top_n(
        members, ["component"], [F.desc("match_days"), F.desc("days"), "name"], 1
    )
    support = (
        links.selectExpr("explode(array(name, partner)) AS name", "shared_days")
        .groupBy("name")
        .agg(F.max("shared_days").alias("shared_days"))
    )
    return (
        lookup(members, canonical_names, "component", "name", team="component")
        .filter("name <> team")
        .join(support, "name")
        .selectExpr(
            "name AS alias",
            "team",
            "IF(shared_days > 0, 'calendar', 'spelling') AS evidence",
            "shared_days",
        )
    )
