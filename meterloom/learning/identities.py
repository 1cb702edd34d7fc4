"""Entity resolution that links renamed or misspelt devices to their original identity.

Succession is determined by time, regardless of which name is registered. However, a registered name
is assumed to be spelt correctly, and two registered devices that report concurrently are distinct
meters. Each matching strategy finds a name's best match through a join key or a sort, which avoids
pairwise comparison. Every link has an ``alias``, an ``earlier`` name and a ``score`` of at most 1.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.clock import HOUR, add_seconds, epoch_seconds
from meterloom.functions.naming import normalize_name
from meterloom.model import DEVICE_KEY
from meterloom.operators.bundles import pack_rows, estimate_partition_count, unpack_rows
from meterloom.operators.graphs import connected_components
from meterloom.operators.skew import broadcast_if_small, prepare_for_skew_join
from meterloom.workspace import materialize, scratch_folder

_LEADING_FOLDERS = r"\A.*[/\\]"
_PUNCTUATION = r"[^\p{L}\p{N}]+"

PersistFn = Callable[[DataFrame], DataFrame]


def match_identities(
    feed_rows: DataFrame,
    file_rows: DataFrame,
    registry: DataFrame,
    min_shared: int = 10,
    min_score: float = 0.6,
    max_gap_hours: int = 6,
) -> DataFrame:
    """Match device names across the valid feed and file rows, returning one row per linked device.

    ``earlier_building`` and ``earlier_device`` are the canonical identity at the start of the rename
    chain, and ``device_id`` is the lowest ID in the registry for any of the meter's names.
    ``evidence`` lists the strategies that support the device's direct link to ``linked_building``
    and ``linked_device``, and ``score`` is the highest of their scores.
    """
    columns = [_device_name_struct(), "point_name", "wall_time", "reading"]
    with scratch_folder(registry.sparkSession) as scratch:
        persist = partial(materialize, within=scratch)
        feed_readings = feed_rows.select(*columns, F.lit(True).alias("in_feed"))
        readings = feed_readings.union(
            persist(file_rows.select(*columns, F.lit(False).alias("in_feed")))
        )
        series = persist(_summarize_series(readings))
        names = persist(_rank_names(series, registry))
        links_by_strategy = {
            "spelling": _link_by_spelling(names),
            "same_readings": _link_by_shared_readings(
                readings, names, min_shared, persist
            ),
            "succession": _link_by_succession(series, names, max_gap_hours * HOUR),
        }
        links = _select_best_links(links_by_strategy, min_score).withColumnRenamed(
            "alias", "name"
        )
        linked = persist(names.join(links, "name", "left"))
        members = persist(_with_meter_id(linked, scratch))
        conflicts = persist(_find_overlapping_names(members))
        if not conflicts.isEmpty():
            valid_link = F.when(F.isnull("is_rival"), F.col("earlier"))
            resolved = linked.join(conflicts, "name", "left").withColumn(
                "earlier", valid_link
            )
            members = _with_meter_id(resolved, scratch)
        return materialize(_with_canonical_identity(members))


def apply_identities(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Apply the canonical names from ``match_identities``, so each meter's history has one key."""
    canonical_columns = {
        name: F.coalesce(f"earlier_{name}", name) for name in DEVICE_KEY
    }
    renames = broadcast_if_small(
        matches.select(*DEVICE_KEY, "earlier_building", "earlier_device")
    )
    return (
        df.join(renames, DEVICE_KEY, "left")
        .withColumns(canonical_columns)
        .select(*df.columns)
    )


def _device_name_struct() -> Column:
    return F.struct(*DEVICE_KEY).alias("name")


def _select_best_per_key(
    candidates: DataFrame, key: str, rank_key: Column
) -> DataFrame:
    row = F.struct(*[name for name in candidates.columns if name != key])
    return (
        candidates.groupBy(key)
        .agg(F.max_by(row, rank_key).alias("best"))
        .select(key, "best.*")
    )


def _select_best_links(
    links_by_strategy: dict[str, DataFrame], min_score: float
) -> DataFrame:
    """Select each alias's best-supported link. A spelling match to a registered name takes priority."""
    labelled = [
        links.withColumn("evidence", F.lit(strategy))
        for strategy, links in links_by_strategy.items()
    ]
    candidates = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)
        .filter(F.col("score") >= min_score)
        .groupBy("alias", "earlier")
        .agg(
            F.sort_array(F.collect_set("evidence")).alias("evidence"),
            F.max("score").alias("score"),
            F.max("to_register").alias("to_register"),
        )
    )
    rank_key = F.struct("to_register", F.size("evidence"), "score", "earlier")
    return _select_best_per_key(candidates, "alias", rank_key)


def _with_meter_id(linked: DataFrame, within: str) -> DataFrame:
    """Add a ``meter`` column that identifies each connected component of linked names."""
    edge_columns = F.greatest("name", "earlier").alias("node"), F.least(
        "name", "earlier"
    ).alias("peer")
    components = connected_components(
        linked.filter(F.isnotnull("earlier")).select(*edge_columns), within
    )
    with_components = linked.join(
        components.withColumnRenamed("node", "name"), "name", "left"
    )
    return with_components.withColumn("meter", F.coalesce("component", "name")).drop(
        "component"
    )


def _find_overlapping_names(members: DataFrame) -> DataFrame:
    """Find registered names that overlap in time with another registered name of the same meter."""
    meter_window = Window.partitionBy("meter").orderBy("seen_from", "name")
    max_prev_end = F.max("seen_until").over(
        meter_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = F.lead("seen_from").over(meter_window)
    overlaps = (F.col("seen_from") <= max_prev_end) | (
        next_start <= F.col("seen_until")
    )
    registered = members.dropna(subset=["device_id", "seen_from"])
    return registered.select("name", overlaps.alias("is_rival")).filter("is_rival")


def _with_canonical_identity(members: DataFrame) -> DataFrame:
    """Map each alias to the root of its link chain, or to the oldest name if the links form a cycle."""
    rank_key = F.struct(
        F.isnotnull("earlier"), F.isnull("live_from"), "live_from", "name"
    )
    meters = members.groupBy("meter").agg(
        F.min(rank_key)["name"].alias("identity"), F.min("device_id").alias("device_id")
    )
    return (
        members.drop("device_id")
        .join(prepare_for_skew_join(meters), "meter")
        .filter(F.col("name") != F.col("identity"))
        .select(
            "name.*",
            *[
                F.col("identity")[field].alias(f"earlier_{field}")
                for field in DEVICE_KEY
            ],
            "device_id",
            *[F.col("earlier")[field].alias(f"linked_{field}") for field in DEVICE_KEY],
            F.array_join("evidence", ", ").alias("evidence"),
            "score",
        )
    )


def _summarize_series(readings: DataFrame) -> DataFrame:
    """Compute each series' count, standard deviation, time range, and first and last feed readings."""
    feed_time = F.when(F.col("in_feed"), F.col("wall_time"))
    return readings.groupBy("name", "point_name").agg(
        F.count("*").alias("readings"),
        F.stddev_pop("reading").alias("spread"),
        F.min("wall_time").alias("seen_from"),
        F.max("wall_time").alias("seen_until"),
        F.min(feed_time).alias("first_time"),
        F.max(feed_time).alias("last_time"),
        F.min_by("reading", feed_time).alias("first_reading"),
        F.max_by("reading", feed_time).alias("last_reading"),
    )


def _rank_names(series: DataFrame, registry: DataFrame) -> DataFrame:
    """Return every name with a ``seniority`` sort key; the spelling that sorts first is preferred."""
    registered = registry.groupBy(_device_name_struct()).agg(
        F.min("device_id").alias("device_id")
    )
    observed = series.groupBy("name").agg(
        F.sum("readings").alias("readings"),
        F.min("seen_from").alias("seen_from"),
        F.max("seen_until").alias("seen_until"),
        F.count("first_time").alias("live_points"),
        F.min("first_time").alias("live_from"),
        F.max("last_time").alias("live_until"),
    )
    seniority = F.struct(
        F.isnull("device_id").alias("unregistered"),
        F.isnull("live_from").alias("only_in_files"),
        F.col("live_from").cast("date").alias("since"),
        (-F.col("readings")).alias("rarity"),
        "name",
    )
    return observed.join(registered, "name", "full").withColumn("seniority", seniority)


def _link_by_spelling(names: DataFrame) -> DataFrame:
    """Link names that differ only in case or surrounding spaces.

    Names that also differ in punctuation or a directory prefix are linked with a lower score.
    """
    building = F.regexp_replace("name.building", _LEADING_FOLDERS, "")
    alphanumeric = [
        F.lower(F.regexp_replace(field, _PUNCTUATION, ""))
        for field in (building, "name.device")
    ]
    normalized = [normalize_name(F.col("name")[field]) for field in DEVICE_KEY]
    match_keys = F.create_map(
        F.lit(1.0), F.array(*normalized), F.lit(0.9), F.array(*alphanumeric)
    )
    keyed_names = names.select("*", F.explode(match_keys).alias("score", "spelling"))
    preferred_names = (
        keyed_names.groupBy("score", "spelling")
        .agg(
            F.min("seniority").alias("senior"), F.count("device_id").alias("registered")
        )
        .filter(F.col("registered") <= 1)
    )
    return (
        keyed_names.join(preferred_names, ["score", "spelling"])
        .filter(F.isnull("device_id") & (F.col("senior") < F.col("seniority")))
        .select(
            F.col("name").alias("alias"),
            F.col("senior.name").alias("earlier"),
            "score",
            F.when(F.col("registered") == 1, F.col("score")).alias("to_register"),
        )
    )


def _link_by_shared_readings(
    readings: DataFrame, names: DataFrame, min_shared: int, persist: PersistFn
) -> DataFrame:
    """Link names whose readings duplicate those of a device that ranks ahead in ``seniority``.

    Each non-zero reading votes for the top-ranked name with the same point, time and value. The
    score is the fraction of matching readings at the times shared by the alias and its best candidate.
    """
    sample_keys = ["point_name", "wall_time"]
    value = F.col("reading")
    nonzero_readings = readings.filter(value != 0).drop("in_feed")
    time_ranges = names.select(F.col("name").alias("alias"), "seen_from", "seen_until")
    votes = _count_shared_values(nonzero_readings, names, min_shared, persist)
    best_candidates = persist(
        _select_best_per_key(votes, "alias", F.struct("shared", "earlier")).join(
            time_ranges, "alias"
        )
    )
    alias_readings = (
        nonzero_readings.withColumnRenamed("name", "alias")
        .join(broadcast_if_small(best_candidates.select("alias", "earlier")), "alias")
        .distinct()
    )
    join_condition = (F.col("name") == F.col("earlier")) & F.col("wall_time").between(
        F.col("seen_from"), F.col("seen_until")
    )
    candidate_readings = (
        readings.join(broadcast_if_small(best_candidates), join_condition, "left_semi")
        .groupBy(F.col("name").alias("earlier"), *sample_keys)
        .agg(F.min(value).alias("least"), F.max(value).alias("greatest"))
    )
    is_match = value.between(F.col("least"), F.col("greatest"))
    return (
        alias_readings.join(candidate_readings, ["earlier", *sample_keys])
        .groupBy("alias", "earlier")
        .agg(F.avg(is_match.cast("int")).alias("score"))
    )


def _count_shared_values(
    readings: DataFrame, names: DataFrame, min_shared: int, persist: PersistFn
) -> DataFrame:
    """Count an unregistered ``alias``'s distinct values by the top-ranked name that also reports them.

    The readings are shuffled once, using each name's ``seniority`` rank as a surrogate key.
    """
    sorted_names = names.orderBy("seniority").select("name", "seniority.unregistered")
    ranks = broadcast_if_small(
        persist(sorted_names.withColumn("rank", F.monotonically_increasing_id()))
    )
    num_partitions = estimate_partition_count(
        names.sparkSession, names.agg(F.sum("readings")).first()[0] or 0
    )
    value_columns = ["wall_time", "reading"]
    day = F.col("wall_time").cast("date").alias("day")
    packed_by_day = (
        pack_rows(
            readings.select("name.*", "point_name", day, *value_columns), value_columns
        )
        .select(_device_name_struct(), "point_name", "day", *value_columns)
        .join(ranks, "name")
        .drop("name")
        .repartition(num_partitions, "point_name", "day")
    )

    def build_name_lookup(rank_column: str, name_column: str) -> DataFrame:
        return ranks.select(
            F.col("rank").alias(rank_column), F.col("name").alias(name_column)
        )

    same_reading_window = Window.partitionBy(
        "reading", "wall_time", "point_name", "day"
    )
    return (
        unpack_rows(packed_by_day, value_columns)
        .withColumn("owner", F.min("rank").over(same_reading_window))
        .filter(F.col("unregistered") & (F.col("owner") < F.col("rank")))
        .groupBy("rank", "owner")
        .agg(F.count_distinct("reading").alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .join(build_name_lookup("rank", "alias"), "rank")
        .join(build_name_lookup("owner", "earlier"), "owner")
        .select("alias", "earlier", "shared")
    )


def _link_by_succession(
    series: DataFrame, names: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Link names that start in the feed just after another in the building stops, at similar values.

    Predecessors' last readings and successors' first readings are sorted together, and each
    successor point votes for its nearest neighbour. The score is the fraction of points that agree.
    """
    time_ranges = names.select(
        "name", "live_from", "live_until", "live_points", "seniority"
    )
    feed_series = series.filter(F.isnotnull("first_time")).join(time_ranges, "name")

    def time_bucket(time_column: str) -> Column:
        return F.floor(epoch_seconds(F.col(time_column)) / max_gap_seconds)

    last_state = F.struct(
        "last_reading", "spread", "live_until", "live_points", "seniority"
    )
    predecessors = feed_series.select(
        "name",
        "point_name",
        F.explode(
            F.array(time_bucket("live_until"), time_bucket("live_until") + 1)
        ).alias("period"),
        F.col("last_reading").alias("value"),
        last_state.alias("leaver"),
    )
    successors = feed_series.withColumns(
        {"period": time_bucket("live_from"), "value": F.col("first_reading")}
    )
    bucket_window = Window.partitionBy("name.building", "point_name", "period")

    def find_candidate(sort_order: Column) -> Column:
        ordered_window = bucket_window.orderBy(sort_order, F.isnull("leaver"), "name")
        predecessor = F.last("leaver", ignorenulls=True).over(ordered_window)
        distance = F.abs(F.col("value") - predecessor.last_reading)
        is_successor = (
            (predecessor.live_until < F.col("live_from"))
            & (
                F.col("live_from")
                <= add_seconds(predecessor.live_until, max_gap_seconds)
            )
            & (distance <= predecessor.spread + F.col("spread"))
        )
        return F.when(
            is_successor,
            F.struct(distance.alias("distance"), predecessor.alias("leaver")),
        )

    nearest_predecessor = F.least(
        find_candidate(F.asc("value")), find_candidate(F.desc("value"))
    ).leaver
    return (
        successors.unionByName(predecessors, allowMissingColumns=True)
        .withColumn("nearer", nearest_predecessor)
        .filter(F.isnotnull("nearer"))
        .groupBy(
            F.col("name").alias("alias"),
            F.col("nearer.seniority.name").alias("earlier"),
        )
        .agg(
            (
                F.count("*") / F.max(F.greatest("live_points", "nearer.live_points"))
            ).alias("score")
        )
    )
