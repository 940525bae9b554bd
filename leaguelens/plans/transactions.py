"""Transaction documents.

A transaction row carries ten numbered player slots.  All slot logic runs
as higher-order array functions on the row itself (``filter``,
``transform``, ``map_from_entries``), so a transaction never has to be
exploded and regrouped: the only shuffle is the latest-row reduction.
The game week is date arithmetic on the season calendar, so no calendar
table is joined at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import classify, first_non_blank, is_blank, team_number, to_long
from leaguelens.operators import latest_rows
from leaguelens.operators.reshape import unpivot_slots
from leaguelens.plans.lineups import matchup_team_roster
from leaguelens.sources.calendar import week_containing
from leaguelens.tables import Tables

SLOTS = range(1, 11)

DOC_FIELDS = ["transaction_id", "type", "status", "creator", "created", "leg", "adds", "drops", "roster_ids"]


def _slot_array() -> Column:
    """The ten slots as an array of structs; slot 1's destination falls back to slot 2's."""
    dest1 = first_non_blank("player_destination_team_key_1", "player_destination_team_key_2")
    return F.array(
        *[
            F.struct(
                F.col(f"player_key_{i}").alias("player"),
                F.col(f"player_type_{i}").alias("ptype"),
                (dest1 if i == 1 else F.col(f"player_destination_team_key_{i}")).alias("dest"),
            )
            for i in SLOTS
        ]
    )


def _entries_map(entries: Column) -> Column:
    """Map player -> destination team number from (player, dest) structs; NULL when empty.

    Repeated players keep their greatest value; keys come out sorted.
    """
    keys = F.array_sort(F.array_distinct(F.transform(entries, lambda e: e["player"])))
    pairs = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.array_max(
                F.transform(F.filter(entries, lambda e: e["player"] == k), lambda e: F.split_part(e["dest"], F.lit("."), F.lit(5)))
            ).alias("value"),
        ),
    )
    return F.when(F.size(keys) > 0, F.map_from_entries(pairs))


def _transaction_type() -> Column:
    t1, t2 = F.col("player_type_1"), F.coalesce(F.col("player_type_2"), F.lit(""))
    src1, src2 = F.col("player_source_type_1"), F.col("player_source_type_2")
    dst1 = F.col("player_destination_type_1")
    drop1, add1 = t1 == "drop", t1 == "add"
    add_or_blank2 = t2.isin("add", "")
    return classify(
        [
            (F.col("type") == "trade", "trade"),
            (drop1 & dst1.isin("waivers", "freeagents") & add_or_blank2 & (src2 == "freeagents"), "free_agent"),
            (add1 & (src1 == "freeagents"), "free_agent"),
            (drop1 & add_or_blank2 & (src2 == "waivers"), "waiver"),
            (drop1 & (dst1 == "waivers") & (t2 == ""), "free_agent"),
            (add1 & (src1 == "waivers"), "waiver"),
        ]
    )


# Columns the documents read; the team names and ids are left in the scan.
DOC_COLUMNS = [
    "league_key", "faab_bid", "status", "timestamp", "type", "trader_team_key", "tradee_team_key",
    *[f"{f}_{i}" for i in range(1, 11) for f in (
        "player_key", "player_type", "player_source_type", "player_destination_type", "player_destination_team_key"
    )],
]


def league_transaction(t: Tables) -> DataFrame:
    """One transaction document per latest transaction row."""
    tx = latest_rows(t.roster_moves, ["transaction_key"], DOC_COLUMNS)
    kept = F.filter(_slot_array(), lambda s: ~is_blank(s["player"]))
    trader, tradee = F.col("trader_team_key"), F.col("tradee_team_key")
    is_trade = F.coalesce(F.col("type"), F.lit("")) == "trade"

    def bucket(s: Column, mine: Column, other: Column) -> Column:
        return (
            F.when(s["ptype"].isin("add", "drop"), F.concat(s["ptype"], F.lit("s")))
            .when(mine == s["dest"], "adds")
            .when(other == s["dest"], "drops")
        )

    def pick(name: str) -> Column:
        # A trade is seen from both sides: once as given, once with the
        # trader and tradee swapped.
        as_given = F.filter(kept, lambda s: bucket(s, trader, tradee) == name)
        swapped = F.filter(kept, lambda s: is_trade & (bucket(s, tradee, trader) == name))
        return F.concat(as_given, swapped)

    roster_ids = F.array_sort(
        F.array_distinct(
            F.filter(
                F.array(*[F.split_part(F.col(f"player_destination_team_key_{i}"), F.lit("."), F.lit(5)) for i in SLOTS]),
                lambda x: x.isNotNull() & (x != ""),
            )
        )
    )
    creator = F.split_part(first_non_blank("player_destination_team_key_1", "player_destination_team_key_2"), F.lit("."), F.lit(5))
    ts = to_long("timestamp")
    day = F.to_date(F.timestamp_seconds(ts))
    return tx.select(
        F.col("league_key").alias("league_id"),
        F.col("transaction_key").alias("transaction_id"),
        _transaction_type().alias("type"),
        F.when(F.col("status") == "successful", "complete").otherwise(F.col("status")).alias("status"),
        creator.alias("creator"),
        ts.alias("created"),
        ts.alias("transaction_updated"),
        week_containing(day).alias("leg"),
        _entries_map(pick("adds")).alias("adds"),
        _entries_map(pick("drops")).alias("drops"),
        roster_ids.alias("roster_ids"),
        roster_ids.alias("consenter_ids"),
        F.array(F.lit(None).cast("string")).alias("waiver_budget"),
        F.array(F.lit(None).cast("string")).alias("draft_picks"),
        F.struct(F.col("faab_bid").alias("waiver_bid")).alias("settings"),
        F.lit(None).cast("string").alias("metadata"),
    )


def league_transactions(t: Tables, docs: DataFrame | None = None) -> DataFrame:
    """Per league, its transaction documents ordered by time, id and creator."""
    d = docs if docs is not None else league_transaction(t)
    entry = F.struct(
        F.struct("created", "transaction_id", "creator").alias("_o"), F.struct(*DOC_FIELDS).alias("_doc")
    )
    return (
        d.groupBy("league_id")
        .agg(F.array_sort(F.collect_list(entry), _by_order).alias("_e"))
        .select("league_id", F.transform("_e", lambda e: e["_doc"]).alias("league_transactions"))
    )


def _by_order(a: Column, b: Column) -> Column:
    # Comparator on the ordering struct only; the documents hold maps, which
    # are not orderable.
    return F.when(a["_o"] < b["_o"], -1).when(a["_o"] > b["_o"], 1).otherwise(0)



MOVE_FAMILIES = {
    "player_key": "player_key_{i}",
    "player_type": "player_type_{i}",
    "source_type": "player_source_type_{i}",
    "destination_type": "player_destination_type_{i}",
    "destination_team_key": "player_destination_team_key_{i}",
}


def transaction_moves(t: Tables) -> DataFrame:
    """One row per moved player of each latest transaction: slot, player, kind, source and destination.

    The flat form behind the transaction documents: slots without a player
    are dropped, destinations are kept as given (no fallback between
    slots), and ``roster_id`` is the destination team's number.
    """
    tx = latest_rows(t.roster_moves, ["transaction_key"], [c for c in DOC_COLUMNS if c != "faab_bid"])
    moves = unpivot_slots(
        tx,
        ["league_key", "transaction_key", "status", to_long("timestamp").alias("created")],
        MOVE_FAMILIES,
        len(SLOTS),
    )
    return moves.where(~is_blank("player_key")).select(
        "league_key",
        "transaction_key",
        F.col("slot").cast("int").alias("slot"),
        "player_key",
        "player_type",
        "source_type",
        "destination_type",
        "destination_team_key",
        team_number("destination_team_key").alias("roster_id"),
        "status",
        "created",
    )


def points_after_moves(t: Tables, player_type: str, week_name: str) -> DataFrame:
    """Per moved player of the given kind, what the player then scored for the receiving team.

    Only successful transactions count.  The move week is the game week holding the transaction date (NULL
    outside the season, which matches no week).  From that week on, every
    week the player is in the receiving team's kept lineup counts once:
    ``weeks_rostered`` and ``rostered_points`` over all of them,
    ``started_weeks`` and ``started_points`` over the weeks they started.

    The lineup is reduced to one row per (team, week, player) first, so the
    join on (team, player) meets at most one row per week of the season.
    """
    moved = (
        transaction_moves(t)
        .where((F.col("player_type") == player_type) & (F.col("status") == "successful") & ~is_blank("destination_team_key"))
        .select(
            "league_key",
            "transaction_key",
            "slot",
            "player_key",
            F.col("destination_team_key").alias("team_key"),
            week_containing(F.to_date(F.timestamp_seconds("created"))).alias(week_name),
        )
    )
    weeks = (
        matchup_team_roster(t)
        .groupBy("team_key", "week", "player_key")
        .agg(F.max("total_points").alias("points"), F.max(F.col("starter_key").isNotNull()).alias("started"))
    )
    a, w = moved.alias("a"), weeks.alias("w")
    cond = (
        (F.col("a.team_key") == F.col("w.team_key"))
        & (F.col("a.player_key") == F.col("w.player_key"))
        & (F.col("w.week") >= F.col(f"a.{week_name}"))
    )
    zero = F.lit(0).cast("decimal(18,2)")
    started = F.col("w.started")
    return (
        a.join(w, cond, "left")
        .groupBy(*[F.col(f"a.{c}").alias(c) for c in moved.columns])
        .agg(
            F.count("w.week").cast("int").alias("weeks_rostered"),
            F.count(F.when(started, 1)).cast("int").alias("started_weeks"),
            F.coalesce(F.sum(F.when(started, F.col("w.points"))), zero).cast("decimal(18,2)").alias("started_points"),
            F.coalesce(F.sum("w.points"), zero).cast("decimal(18,2)").alias("rostered_points"),
        )
    )


def pickup_points(t: Tables) -> DataFrame:
    """Per added player of each latest transaction, what the player scored for the adding team afterwards.

    Counted from the pickup week on as in ``points_after_moves``; a player
    re-added later counts those weeks for both adds.
    """
    return points_after_moves(t, "add", "pickup_week")


def trade_review(t: Tables) -> DataFrame:
    """Per trade and receiving team, what the players it received then scored for it, against the other side.

    One row per side of each latest trade: the players received, their
    started and rostered points for the receiving team from the trade week
    on, and ``started_margin``, the side's started points minus those of
    every other side of the same trade.  The side totals are one grouped
    aggregate; the other side comes from a window over the trade, which
    holds at most the trade's ten player slots.
    """
    per_player = points_after_moves(t, "trade", "trade_week")
    sides = per_player.groupBy("league_key", "transaction_key", "team_key", "trade_week").agg(
        F.count(F.lit(1)).cast("int").alias("players_received"),
        F.sum("started_points").cast("decimal(18,2)").alias("started_points"),
        F.sum("rostered_points").cast("decimal(18,2)").alias("rostered_points"),
    )
    trade_total = F.sum("started_points").over(Window.partitionBy("transaction_key"))
    return sides.withColumn(
        "started_margin", (F.col("started_points") * 2 - trade_total).cast("decimal(18,2)")
    )
