"""Football season calendar as column arithmetic.

A season is named by the year it starts in; loads before 1 March belong
to the previous year's season.  Its anchor is the first Monday of
September, week 1 starts on the Wednesday after it, and each of the 18
weeks runs seven days, Wednesday to Tuesday.

Everything here is a native column expression, so tagging a table with
its season or week is a projection, not a join: no calendar table is
shuffled or broadcast however large the tagged table grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS_PER_SEASON = 18
LOCAL_ZONE = "America/Denver"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of(day: str | Column) -> Column:
    """Season of a date: its year, or the year before when it falls before 1 March."""
    d = _c(day)
    return F.when(F.month(d) < 3, F.year(d) - 1).otherwise(F.year(d))


def season_anchor(season: str | Column) -> Column:
    """First Monday of September of the season."""
    return F.next_day(F.make_date(_c(season), F.lit(8), F.lit(31)), "Mon")


def season_days(day: str | Column, season: str | Column | None = None) -> Column:
    """Days from the first day of week 1 of the date's season (negative before it)."""
    d = _c(day)
    s = season_of(d) if season is None else _c(season)
    return F.datediff(d, F.date_add(season_anchor(s), 2))


def week_containing(day: str | Column) -> Column:
    """Game week 1..18 whose first-to-last-day range holds the date, else NULL."""
    days = season_days(day)
    return F.when((days >= 0) & (days < 7 * WEEKS_PER_SEASON), (F.floor(days / 7) + 1).cast("int"))


def poll_week(day: str | Column, include_tuesday: bool = False) -> Column:
    """Week a poll on this date feeds; 0 outside the season.

    By default a date on the last day of its week (the Tuesday) gives 0,
    as the poller's own calendar does; ``include_tuesday`` closes that gap.
    """
    days = season_days(day)
    week = F.floor(days / 7) + 1
    in_week = F.lit(True) if include_tuesday else (F.pmod(days, F.lit(7)) < 6)
    return F.when((days >= 0) & (week <= WEEKS_PER_SEASON) & in_week, week.cast("int")).otherwise(F.lit(0))


def local_date(ts: str | Column, tz: str = LOCAL_ZONE) -> Column:
    """Calendar date in ``tz`` of a zone-less timestamp taken as UTC."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), _c(ts).cast("timestamp_ntz")))


def local_date_parts(ts: str | Column, tz: str = LOCAL_ZONE) -> Column:
    """A struct of the load time as UTC, its local date in ``tz`` and that date's weekday (Monday is 0)."""
    day = local_date(ts, tz)
    return F.struct(
        _c(ts).cast("timestamp_ntz").alias("utc"), day.alias("local_date"), F.weekday(day).alias("weekday")
    )


def assign_season(df: DataFrame, ts: str = "inserted_timestamp") -> DataFrame:
    """Add ``season`` and its ``anchor`` date from the calendar date of ``ts``."""
    day = F.to_date(F.col(ts))
    return df.withColumn("season", season_of(day).cast("int")).withColumn("anchor", season_anchor(F.col("season")))


def assign_week(
    df: DataFrame, ts: str = "inserted_timestamp", tz: str = LOCAL_ZONE, include_tuesday: bool = False
) -> DataFrame:
    """Add ``season`` and game ``week`` from the local date of ``ts`` in ``tz``; 0 outside the season."""
    day = local_date(ts, tz)
    return df.withColumn("season", season_of(day).cast("int")).withColumn("week", poll_week(day, include_tuesday))


def season_calendar(seasons: DataFrame, season_col: str = "season") -> DataFrame:
    """The 18 weeks of every season in ``seasons`` with their first and last days."""
    s = seasons.select(F.col(season_col).cast("int").alias("season")).where("season IS NOT NULL").distinct()
    start = F.date_add(F.date_add(season_anchor("season"), 2), (F.col("week") - 1) * 7)
    return (
        s.select("season", F.explode(F.sequence(F.lit(1), F.lit(WEEKS_PER_SEASON))).alias("week"))
        .withColumn("week_start", start)
        .withColumn("week_end", F.date_add(F.col("week_start"), 6))
    )
