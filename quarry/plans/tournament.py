"""Football tournament schema: typed loading of headered CSV files and the tournament queries.

Raw input is the ``tournament_files`` table of ``(path, line_no, line)`` where ``path`` is
``<table>/<file>.csv`` and line 1 of each file is its header. Each query parses only the
tables it reads; the path-prefix filter is pushed to the Parquet scan.

The queries keep the exact semantics of the hand-written SQL they stand for, including the
quirks worth knowing:

* ``shootout_rows`` and ``substitutions_by_period`` count one row per team / per player in
  and out, so a shoot-out adds 2 and a substitution counts twice;
* ``defender_goals`` groups by player name and uses the position *label*, and both DF and FD
  are labelled ``Defenders`` in ``playing_position``;
* ``goalkeeper_captains`` ignores which match the captaincy was in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import csv_fields
from quarry.session import new_work_dir, read_table
from quarry.sources.csv_lines import headered_rows, typed_columns

# Columns of every tournament table, in file order.
TABLE_COLUMNS: dict[str, list[str]] = {
    "match_mast": ["match_no", "play_stage", "play_date", "results", "decided_by", "goal_score",
                   "venue_id", "referee_id", "audence", "plr_of_match", "stop1_sec", "stop2_sec"],
    "match_details": ["match_no", "play_stage", "team_id", "win_lose", "decided_by", "goal_score",
                      "penalty_score", "ass_ref", "player_gk"],
    "match_captain": ["match_no", "team_id", "player_captain"],
    "goal_details": ["goal_id", "match_no", "player_id", "team_id", "goal_time", "goal_type",
                     "play_stage", "goal_schedule", "goal_half"],
    "player_booked": ["match_no", "team_id", "player_id", "booking_time", "sent_off",
                      "play_schedule", "play_half"],
    "player_in_out": ["match_no", "team_id", "player_id", "in_out", "time_in_out", "play_schedule",
                      "play_half"],
    "player_mast": ["player_id", "team_id", "jersey_no", "player_name", "posi_to_play", "dt_of_bir",
                    "age", "playing_club"],
    "playing_position": ["position_id", "position_desc"],
    "referee_mast": ["referee_id", "referee_name", "country_id"],
    "asst_referee_mast": ["ass_ref_id", "ass_ref_name", "country_id"],
    "soccer_country": ["country_id", "country_abbr", "country_name"],
    "soccer_venue": ["venue_id", "venue_name", "city_id", "aud_capacity"],
    "soccer_city": ["city_id", "city", "country_id"],
    "penalty_shootout": ["kick_id", "match_no", "team_id", "player_id", "score_goal", "kick_no"],
    "penalty_gk": ["match_no", "team_id", "player_gk"],
    "coach_mast": ["coach_id", "coach_name"],
    "team_coaches": ["team_id", "coach_id"],
    "soccer_team": ["team_id", "team_group", "match_played", "won", "draw", "lost", "goal_for",
                    "goal_agnst", "goal_diff", "points", "group_position"],
}

# Typing rule: these columns are dates, these are text kept as written, every other column
# is a 64-bit integer. goal_score is text in match_mast only (it holds mangled scores there).
DATE_COLUMNS = {"play_date", "dt_of_bir"}
TEXT_COLUMNS = {
    "play_stage", "results", "decided_by", "win_lose", "goal_type", "goal_schedule", "sent_off",
    "play_schedule", "in_out", "player_name", "posi_to_play", "playing_club", "position_id",
    "position_desc", "referee_name", "ass_ref_name", "country_abbr", "country_name", "venue_name",
    "city", "score_goal", "coach_name", "team_group",
}

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def column_type(table: str, column: str) -> T.DataType:
    """Spark type of a tournament column under the typing rule."""
    if column in DATE_COLUMNS:
        return T.DateType()
    if column in TEXT_COLUMNS or (table == "match_mast" and column == "goal_score"):
        return T.StringType()
    return T.LongType()


def load_table(files: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    """One tournament table, typed, from the raw headered CSV lines.

    Data lines whose fields are all empty are dropped; repeated lines are kept. Columns are
    matched by header name, so files may order their columns differently.
    """
    cols = columns or TABLE_COLUMNS[table]
    rows = headered_rows(files, f"{table}/")
    types = {c: column_type(table, c) for c in cols}
    return rows.select(*typed_columns("header", "fields", cols, types))


class Tables:
    """Lazy access to typed tournament tables of one ``tournament_files`` input."""

    def __init__(self, files: DataFrame):
        self.files = files

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLE_COLUMNS:
            raise AttributeError(table)
        return load_table(self.files, table)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(read_table(spark, data_dir, "tournament_files"))


# --------------------------------------------------------------------------- queries


def start_date(t: Tables) -> DataFrame:
    """Earliest match date (NULL when no match has a date)."""
    return t.match_mast.agg(F.min("play_date").alias("tournament_start_date"))


def shootout_rows(t: Tables) -> DataFrame:
    """Team rows of matches decided on penalties; both teams' rows count."""
    return t.match_details.agg(F.count_if(F.col("decided_by") == "P").alias("penalty_shootout_wins"))


def no_stoppage_matches(t: Tables) -> DataFrame:
    """Matches with no first-half stoppage time, with the score text as recorded."""
    return t.match_mast.where(F.col("stop1_sec") == 0).select("match_no", "play_date", "goal_score")


def substitutions_by_period(t: Tables) -> DataFrame:
    """Substitution rows per play period (in and out rows both count), most first."""
    return (
        t.player_in_out.groupBy("play_schedule")
        .agg(F.count(F.lit(1)).alias("num_substitutions"))
        .orderBy(F.desc("num_substitutions"), F.asc_nulls_last("play_schedule"))
    )


def stoppage_bookings(t: Tables) -> DataFrame:
    """Bookings given in stoppage time."""
    return t.player_booked.agg(F.count_if(F.col("play_schedule") == "ST").alias("stoppage_time_bookings"))


def one_goal_wins(t: Tables) -> DataFrame:
    """Matches decided in normal play where two team rows with different teams differ by
    exactly one goal.

    Team rows are first reduced to one row per (match, goal count) holding the smallest
    and largest team with that count; a match qualifies when the rows for counts g and
    g + 1 are not both the same single team. This is an equi-join of aggregated rows, so
    repeated lines of a match never multiply into all pairs.
    """
    md = t.match_details.where(
        F.col("goal_score").isNotNull() & F.col("match_no").isNotNull() & F.col("team_id").isNotNull()
    )
    per_score = md.groupBy("match_no", "goal_score").agg(F.min("team_id").alias("lo"), F.max("team_id").alias("hi"))
    a = per_score.select("match_no", (F.col("goal_score") + 1).alias("_g"), F.col("lo").alias("a_lo"),
                         F.col("hi").alias("a_hi"))
    b = per_score.select("match_no", F.col("goal_score").alias("_g"), F.col("lo").alias("b_lo"),
                         F.col("hi").alias("b_hi"))
    same_single_team = (F.col("a_lo") == F.col("a_hi")) & (F.col("b_lo") == F.col("b_hi")) & (F.col("a_lo") == F.col("b_lo"))
    pairs = a.join(b, ["match_no", "_g"]).where(~same_single_team).select("match_no")
    normal = t.match_mast.where(F.col("decided_by") == "N").select("match_no")
    return (
        pairs.join(normal, "match_no", "left_semi")
        .agg(F.count_distinct("match_no").alias("one_goal_wins"))
    )


def shootout_venues(t: Tables) -> DataFrame:
    """Distinct venues of matches decided on penalties."""
    mm = t.match_mast.where(F.col("decided_by") == "P").select("venue_id")
    return mm.join(t.soccer_venue.select("venue_id", "venue_name"), "venue_id").select("venue_name").distinct()


def top_penalty_country(t: Tables) -> DataFrame:
    """The one country with the largest total of shoot-out goals (NULL totals last)."""
    md = t.match_details.select("team_id", "penalty_score")
    sc = t.soccer_country.select(F.col("country_id").alias("team_id"), "country_name")
    return (
        md.join(sc, "team_id")
        .groupBy("country_name")
        .agg(F.sum("penalty_score").alias("total_penalty_score"))
        .orderBy(F.desc_nulls_last("total_penalty_score"), F.asc_nulls_last("country_name"))
        .limit(1)
    )


def _country_keepers(t: Tables, country: str, stage: str | None) -> DataFrame:
    md = t.match_details
    if stage is not None:
        md = md.where(F.col("play_stage") == stage)
    ids = t.soccer_country.where(F.col("country_name") == country).select(F.col("country_id").alias("team_id"))
    keepers = md.join(ids, "team_id", "left_semi").select(F.col("player_gk").alias("player_id"))
    return keepers.join(t.player_mast, "player_id")


def stage_goalkeepers(t: Tables, country: str = "Eskornland", stage: str = "G") -> DataFrame:
    """Distinct goalkeepers of one country in one stage, with jersey numbers.

    The country filter is a semi-join, so repeated country rows cannot multiply keepers.
    """
    return (
        _country_keepers(t, country, stage)
        .select(F.col("player_name").alias("group_stage_goal_keeper"), "jersey_no")
        .distinct()
    )


def club_players(t: Tables, country: str = "Quinlunoststan", club: str = "Ornfen FC") -> DataFrame:
    """Players of one country at one club, with their position label."""
    pm = t.player_mast.where(F.col("playing_club") == club)
    sc = t.soccer_country.where(F.col("country_name") == country).select(F.col("country_id").alias("team_id"))
    pp = t.playing_position.select(F.col("position_id").alias("posi_to_play"), "position_desc")
    return pm.join(sc, "team_id").join(pp, "posi_to_play").select(
        "player_id", "team_id", "jersey_no", "player_name", "posi_to_play", "dt_of_bir", "age",
        "playing_club", "position_desc",
    )


def country_goalkeepers(t: Tables, country: str = "Quinlunoststan") -> DataFrame:
    """Distinct goalkeepers of one country in any stage, with jersey number and club."""
    return _country_keepers(t, country, None).select("player_name", "jersey_no", "playing_club").distinct()


def goals_by_position(t: Tables) -> DataFrame:
    """Goals per scoring team's country and scorer's listed position."""
    gd = t.goal_details.select("player_id", "team_id")
    sc = t.soccer_country.select(F.col("country_id").alias("team_id"), "country_name")
    pm = t.player_mast.select("player_id", "posi_to_play")
    return (
        gd.join(sc, "team_id")
        .join(pm, "player_id")
        .groupBy("country_name", "posi_to_play")
        .agg(F.count(F.lit(1)).alias("goals"))
        .orderBy(F.asc_nulls_last("country_name"), F.asc_nulls_last("posi_to_play"))
    )


def defender_goals(t: Tables) -> DataFrame:
    """Goals per player name for positions labelled ``Defenders`` (DF and FD), most first."""
    gd = t.goal_details.select("player_id")
    pm = t.player_mast.select("player_id", "player_name", "posi_to_play")
    pp = t.playing_position.where(F.col("position_desc") == "Defenders").select(
        F.col("position_id").alias("posi_to_play")
    )
    return (
        gd.join(pm, "player_id")
        .join(pp, "posi_to_play")
        .groupBy("player_name")
        .agg(F.count(F.lit(1)).alias("goals_count"))
        .orderBy(F.desc("goals_count"), F.asc_nulls_last("player_name"))
    )


def _referee_bookings(t: Tables) -> DataFrame:
    pb = t.player_booked.select("match_no")
    mm = t.match_mast.select("match_no", "referee_id")
    rm = t.referee_mast.select("referee_id", "referee_name")
    return pb.join(mm, "match_no").join(rm, "referee_id").groupBy("referee_name").agg(
        F.count(F.lit(1)).alias("booking_counts")
    )


def bookings_by_referee(t: Tables) -> DataFrame:
    """Bookings per referee name over the matches they officiated, most first."""
    return _referee_bookings(t).orderBy(F.desc("booking_counts"), F.asc_nulls_last("referee_name"))


def strictest_referees(t: Tables) -> DataFrame:
    """All referees tied for the most bookings.

    The maximum is a one-row aggregate, so joining it back is a broadcast of one row.
    """
    counts = _referee_bookings(t)
    top = counts.agg(F.max("booking_counts").alias("total_bookings"))
    return counts.join(F.broadcast(top), counts.booking_counts == top.total_bookings).select(
        "referee_name", "total_bookings"
    )


def referee_venue_matches(t: Tables) -> DataFrame:
    """Matches per (referee, venue), most first."""
    mm = t.match_mast.select("venue_id", "referee_id")
    sv = t.soccer_venue.select("venue_id", "venue_name")
    rm = t.referee_mast.select("referee_id", "referee_name")
    return (
        mm.join(sv, "venue_id")
        .join(rm, "referee_id")
        .groupBy("referee_name", "venue_name")
        .agg(F.count(F.lit(1)).alias("match_count"))
        .orderBy(F.desc("match_count"), F.asc_nulls_last("referee_name"), F.asc_nulls_last("venue_name"))
    )


def top_assistant_country(t: Tables) -> DataFrame:
    """The one country supplying the most assistant referees (ties by name)."""
    ar = t.asst_referee_mast.select("country_id")
    sc = t.soccer_country.select("country_id", "country_name")
    return (
        ar.join(sc, "country_id")
        .groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("referees_count"))
        .orderBy(F.desc("referees_count"), F.asc_nulls_last("country_name"))
        .limit(1)
    )


def max_match_bookings(t: Tables) -> DataFrame:
    """The largest number of bookings in one match (NULL with no bookings)."""
    per_match = t.player_booked.groupBy("match_no").agg(F.count(F.lit(1)).alias("n"))
    return per_match.agg(F.max("n").alias("max_count"))


def goalkeeper_captains(t: Tables) -> DataFrame:
    """Distinct captains who kept goal in any match.

    A semi-join tests existence without the many-to-many fan-out of a plain join.
    """
    caps = t.match_captain.select(F.col("player_captain").alias("p")).where(F.col("p").isNotNull())
    keepers = t.match_details.select(F.col("player_gk").alias("p"))
    return caps.join(keepers, "p", "left_semi").agg(F.count_distinct("p").alias("goal_keeper_captains"))


def first_half_substitutes(t: Tables) -> DataFrame:
    """Players brought on in normal time of the first half, one row per substitution."""
    pio = t.player_in_out.where(
        (F.col("in_out") == "I") & (F.col("play_schedule") == "NT") & (F.col("play_half") == 1)
    ).select("player_id")
    return pio.join(t.player_mast.select("player_id", "player_name"), "player_id").select("player_name")


def team_standings(t: Tables) -> DataFrame:
    """Group-stage record of each team: matches, results, goals for and against, and points.

    Goals against are the goals of all rows of a match less the team's own, so rows are summed once
    and never joined with each other. Every row counts, repeated ones too; a row without a match
    number has no opponents.
    """
    group = t.match_details.where((F.col("play_stage") == "G") & F.col("team_id").isNotNull())

    def results(letter: str) -> Column:
        return F.count_if(F.coalesce(F.col("win_lose") == letter, F.lit(False)))

    per_match = group.groupBy("match_no", "team_id").agg(
        F.count(F.lit(1)).alias("match_played"),
        *[results(letter).alias(name) for letter, name in (("W", "won"), ("D", "draw"), ("L", "lost"))],
        F.coalesce(F.sum("goal_score"), F.lit(0)).alias("goals"),
    )
    everyone = F.sum("goals").over(Window.partitionBy("match_no"))
    against = F.when(F.col("match_no").isNull(), 0).otherwise(F.col("match_played") * (everyone - F.col("goals")))
    counts = ("match_played", "won", "draw", "lost")
    return (
        per_match.withColumn("against", against)
        .groupBy("team_id")
        .agg(*[F.sum(name).alias(name) for name in counts], F.sum("goals").alias("goal_for"), F.sum("against").alias("goal_agnst"))
        .select("*", (F.col("goal_for") - F.col("goal_agnst")).alias("goal_diff"), (3 * F.col("won") + F.col("draw")).alias("points"))
    )


def coach_group_records(t: Tables) -> DataFrame:
    """Each team's group record with its coaches, one row per coach; a team without a known coach
    has one row. Repeated rows multiply."""
    coaches = t.team_coaches.join(t.coach_mast, "coach_id").select(F.col("team_id").alias("_team"), "coach_id", "coach_name")
    return t.soccer_team.join(coaches, F.col("team_id") == F.col("_team"), "left").select(
        "team_id", "team_group", "coach_id", "coach_name", "match_played", "won", "draw", "lost", "points"
    )


def written_score(score: Column) -> Column:
    """``goals_1, goals_2`` of a score written ``2-1``, or turned into the date ``01-Feb`` by a
    spreadsheet, which read it as month and day; null for other text."""
    digits, date = r"^([0-9]+)-([0-9]+)$", r"^([0-9]{1,2})-([A-Z][a-z]{2})$"
    months = F.array(*[F.lit(name) for name in MONTHS])
    month = F.array_position(months, F.regexp_extract(score, date, 2))
    day = F.regexp_extract(score, date, 1).try_cast("long")
    first, second = (F.regexp_extract(score, digits, group).try_cast("long") for group in (1, 2))
    return (
        F.when(first.isNotNull() & second.isNotNull(), F.struct(first.alias("goals_1"), second.alias("goals_2")))
        .when((month > 0) & day.isNotNull(), F.struct(month.cast("long").alias("goals_1"), day.alias("goals_2")))
    )


def match_score_repair(files: DataFrame) -> DataFrame:
    """The score of each match that at least two of its three records give: the written one, the
    goals of its two team rows, and its goals counted one by one, own goals for the other side.

    Only matches with one match row and two rows of different teams count. ``team_1`` is the team
    whose row comes first in the files. Without two records that agree, the goals are null.
    """
    t = Tables(files)
    columns = ["match_no", "team_id", "goal_score"]
    rows = headered_rows(files, "match_details/").select(
        "path", "line_no", *typed_columns("header", "fields", columns, {name: T.LongType() for name in columns})
    )
    row = F.struct("path", "line_no", "team_id", "goal_score")
    # Matches with more than two rows are dropped, so only their least and greatest row are kept.
    teams = rows.groupBy("match_no").agg(F.count(F.lit(1)).alias("n"), F.min(row).alias("one"), F.max(row).alias("two"))
    teams = teams.where("n = 2 AND one.team_id != two.team_id")
    written = t.match_mast.groupBy("match_no").agg(F.count(F.lit(1)).alias("n"), F.first("goal_score").alias("recorded_score"))
    goals = t.goal_details.groupBy("match_no", "team_id").agg(
        F.count_if(F.col("goal_type") == "O").alias("own"), F.count(F.lit(1)).alias("all")
    ).groupBy("match_no").agg(F.map_from_entries(F.collect_list(F.struct(
        F.coalesce("team_id", F.lit(-1)), F.struct("own", (F.col("all") - F.col("own")).alias("usual"))))).alias("goals"))

    def counted(team: Column, other: Column) -> Column:
        usual, own = F.try_element_at("goals", team)["usual"], F.try_element_at("goals", other)["own"]
        return F.coalesce(usual, F.lit(0)) + F.coalesce(own, F.lit(0))

    team_1, team_2 = F.col("one.team_id"), F.col("two.team_id")
    of_rows = F.struct(F.col("one.goal_score").alias("goals_1"), F.col("two.goal_score").alias("goals_2"))
    sources = (
        teams.drop("n").join(written.where("n = 1").drop("n"), "match_no").join(goals, "match_no", "left")
        .select(
            "match_no", team_1.alias("team_1"), team_2.alias("team_2"), "recorded_score",
            F.array(
                written_score(F.col("recorded_score")),
                F.when(F.col("one.goal_score").isNotNull() & F.col("two.goal_score").isNotNull(), of_rows),
                F.struct(counted(team_1, team_2).alias("goals_1"), counted(team_2, team_1).alias("goals_2")),
            ).alias("given"),
        )
    )
    agreed = F.filter("given", lambda own: F.size(F.filter("given", lambda other: other == own)) > 1)
    return sources.withColumn("agreed", agreed).select(
        "match_no", "team_1", "team_2", "recorded_score",
        F.get("agreed", F.lit(0))["goals_1"].alias("goals_1"), F.get("agreed", F.lit(0))["goals_2"].alias("goals_2"),
        F.size("agreed").alias("n_sources"),
    )


# --------------------------------------------------------------------------- whole load


def headers_by_table(files: DataFrame) -> dict[str, list[str]]:
    """Every table name (the path part before the first '/') with the column names that its
    files' headers hold, in the order of their first appearance in a header."""
    names = files.where(F.col("line_no") == 1).select(
        F.substring_index("path", "/", 1).alias("table_name"),
        F.posexplode(F.transform(csv_fields("line"), lambda name: F.trim(name))).alias("at", "name"),
    )
    columns: dict[str, list[str]] = {}
    for row in names.groupBy("table_name", "name").agg(F.min("at").alias("at")).orderBy("table_name", "at", "name").collect():
        columns.setdefault(row.table_name, []).extend([row.name] if row.name else [])
    return columns


def tournament_load(files: DataFrame, out_dir: str) -> DataFrame:
    """Write every CSV table of ``files`` as its own typed Parquet table under ``out_dir``.

    Lines are parsed once into a staging table partitioned by table name; the rows per
    table come from one aggregation over it, and each typed table is written from its own
    partition. A table whose files hold only headers is written empty. A table without a known
    column list gets every column that any of its files has. Returns ``(table_name, rows)``.
    """
    spark = files.sparkSession
    stage_dir = f"{out_dir}/_lines"
    staged = headered_rows(files).select(
        F.substring_index("path", "/", 1).alias("table_name"), "header", "fields"
    )
    staged.write.mode("overwrite").partitionBy("table_name").parquet(stage_dir)
    lines = spark.read.parquet(stage_dir)
    headers = headers_by_table(files)
    loaded = {r.table_name: r["count"] for r in lines.groupBy("table_name").count().collect()}
    counts = [(name, loaded.get(name, 0)) for name in headers]
    for name, _ in sorted(counts):
        part = lines.where(F.col("table_name") == name)
        cols = TABLE_COLUMNS.get(name) or headers[name]
        types = {c: column_type(name, c) for c in cols}
        part.select(*typed_columns("header", "fields", cols, types)).write.mode("overwrite").parquet(f"{out_dir}/{name}")
    schema = "table_name string, rows bigint"
    return spark.createDataFrame(counts, schema)


# --------------------------------------------------------------------------- jobs (spark, data_dir)


def run_scan_csv_tables(spark: SparkSession, data_dir: str, table: str = "player_mast") -> DataFrame:
    """One tournament table (player_mast) typed from its headered CSV files."""
    return load_table(read_table(spark, data_dir, "tournament_files"), table)


def run_tournament_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tournament CSV table written as a typed table; rows loaded per table."""
    files = read_table(spark, data_dir, "tournament_files")
    return tournament_load(files, new_work_dir(spark, "tournament_load"))


def run_team_standings(spark, data_dir):
    """Group-stage record of each team."""
    return team_standings(_tables(spark, data_dir))


def run_match_score_repair(spark, data_dir):
    """Score of each match, settled from its three records."""
    return match_score_repair(read_table(spark, data_dir, "tournament_files"))


def run_start_date(spark, data_dir):
    return start_date(_tables(spark, data_dir))


def run_shootout_rows(spark, data_dir):
    return shootout_rows(_tables(spark, data_dir))


def run_no_stoppage_matches(spark, data_dir):
    return no_stoppage_matches(_tables(spark, data_dir))


def run_substitutions_by_period(spark, data_dir):
    return substitutions_by_period(_tables(spark, data_dir))


def run_stoppage_bookings(spark, data_dir):
    return stoppage_bookings(_tables(spark, data_dir))


def run_one_goal_wins(spark, data_dir):
    return one_goal_wins(_tables(spark, data_dir))


def run_shootout_venues(spark, data_dir):
    return shootout_venues(_tables(spark, data_dir))


def run_top_penalty_country(spark, data_dir):
    return top_penalty_country(_tables(spark, data_dir))


def run_stage_goalkeepers(spark, data_dir):
    return stage_goalkeepers(_tables(spark, data_dir))


def run_club_players(spark, data_dir):
    return club_players(_tables(spark, data_dir))


def run_country_goalkeepers(spark, data_dir):
    return country_goalkeepers(_tables(spark, data_dir))


def run_goals_by_position(spark, data_dir):
    return goals_by_position(_tables(spark, data_dir))


def run_defender_goals(spark, data_dir):
    return defender_goals(_tables(spark, data_dir))


def run_bookings_by_referee(spark, data_dir):
    return bookings_by_referee(_tables(spark, data_dir))


def run_strictest_referees(spark, data_dir):
    return strictest_referees(_tables(spark, data_dir))


def run_referee_venue_matches(spark, data_dir):
    return referee_venue_matches(_tables(spark, data_dir))


def run_top_assistant_country(spark, data_dir):
    return top_assistant_country(_tables(spark, data_dir))


def run_max_match_bookings(spark, data_dir):
    return max_match_bookings(_tables(spark, data_dir))


def run_goalkeeper_captains(spark, data_dir):
    return goalkeeper_captains(_tables(spark, data_dir))


def run_first_half_substitutes(spark, data_dir):
    return first_half_substitutes(_tables(spark, data_dir))


# --------------------------------------------------------------------------- reference SQL
# The same queries in plain SQL over the raw ``tournament_files`` table (DuckDB dialect),
# used by the tests as an independent statement of each result.

_TYPED_TABLE_SQL = """{name} AS (
  WITH lines AS (
    SELECT path, line_no,
           list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                    THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM tournament_files WHERE starts_with(path, '{name}/')
  ),
  hdr AS (SELECT path, list_transform(fields, lambda h: trim(h)) AS header FROM lines WHERE line_no = 1),
  dat AS (SELECT path, list_transform(fields, lambda f: nullif(f, '')) AS fields FROM lines WHERE line_no > 1)
  SELECT {columns}
  FROM dat JOIN hdr USING (path)
  WHERE list_bool_or(list_transform(fields, lambda f: f IS NOT NULL))
)"""


def _sql_column(table: str, column: str) -> str:
    raw = f"(CASE WHEN list_position(header, '{column}') > 0 THEN fields[list_position(header, '{column}')] END)"
    dtype = column_type(table, column)
    if isinstance(dtype, T.StringType):
        return f"{raw} AS {column}"
    if isinstance(dtype, T.DateType):
        return f"(CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({raw} AS DATE) END) AS {column}"
    return (f"(CASE WHEN regexp_full_match({raw}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({raw}) AS BIGINT) END)"
            f" AS {column}")


def typed_tables_sql(tables: list[str], body: str) -> str:
    """``body`` preceded by one typed CTE per tournament table it reads."""
    ctes = [
        _TYPED_TABLE_SQL.format(name=t, columns=", ".join(_sql_column(t, c) for c in TABLE_COLUMNS[t]))
        for t in tables
    ]
    return "WITH " + ",\n".join(ctes) + "\n" + body


SCAN_CSV_TABLES_SQL = typed_tables_sql(["player_mast"], "SELECT * FROM player_mast")
START_DATE_SQL = typed_tables_sql(["match_mast"], "SELECT min(play_date) AS tournament_start_date FROM match_mast")
SHOOTOUT_ROWS_SQL = typed_tables_sql(
    ["match_details"], "SELECT count(*) FILTER (WHERE decided_by = 'P') AS penalty_shootout_wins FROM match_details")
NO_STOPPAGE_MATCHES_SQL = typed_tables_sql(
    ["match_mast"], "SELECT match_no, play_date, goal_score FROM match_mast WHERE stop1_sec = 0")
SUBSTITUTIONS_BY_PERIOD_SQL = typed_tables_sql(
    ["player_in_out"],
    "SELECT play_schedule, count(*) AS num_substitutions FROM player_in_out GROUP BY play_schedule "
    "ORDER BY num_substitutions DESC")
STOPPAGE_BOOKINGS_SQL = typed_tables_sql(
    ["player_booked"], "SELECT count(*) FILTER (WHERE play_schedule = 'ST') AS stoppage_time_bookings FROM player_booked")
ONE_GOAL_WINS_SQL = typed_tables_sql(["match_details", "match_mast"], """
SELECT count(DISTINCT a.match_no) AS one_goal_wins
FROM match_details a JOIN match_details b
  ON a.match_no = b.match_no AND a.team_id <> b.team_id AND abs(a.goal_score - b.goal_score) = 1
WHERE a.match_no IN (SELECT match_no FROM match_mast WHERE decided_by = 'N')""")
SHOOTOUT_VENUES_SQL = typed_tables_sql(["match_mast", "soccer_venue"], """
SELECT DISTINCT v.venue_name FROM match_mast m JOIN soccer_venue v ON m.venue_id = v.venue_id
WHERE m.decided_by = 'P'""")
TOP_PENALTY_COUNTRY_SQL = typed_tables_sql(["match_details", "soccer_country"], """
SELECT c.country_name, sum(d.penalty_score)::BIGINT AS total_penalty_score
FROM match_details d JOIN soccer_country c ON d.team_id = c.country_id
GROUP BY c.country_name ORDER BY total_penalty_score DESC NULLS LAST, c.country_name LIMIT 1""")
STAGE_GOALKEEPERS_SQL = typed_tables_sql(["match_details", "soccer_country", "player_mast"], """
SELECT DISTINCT p.player_name AS group_stage_goal_keeper, p.jersey_no
FROM match_details d JOIN player_mast p ON p.player_id = d.player_gk
WHERE d.play_stage = 'G'
  AND d.team_id IN (SELECT country_id FROM soccer_country WHERE country_name = 'Eskornland')""")
CLUB_PLAYERS_SQL = typed_tables_sql(["player_mast", "playing_position", "soccer_country"], """
SELECT p.*, pp.position_desc
FROM player_mast p
JOIN soccer_country c ON p.team_id = c.country_id AND c.country_name = 'Quinlunoststan'
JOIN playing_position pp ON p.posi_to_play = pp.position_id
WHERE p.playing_club = 'Ornfen FC'""")
COUNTRY_GOALKEEPERS_SQL = typed_tables_sql(["match_details", "soccer_country", "player_mast"], """
SELECT DISTINCT p.player_name, p.jersey_no, p.playing_club
FROM match_details d JOIN player_mast p ON p.player_id = d.player_gk
WHERE d.team_id IN (SELECT country_id FROM soccer_country WHERE country_name = 'Quinlunoststan')""")
GOALS_BY_POSITION_SQL = typed_tables_sql(["goal_details", "soccer_country", "player_mast"], """
SELECT c.country_name, p.posi_to_play, count(*) AS goals
FROM goal_details g JOIN soccer_country c ON g.team_id = c.country_id JOIN player_mast p ON g.player_id = p.player_id
GROUP BY c.country_name, p.posi_to_play ORDER BY c.country_name, p.posi_to_play""")
DEFENDER_GOALS_SQL = typed_tables_sql(["goal_details", "player_mast", "playing_position"], """
SELECT p.player_name, count(*) AS goals_count
FROM goal_details g JOIN player_mast p ON g.player_id = p.player_id
JOIN playing_position pp ON p.posi_to_play = pp.position_id
WHERE pp.position_desc = 'Defenders' GROUP BY p.player_name ORDER BY goals_count DESC""")
BOOKINGS_BY_REFEREE_SQL = typed_tables_sql(["player_booked", "match_mast", "referee_mast"], """
SELECT r.referee_name, count(*) AS booking_counts
FROM player_booked b JOIN match_mast m ON b.match_no = m.match_no JOIN referee_mast r ON m.referee_id = r.referee_id
GROUP BY r.referee_name ORDER BY booking_counts DESC""")
STRICTEST_REFEREES_SQL = typed_tables_sql(["player_booked", "match_mast", "referee_mast"], """
SELECT referee_name, n AS total_bookings
FROM (SELECT r.referee_name, count(*) AS n
      FROM player_booked b JOIN match_mast m ON b.match_no = m.match_no
      JOIN referee_mast r ON m.referee_id = r.referee_id
      GROUP BY r.referee_name) counts
WHERE n = (SELECT max(n) FROM (SELECT count(*) AS n
                               FROM player_booked b JOIN match_mast m ON b.match_no = m.match_no
                               JOIN referee_mast r ON m.referee_id = r.referee_id
                               GROUP BY r.referee_name))""")
REFEREE_VENUE_MATCHES_SQL = typed_tables_sql(["match_mast", "soccer_venue", "referee_mast"], """
SELECT r.referee_name, v.venue_name, count(*) AS match_count
FROM match_mast m JOIN soccer_venue v ON m.venue_id = v.venue_id JOIN referee_mast r ON m.referee_id = r.referee_id
GROUP BY r.referee_name, v.venue_name ORDER BY match_count DESC""")
TOP_ASSISTANT_COUNTRY_SQL = typed_tables_sql(["asst_referee_mast", "soccer_country"], """
SELECT c.country_name, count(*) AS referees_count
FROM asst_referee_mast a JOIN soccer_country c ON a.country_id = c.country_id
GROUP BY c.country_name ORDER BY referees_count DESC, c.country_name LIMIT 1""")
MAX_MATCH_BOOKINGS_SQL = typed_tables_sql(["player_booked"], """
SELECT max(n) AS max_count FROM (SELECT match_no, count(*) AS n FROM player_booked GROUP BY match_no)""")
GOALKEEPER_CAPTAINS_SQL = typed_tables_sql(["match_captain", "match_details"], """
SELECT count(DISTINCT c.player_captain) AS goal_keeper_captains
FROM match_captain c WHERE c.player_captain IN (SELECT player_gk FROM match_details)""")
FIRST_HALF_SUBSTITUTES_SQL = typed_tables_sql(["player_in_out", "player_mast"], """
SELECT p.player_name FROM player_in_out i JOIN player_mast p ON i.player_id = p.player_id
WHERE i.in_out = 'I' AND i.play_schedule = 'NT' AND i.play_half = 1""")
TEAM_STANDINGS_SQL = typed_tables_sql(["match_details"], """, games AS (
  SELECT row_number() OVER () AS row, * FROM match_details WHERE play_stage = 'G' AND team_id IS NOT NULL),
against AS (
  SELECT a.row, coalesce(sum(b.goal_score), 0) AS goals
  FROM games a LEFT JOIN games b ON a.match_no = b.match_no AND a.team_id <> b.team_id GROUP BY a.row)
SELECT team_id, count(*) AS match_played, count(*) FILTER (win_lose = 'W') AS won, count(*) FILTER (win_lose = 'D') AS draw,
  count(*) FILTER (win_lose = 'L') AS lost, coalesce(sum(goal_score), 0)::BIGINT AS goal_for, sum(goals)::BIGINT AS goal_agnst,
  goal_for - goal_agnst AS goal_diff, 3 * won + draw AS points
FROM games JOIN against USING (row) GROUP BY team_id""")
