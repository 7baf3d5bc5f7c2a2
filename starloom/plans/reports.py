"""Reports over the result lines and the attendance facts.

Every report reduces the result lines with a partial aggregation before any
shuffle and joins competitions only to the reduced rows, so a competition,
country or puzzle that holds a large share of all lines never lands whole in
one task.  Only a join of competitions to unreduced lines broadcasts them,
and only when they are proven small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import all_present, place_key, year_of_date_key
from starloom.operators.joins import join_lines_to_lookup
from starloom.plans.dimensions import country_continent
from starloom.functions.keys import SLUG_SQL
from starloom.plans.facts import COUNT, FACT_ATTENDANCE_BY_HOST_SQL, FACT_ATTENDANCE_SQL
from starloom.session import kept

# Columns that make up a result line's content; line_no and posted_at only
# place it in the file and in time.
RESULT_CONTENT = [
    "competitionId", "eventId", "roundTypeId", "pos", "best", "average", "personName", "personId",
    "formatId", "value1", "value2", "value3", "value4", "value5", "regionalSingleRecord",
    "regionalAverageRecord", "personCountryId",
]

# Days after a competition's start after which a posted line is late.
LATE_AFTER_DAYS = 90


def attendance_by_host_country_year(fact_by_host: DataFrame) -> DataFrame:
    """Participations (kept result lines) per host country and year."""
    return (
        fact_by_host.groupBy("Country_id", year_of_date_key("Time_id").alias("Date_year"))
        .agg(F.sum(COUNT).alias("participants"))
    )


def attendance_by_continent_puzzle(fact: DataFrame, countries: DataFrame, continents: DataFrame) -> DataFrame:
    """Participations per competitor continent and puzzle.  A nationality
    that finds no country or continent counts under continent NULL."""
    per_nat = fact.groupBy("Nationality_id", "Puzzle_id").agg(F.sum(COUNT).alias("_p"))
    places = country_continent(countries, continents).select("country_id", "continent_name")
    joined = per_nat.join(places, per_nat["Nationality_id"] == F.col("country_id"), "left")
    return joined.groupBy(F.col("continent_name").alias("continent"), "Puzzle_id").agg(
        F.sum("_p").alias("participants")
    )


def top_competitions_per_year(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` competitions with the most participations in each year.

    Ties go to the smaller id; ranks run 1, 2, 3 without gaps.  The year is
    that of the competition's date key.  Spark plans the ``rank <= k`` filter
    as a per-task group limit before the shuffle, so each task sends at most
    ``k`` rows per year.
    """
    per_comp = fact.groupBy("Competition_id", year_of_date_key("Time_id").alias("year")).agg(
        F.sum(COUNT).alias("participants")
    )
    w = Window.partitionBy("year").orderBy(F.col("participants").desc(), F.col("Competition_id").asc())
    ranked = per_comp.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "Competition_id", "participants")


def foreign_share_per_competition(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per competition with lines: its lines, those by competitors from a
    country other than the host (both known), and their share."""
    per_country = (
        results.where(F.col("competitionId").isNotNull())
        .groupBy("competitionId", "personCountryId")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    hosts = competitions.select(F.col("id").alias("_cid"), F.col("countryId").alias("_host"))
    joined = per_country.join(hosts, per_country["competitionId"] == F.col("_cid"), "inner")
    foreign = all_present("personCountryId", "_host") & (F.col("personCountryId") != F.col("_host"))
    out = joined.groupBy(F.col("competitionId").alias("competition_id")).agg(
        F.sum("_n").alias("n_lines"), F.sum(F.when(foreign, F.col("_n")).otherwise(F.lit(0))).alias("n_foreign")
    )
    return out.withColumn("share", F.col("n_foreign").cast("double") / F.col("n_lines").cast("double"))


def place_spelling_groups(competitions: DataFrame) -> DataFrame:
    """Place keys (city and host country id) written with two or more
    distinct city spellings, with the sorted spellings and the number of
    competitions under the key."""
    keyed = competitions.select(place_key("cityName", "countryId").alias("place_key"), "cityName").where(
        F.col("place_key").isNotNull()
    )
    per_spelling = keyed.groupBy("place_key", "cityName").agg(F.count(F.lit(1)).alias("_n"))
    groups = per_spelling.groupBy("place_key").agg(
        F.array_sort(F.collect_list("cityName")).alias("spellings"), F.sum("_n").alias("n_competitions")
    )
    return groups.where(F.size("spellings") >= 2)


def competition_start(competitions: DataFrame) -> DataFrame:
    """Competitions with a valid calendar start date: ``_cid``, ``year``,
    ``start`` (a date).  Impossible dates such as 30 February are dropped."""
    text = F.format_string("%04d-%02d-%02d", "year", "month", "day")
    start = F.try_to_date(text, "yyyy-MM-dd")
    return (
        competitions.where(all_present("id", "year", "month", "day"))
        .select(F.col("id").alias("_cid"), F.col("year").cast("int").alias("year"), start.alias("start"))
        .where(F.col("start").isNotNull())
    )


def late_results_report(results: DataFrame, competitions: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per competition year, the lines of validly dated competitions and
    those posted more than ``days`` days after the start (at 00:00).

    Lines are first counted per competition, posting day and whether they
    were posted after midnight, which keeps the comparison exact while
    reducing the lines before the join.
    """
    posted_day = F.to_date("posted_at")
    per_day = (
        results.where(F.col("competitionId").isNotNull())
        .select(
            "competitionId",
            posted_day.alias("_day"),
            (F.col("posted_at").cast("timestamp_ntz") > posted_day.cast("timestamp_ntz")).alias("_after0"),
        )
        .groupBy("competitionId", "_day", "_after0")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    starts = competition_start(competitions)
    joined = per_day.join(starts, per_day["competitionId"] == F.col("_cid"), "inner")
    limit = F.date_add("start", days)
    late = (F.col("_day") > limit) | ((F.col("_day") == limit) & F.col("_after0"))
    return joined.groupBy("year").agg(
        F.sum("_n").alias("n_lines"), F.sum(F.when(late, F.col("_n")).otherwise(F.lit(0))).alias("n_late")
    )


def duplicate_result_lines(results: DataFrame) -> DataFrame:
    """Contents held by two or more lines, with the first and last line
    number and the number of copies.  NULLs compare equal.

    Only 64-bit hashes of all lines are shuffled; the few lines whose hash
    repeats are then compared in full.
    """
    lines = results.select("line_no", *RESULT_CONTENT, F.xxhash64(*RESULT_CONTENT).alias("_hash"))
    counts = lines.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = kept(counts.where("_n > 1").select(F.col("_hash").alias("_repeated")), "repeated-hashes")
    grouped = join_lines_to_lookup(lines, repeated, ["_hash"], ["_repeated"], "inner").groupBy(*RESULT_CONTENT).agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return grouped.where(F.col("n_copies") >= 2).select("first_line_no", "last_line_no", "n_copies")


def competitors_per_country(results: DataFrame) -> DataFrame:
    """Exact distinct competitors and lines per competitor country."""
    return (
        results.where(F.col("personCountryId").isNotNull())
        .groupBy("personCountryId")
        .agg(F.countDistinct("personId").alias("n_competitors"), F.count(F.lit(1)).alias("n_lines"))
    )


def approx_competitors_per_country(results: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct competitors per competitor country, estimated with
    HyperLogLog++ at relative standard deviation ``rsd`` over every line."""
    return (
        results.where(F.col("personCountryId").isNotNull())
        .groupBy("personCountryId")
        .agg(F.approx_count_distinct("personId", rsd).alias("n_competitors"))
    )


def puzzle_trend_by_year(fact: DataFrame) -> DataFrame:
    """Participations and distinct competitions per puzzle and year."""
    return fact.groupBy("Puzzle_id", year_of_date_key("Time_id").alias("Date_year")).agg(
        F.sum(COUNT).alias("participants"), F.countDistinct("Competition_id").alias("n_competitions")
    )


def person_activity_summary(results: DataFrame) -> DataFrame:
    """Per competitor: distinct competitions, lines, first and last posting."""
    return (
        results.where(F.col("personId").isNotNull())
        .groupBy("personId")
        .agg(
            F.countDistinct("competitionId").alias("n_competitions"),
            F.count(F.lit(1)).alias("n_lines"),
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
        )
    )


def competition_sizes(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Lines per known competition with its year: ``_cid``, ``year``, ``size``."""
    sizes = (
        results.where(F.col("competitionId").isNotNull())
        .groupBy("competitionId")
        .agg(F.count(F.lit(1)).alias("size"))
    )
    years = competitions.select(F.col("id").alias("_cid"), F.col("year").cast("int").alias("year"))
    return sizes.join(years, sizes["competitionId"] == F.col("_cid"), "inner").select(
        "_cid", "year", "size"
    )


def approx_competition_size_quantiles(
    results: DataFrame, competitions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per year: the number of competitions with lines and approximate
    median and 90th percentile of their sizes (rank error at most
    ``1/accuracy`` of the year's competitions)."""
    sizes = competition_sizes(results, competitions)
    q = sizes.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_competitions"),
        F.percentile_approx("size", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "year", "n_competitions", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p90")
    )


def frequent_competitors(results: DataFrame, share_per_mille: int = 1) -> DataFrame:
    """Competitors holding at least ``share_per_mille`` per thousand of the
    lines with a person id, with their exact line counts.

    Counts are exact (partial counts per task, then one shuffle by person);
    the total is a scalar subquery, so nothing is collected to the driver.
    """
    named = results.where(F.col("personId").isNotNull())
    total = named.select(F.count(F.lit(1)))
    counts = named.groupBy("personId").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.where(F.col("n_lines") * F.lit(1000) >= F.lit(share_per_mille) * total.scalar())


def rejected_results(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Lines the attendance fact drops, each with the first reason that
    applies: unknown_competition, no_place, no_date, no_puzzle,
    no_nationality."""
    comp = competitions.select(
        F.col("id").alias("_cid"),
        all_present("cityName", "countryId").alias("_has_place"),
        all_present("day", "month", "year").alias("_has_date"),
    )
    lines = results.select("line_no", "competitionId", "eventId", "personCountryId")
    joined = join_lines_to_lookup(lines, comp, ["competitionId"], ["_cid"], "left")
    reason = (
        F.when(F.col("_cid").isNull(), F.lit("unknown_competition"))
        .when(~F.col("_has_place"), F.lit("no_place"))
        .when(~F.col("_has_date"), F.lit("no_date"))
        .when(F.col("eventId").isNull(), F.lit("no_puzzle"))
        .when(F.col("personCountryId").isNull(), F.lit("no_nationality"))
    )
    return joined.select("line_no", "competitionId", reason.alias("reason")).where(F.col("reason").isNotNull())


def newcomers_per_year(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per year, the competitors whose first competition started that year.

    A competitor's first competition is the earliest start date (year,
    month, day, all present) among the competitions of their lines; lines of
    unknown or undated competitions do not count.  Lines are reduced to one
    row per competitor and competition before the join, and the minimum per
    competitor is combined partially on every task.
    """
    attended = (
        results.where(all_present("personId", "competitionId"))
        .groupBy("personId", "competitionId")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    dates = competitions.where(all_present("id", "year", "month", "day")).select(
        F.col("id").alias("_cid"), (F.col("year") * 10000 + F.col("month") * 100 + F.col("day")).alias("_start")
    )
    joined = attended.join(dates, attended["competitionId"] == F.col("_cid"), "inner")
    first = joined.groupBy("personId").agg(F.min("_start").alias("_first"))
    return first.groupBy((F.col("_first") / 10000).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_newcomers")
    )


def attendance_by_nationality_year(fact: DataFrame) -> DataFrame:
    """Participations and competitions attended per nationality and year."""
    return fact.groupBy("Nationality_id", year_of_date_key("Time_id").alias("Date_year")).agg(
        F.sum(COUNT).alias("participants"), F.countDistinct("Competition_id").alias("n_competitions")
    )


def competitions_per_host_year(competitions: DataFrame) -> DataFrame:
    """Competitions per host country and year, and how many were cancelled."""
    return (
        competitions.where(all_present("countryId", "year"))
        .groupBy("countryId", F.col("year").cast("int").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_competitions"),
            F.count_if(F.col("cancelled") == 1).alias("n_cancelled"),
        )
    )


def records_by_country_year(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Regional record marks set per competitor country, competition year
    and mark (``NR``, ``CR``, ``WR`` ...), single and average counted apart.

    Marks are counted per competition first, so the join to competitions
    sees one row per competition, country and mark.
    """
    kinds = F.array(
        F.struct(F.lit("single").alias("kind"), F.col("regionalSingleRecord").alias("record")),
        F.struct(F.lit("average").alias("kind"), F.col("regionalAverageRecord").alias("record")),
    )
    marks = (
        results.where(all_present("personCountryId", "competitionId"))
        .select("competitionId", "personCountryId", F.inline(kinds))
        .where(F.col("record").isNotNull())
        .groupBy("competitionId", "personCountryId", "record")
        .agg(
            F.count_if(F.col("kind") == "single").alias("_s"),
            F.count_if(F.col("kind") == "average").alias("_a"),
        )
    )
    years = competitions.where(all_present("id", "year")).select(
        F.col("id").alias("_cid"), F.col("year").cast("int").alias("year")
    )
    joined = marks.join(years, marks["competitionId"] == F.col("_cid"), "inner")
    return joined.groupBy("personCountryId", "year", "record").agg(
        F.sum("_s").alias("n_single"), F.sum("_a").alias("n_average")
    )


def best_results_by_puzzle_year(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Per puzzle and competition year: lines with a valid best result
    (above 0), the best of them, and lines whose best did not finish (-1)."""
    per_comp = (
        results.where(all_present("eventId", "competitionId"))
        .groupBy("competitionId", "eventId")
        .agg(
            F.count_if(F.col("best") > 0).alias("_valid"),
            F.min(F.when(F.col("best") > 0, F.col("best"))).alias("_best"),
            F.count_if(F.col("best") == -1).alias("_dnf"),
        )
    )
    years = competitions.where(all_present("id", "year")).select(
        F.col("id").alias("_cid"), F.col("year").cast("int").alias("year")
    )
    joined = per_comp.join(years, per_comp["competitionId"] == F.col("_cid"), "inner")
    return joined.groupBy("eventId", "year").agg(
        F.sum("_valid").alias("n_valid"), F.min("_best").alias("best"), F.sum("_dnf").alias("n_dnf")
    )


# Reference SQL of the reports over the landed tables (DuckDB dialect).
ATTENDANCE_BY_HOST_COUNTRY_YEAR_SQL = f"""
SELECT Country_id, split_part(Time_id, '_', 3)::INTEGER AS Date_year,
       sum(Number_of_participants)::BIGINT AS participants
FROM ({FACT_ATTENDANCE_BY_HOST_SQL}) GROUP BY ALL
"""

ATTENDANCE_BY_CONTINENT_PUZZLE_SQL = f"""
SELECT t.name AS continent, f.Puzzle_id, sum(f.Number_of_participants)::BIGINT AS participants
FROM ({FACT_ATTENDANCE_SQL}) f LEFT JOIN countries k ON k.id = f.Nationality_id
LEFT JOIN continents t ON t.id = k.continentId
GROUP BY ALL
"""

TOP_COMPETITIONS_PER_YEAR_SQL = f"""
SELECT year, rank::INTEGER AS rank, Competition_id, participants FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY participants DESC, Competition_id) AS rank FROM (
    SELECT Competition_id, split_part(Time_id, '_', 3)::INTEGER AS year,
           sum(Number_of_participants)::BIGINT AS participants
    FROM ({FACT_ATTENDANCE_SQL}) GROUP BY ALL))
WHERE rank <= 10
"""

FOREIGN_SHARE_PER_COMPETITION_SQL = """
SELECT c.id AS competition_id, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE r.personCountryId IS NOT NULL AND c.countryId IS NOT NULL
                        AND r.personCountryId <> c.countryId)::BIGINT AS n_foreign,
       (count(*) FILTER (WHERE r.personCountryId IS NOT NULL AND c.countryId IS NOT NULL
                         AND r.personCountryId <> c.countryId))::DOUBLE / count(*)::DOUBLE AS share
FROM round_results r JOIN competitions c ON c.id = r.competitionId
GROUP BY c.id
"""

PLACE_SPELLING_GROUPS_SQL = f"""
SELECT place_key, list_sort(list(DISTINCT cityName)) AS spellings, count(*)::BIGINT AS n_competitions FROM (
  SELECT {SLUG_SQL.format(x="lower(cityName) || '_' || lower(countryId)")} AS place_key, cityName
  FROM competitions WHERE cityName IS NOT NULL AND countryId IS NOT NULL)
GROUP BY place_key HAVING count(DISTINCT cityName) >= 2
"""

LATE_RESULTS_REPORT_SQL = f"""
SELECT c.year::INTEGER AS year, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE r.posted_at > c.start::TIMESTAMP + INTERVAL {LATE_AFTER_DAYS} DAY)::BIGINT AS n_late
FROM round_results r JOIN (
  SELECT id, year, try_strptime(printf('%04d-%02d-%02d', year, month, day), '%Y-%m-%d')::DATE AS start
  FROM competitions WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL) c
  ON c.id = r.competitionId
WHERE c.start IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_RESULT_LINES_SQL = f"""
SELECT min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*)::BIGINT AS n_copies
FROM round_results GROUP BY {", ".join(RESULT_CONTENT)} HAVING count(*) >= 2
"""

COMPETITORS_PER_COUNTRY_SQL = """
SELECT personCountryId, count(DISTINCT personId)::BIGINT AS n_competitors, count(*)::BIGINT AS n_lines
FROM round_results WHERE personCountryId IS NOT NULL GROUP BY ALL
"""

PUZZLE_TREND_BY_YEAR_SQL = f"""
SELECT Puzzle_id, split_part(Time_id, '_', 3)::INTEGER AS Date_year,
       sum(Number_of_participants)::BIGINT AS participants, count(DISTINCT Competition_id)::BIGINT AS n_competitions
FROM ({FACT_ATTENDANCE_SQL}) GROUP BY ALL
"""

PERSON_ACTIVITY_SUMMARY_SQL = """
SELECT personId, count(DISTINCT competitionId)::BIGINT AS n_competitions, count(*)::BIGINT AS n_lines,
       min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM round_results WHERE personId IS NOT NULL GROUP BY ALL
"""

FREQUENT_COMPETITORS_SQL = """
SELECT personId, count(*)::BIGINT AS n_lines FROM round_results WHERE personId IS NOT NULL GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(*) FROM round_results WHERE personId IS NOT NULL)
"""

REJECTED_RESULTS_SQL = """
SELECT * FROM (
  SELECT r.line_no, r.competitionId,
         CASE WHEN c.id IS NULL THEN 'unknown_competition'
              WHEN c.cityName IS NULL OR c.countryId IS NULL THEN 'no_place'
              WHEN c.day IS NULL OR c.month IS NULL OR c.year IS NULL THEN 'no_date'
              WHEN r.eventId IS NULL THEN 'no_puzzle'
              WHEN r.personCountryId IS NULL THEN 'no_nationality' END AS reason
  FROM round_results r LEFT JOIN competitions c ON c.id = r.competitionId)
WHERE reason IS NOT NULL
"""

NEWCOMERS_PER_YEAR_SQL = """
SELECT (first_start // 10000)::INTEGER AS year, count(*)::BIGINT AS n_newcomers FROM (
  SELECT r.personId, min(c.year * 10000 + c.month * 100 + c.day) AS first_start
  FROM round_results r JOIN competitions c ON c.id = r.competitionId
  WHERE r.personId IS NOT NULL AND c.year IS NOT NULL AND c.month IS NOT NULL AND c.day IS NOT NULL
  GROUP BY r.personId)
GROUP BY ALL
"""

ATTENDANCE_BY_NATIONALITY_YEAR_SQL = f"""
SELECT Nationality_id, split_part(Time_id, '_', 3)::INTEGER AS Date_year,
       sum(Number_of_participants)::BIGINT AS participants, count(DISTINCT Competition_id)::BIGINT AS n_competitions
FROM ({FACT_ATTENDANCE_SQL}) GROUP BY ALL
"""

COMPETITIONS_PER_HOST_YEAR_SQL = """
SELECT countryId, year::INTEGER AS year, count(*)::BIGINT AS n_competitions,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS n_cancelled
FROM competitions WHERE countryId IS NOT NULL AND year IS NOT NULL GROUP BY ALL
"""

RECORDS_BY_COUNTRY_YEAR_SQL = """
SELECT m.personCountryId, c.year::INTEGER AS year, m.record,
       count(*) FILTER (WHERE m.kind = 'single')::BIGINT AS n_single,
       count(*) FILTER (WHERE m.kind = 'average')::BIGINT AS n_average
FROM (SELECT competitionId, personCountryId, 'single' AS kind, regionalSingleRecord AS record FROM round_results
      UNION ALL
      SELECT competitionId, personCountryId, 'average', regionalAverageRecord FROM round_results) m
JOIN competitions c ON c.id = m.competitionId
WHERE m.record IS NOT NULL AND m.personCountryId IS NOT NULL AND c.year IS NOT NULL
GROUP BY ALL
"""

BEST_RESULTS_BY_PUZZLE_YEAR_SQL = """
SELECT r.eventId, c.year::INTEGER AS year, count(*) FILTER (WHERE r.best > 0)::BIGINT AS n_valid,
       min(r.best) FILTER (WHERE r.best > 0) AS best, count(*) FILTER (WHERE r.best = -1)::BIGINT AS n_dnf
FROM round_results r JOIN competitions c ON c.id = r.competitionId
WHERE r.eventId IS NOT NULL AND c.year IS NOT NULL
GROUP BY ALL
"""
