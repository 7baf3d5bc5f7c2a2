"""Runnable jobs: each takes a session and the folder of landed tables.

Every job reads whole tables from ``root`` (``<root>/<table>.parquet``) and
returns a lazy DataFrame, except the load jobs, which write to a warehouse
(the folder given, or a fresh one under the session's shared checkpoint
folder) and return what they stored.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import continent_adjective, date_key, place_key, slug
from starloom.operators.aggregates import count_by, keep_first, with_group_size
from starloom.operators.columns import conform_columns, distinct_rows
from starloom.operators.constraints import duplicate_keys, orphan_key_values, split_not_null
from starloom.operators.constraints import audit_foreign_keys as audit_keys
from starloom.operators.joins import map_values
from starloom.plans import archive_checks, archive_loads
from starloom.plans import dimensions as dims
from starloom.plans import competition_history, corrections, edits, facts, forecast, late_results, places, rankings, record_marks, replay, reports
from starloom.plans.loads import Export, held_rows, load_export
from starloom.plans.snapshots import BatchedTable
from starloom.plans.version_runs import RunTables
from starloom.plans.warehouse import StarWarehouse
from starloom.schemas import STAR_TABLES
from starloom.session import new_work_dir
from starloom.sources import ledger as ledger_ops
from starloom.sources import archives, members, pages
from starloom.sources.tables import LANDED_NAMES, read_export, read_landed, stored_order

log = logging.getLogger(__name__)

MAIN_FEED = "main_tsv"
# Version label a job records when it loads the tables as they are now.
CURRENT_VERSION = "EXP_export999_20261231T180000Z"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_landed(spark, root, name)


def export_of(spark: SparkSession, root: str) -> Export:
    """The landed export tables by export name, plus the demonym lookup."""
    return Export(read_export(spark, root), _t(spark, root, "demonyms"))


def _fact(spark, root):
    return facts.fact_attendance(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


def _dimension_frames(spark, root) -> dict[str, DataFrame]:
    comp = _t(spark, root, "competitions")
    countries, continents = _t(spark, root, "countries"), _t(spark, root, "continents")
    return {
        "Competition_id": dims.dim_competition(comp),
        "Localization_id": dims.dim_localization(comp.withColumn("_order", stored_order(comp)), countries, continents),
        "Puzzle_id": dims.dim_puzzle(_t(spark, root, "puzzle_events")),
        "Nationality_id": dims.dim_nationality(countries, continents, _t(spark, root, "demonyms")),
        "Time_id": dims.dim_time(comp),
    }


# -- dimensions and facts ------------------------------------------------------
def dim_competition(spark, root):
    """Competition dimension: id and name of competitions with all seven loaded fields."""
    return dims.dim_competition(_t(spark, root, "competitions"))


def dim_puzzle(spark, root):
    """Puzzle dimension: id and name of every puzzle type that has both."""
    return dims.dim_puzzle(_t(spark, root, "puzzle_events"))


def dim_time(spark, root):
    """Time dimension: distinct complete start dates keyed day_month_year."""
    return dims.dim_time(_t(spark, root, "competitions"))


def dim_localization(spark, root):
    """Place dimension keyed by city and host country name; the first spelling in stored order wins."""
    comp = _t(spark, root, "competitions")
    return dims.dim_localization(
        comp.withColumn("_order", stored_order(comp)), _t(spark, root, "countries"), _t(spark, root, "continents")
    )


def dim_nationality(spark, root):
    """Nationality dimension: countries by name with demonym and continent adjective."""
    countries, continents = _t(spark, root, "countries"), _t(spark, root, "continents")
    return dims.dim_nationality(countries, continents, _t(spark, root, "demonyms"))


def fact_attendance(spark, root):
    """Attendance fact: result lines per competition, place, puzzle, nationality and date."""
    return _fact(spark, root)


def fact_attendance_by_host(spark, root):
    """Attendance fact with the host country in place of the nationality."""
    return facts.fact_attendance_by_host(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


def fact_attendance_per_archive(spark, root):
    """The attendance fact of every landed export version, parsed from its archive members."""
    return facts.fact_attendance_per_archive(_t(spark, root, "export_lines"))


def compact_attendance_batches(spark, root):
    """Store the attendance fact in monthly batches and merge all but the latest
    month into one snapshot; returns the stored fact."""
    results = _t(spark, root, "round_results")
    table = BatchedTable(spark, f"{new_work_dir(spark, 'monthly')}/fact", kind="string")
    table.write_all(facts.monthly_attendance(results, _t(spark, root, "competitions")))
    latest = results.agg(F.date_format(F.max("posted_at"), "yyyy-MM")).first()[0]
    return facts.compact_monthly_batches(table, latest)


def fact_attendance_conformed(spark, root):
    """Attendance fact keyed by country names, matching the place and nationality dimensions."""
    return facts.fact_attendance_conformed(
        _t(spark, root, "round_results"), _t(spark, root, "competitions"), _t(spark, root, "countries")
    )


# -- column functions -------------------------------------------------------------
def slug_text(spark, root):
    """Identifier-safe competition names that keep case and accents."""
    return _t(spark, root, "competitions").select("id", slug("name").alias("name_slug"))


def place_key_of_competitions(spark, root):
    """Each competition's place key from city and host country id."""
    return _t(spark, root, "competitions").select("id", place_key("cityName", "countryId").alias("place_key"))


def date_key_of_competitions(spark, root):
    """Each competition's unpadded day_month_year key."""
    return _t(spark, root, "competitions").select("id", date_key("day", "month", "year").alias("date_key"))


def continent_adjectives(spark, root):
    """Continent names as the adjectives used by the nationality dimension."""
    return _t(spark, root, "continents").select("id", continent_adjective("name").alias("adjective"))


# -- row operators ------------------------------------------------------------------
RESULT_STAGING_RENAMES = {
    "competitionId": "Competition_id",
    "eventId": "Puzzle_id",
    "personCountryId": "Nationality_id",
    "personId": "Person_id",
}
RESULT_STAGING_ORDER = ["line_no", "Competition_id", "Puzzle_id", "Nationality_id", "Person_id", "Batch"]


def conform_result_columns(spark, root):
    """Result lines renamed, selected and ordered into the fact's staging layout."""
    return conform_columns(
        _t(spark, root, "round_results"), RESULT_STAGING_RENAMES, RESULT_STAGING_ORDER, {"Batch": T.StringType()}
    )


def drop_incomplete_competitions(spark, root):
    """Competitions with all seven loaded fields present."""
    return dims.complete_competitions(_t(spark, root, "competitions"))


def enrich_competition_place(spark, root):
    """Competitions with host country and continent names from chained left joins."""
    places = dims.competition_places(
        _t(spark, root, "competitions").select("id", "cityName", "countryId"),
        _t(spark, root, "countries"),
        _t(spark, root, "continents"),
    )
    return places.select("id", "cityName", "countryId", "country_name", "continent_name")


def map_demonyms(spark, root):
    """Each country's demonym looked up by id, NULL when it has none."""
    countries = _t(spark, root, "countries").select("id")
    return map_values(countries, "id", _t(spark, root, "demonyms"), "country", "demonym", "demonym")


def distinct_persons(spark, root):
    """Person records with exact repeats removed."""
    return distinct_rows(_t(spark, root, "persons"))


def keep_first_per_key(spark, root):
    """The first result line per competition, puzzle, round and person, in file order."""
    cols = ["competitionId", "eventId", "roundTypeId", "personId", "line_no", "best", "average", "personCountryId"]
    return keep_first(
        _t(spark, root, "round_results"), ["competitionId", "eventId", "roundTypeId", "personId"], "line_no", cols
    )


def count_by_keys(spark, root):
    """Result lines per competition, puzzle and round."""
    return count_by(_t(spark, root, "round_results"), ["competitionId", "eventId", "roundTypeId"], "n_lines")


def with_result_group_size(spark, root):
    """Each result line with the number of lines of its competition and puzzle."""
    lines = _t(spark, root, "round_results").select("line_no", "competitionId", "eventId")
    return with_group_size(lines, ["competitionId", "eventId"], "group_size")


# -- constraints ---------------------------------------------------------------------
FACT_REQUIRED = ["competitionId", "eventId", "personCountryId"]


def enforce_not_null(spark, root):
    """Result lines missing a field the fact requires, with the missing field
    names.  The accepted lines are stored for loading, and both are counted."""
    split = split_not_null(_t(spark, root, "round_results"), FACT_REQUIRED, keep=["line_no"])
    folder = new_work_dir(spark, "not-null")
    split.accepted.write.parquet(f"{folder}/accepted")
    split.rejected.write.parquet(f"{folder}/rejected")
    log.info("%s: %d lines accepted, %d rejected", folder, split.accepted_count(), split.rejected_count())
    return spark.read.parquet(f"{folder}/rejected")


def enforce_primary_key(spark, root):
    """Person ids held by several records, telling plain repeats from conflicts."""
    return duplicate_keys(_t(spark, root, "persons"), "id")


def audit_foreign_keys(spark, root):
    """Attendance fact rows whose key has no dimension row, per key."""
    return audit_keys(_fact(spark, root), _dimension_frames(spark, root))


def orphan_keys_detail(spark, root):
    """Each orphan key value of the attendance fact with its rows and participants."""
    return orphan_key_values(_fact(spark, root), _dimension_frames(spark, root))


def rejected_results(spark, root):
    """Why each result line the attendance fact drops was dropped."""
    return reports.rejected_results(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


# -- reports ---------------------------------------------------------------------------
def attendance_by_host_country_year(spark, root):
    """Participations per host country and year."""
    return reports.attendance_by_host_country_year(fact_attendance_by_host(spark, root))


def attendance_by_continent_puzzle(spark, root):
    """Participations per competitor continent and puzzle."""
    return reports.attendance_by_continent_puzzle(
        _fact(spark, root), _t(spark, root, "countries"), _t(spark, root, "continents")
    )


def top_competitions_per_year(spark, root):
    """The ten competitions with the most participations in each year."""
    return reports.top_competitions_per_year(_fact(spark, root))


def foreign_share_per_competition(spark, root):
    """Share of each competition's lines by competitors from another country."""
    return reports.foreign_share_per_competition(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


def place_spelling_groups(spark, root):
    """Place keys written with more than one city spelling."""
    return reports.place_spelling_groups(_t(spark, root, "competitions"))


def late_results_report(spark, root):
    """Per year, lines posted more than 90 days after their competition started."""
    return reports.late_results_report(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


def duplicate_result_lines(spark, root):
    """Result contents repeated at other positions of the file."""
    return reports.duplicate_result_lines(_t(spark, root, "round_results"))


def competitors_per_country(spark, root):
    """Exact distinct competitors and lines per competitor country."""
    return reports.competitors_per_country(_t(spark, root, "round_results"))


def approx_competitors_per_country(spark, root):
    """Distinct competitors per competitor country, estimated with HyperLogLog++."""
    return reports.approx_competitors_per_country(_t(spark, root, "round_results"))


def approx_competition_size_quantiles(spark, root):
    """Approximate median and 90th percentile of competition sizes per year."""
    return reports.approx_competition_size_quantiles(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


def frequent_competitors(spark, root):
    """Competitors holding at least one in a thousand result lines."""
    return reports.frequent_competitors(_t(spark, root, "round_results"))


def puzzle_trend_by_year(spark, root):
    """Participations and competitions per puzzle and year."""
    return reports.puzzle_trend_by_year(_fact(spark, root))


def person_activity_summary(spark, root):
    """Per competitor: competitions, lines and first and last posting time."""
    return reports.person_activity_summary(_t(spark, root, "round_results"))


def newcomers_per_year(spark, root):
    """Competitors per year whose first competition started that year."""
    return reports.newcomers_per_year(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


def attendance_by_nationality_year(spark, root):
    """Participations and competitions per nationality and year."""
    return reports.attendance_by_nationality_year(_fact(spark, root))


def competitions_per_host_year(spark, root):
    """Competitions hosted per country and year, and how many were cancelled."""
    return reports.competitions_per_host_year(_t(spark, root, "competitions"))


def records_by_country_year(spark, root):
    """Record marks set per competitor country, year and mark."""
    return reports.records_by_country_year(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


def best_results_by_puzzle_year(spark, root):
    """Valid, best and unfinished results per puzzle and year."""
    return reports.best_results_by_puzzle_year(_t(spark, root, "round_results"), _t(spark, root, "competitions"))


def build_rank_tables(spark, root):
    """Every competitor's best single and average per puzzle, ranked in the
    world, on their continent and in their country."""
    return rankings.build_rank_tables(_t(spark, root, "round_results"), _t(spark, root, "persons"), _t(spark, root, "countries"))


def audit_record_marks(spark, root):
    """Lines whose exported record mark differs from the one their values earn."""
    return record_marks.audit_record_marks(_t(spark, root, "round_results"), _t(spark, root, "competitions"), _t(spark, root, "countries"))


def city_alias_clusters(spark, root):
    """City spellings of one place grouped beyond the exact place key."""
    return places.city_alias_clusters(_t(spark, root, "competitions"))


def forecast_competition_attendance(spark, root):
    """Forecast of each competition's result lines from host, date and puzzles."""
    return forecast.forecast_attendance(_t(spark, root, "round_results"), _t(spark, root, "competitions")).predictions


# -- ledger and pages ----------------------------------------------------------------
def current_load_state(spark, root):
    """The latest recorded version and count per feed and table."""
    return ledger_ops.current_load_state(_t(spark, root, "load_ledger"))


def classify_growth(spark, root):
    """Each feed's tables classified as grown, unchanged or shrunk since its last load."""
    export = export_of(spark, root)
    return ledger_ops.classify_growth(_t(spark, root, "load_ledger"), ledger_ops.export_counts(export.tables))


def read_appended_results(spark, root, feed: str = MAIN_FEED):
    """Result lines appended after the count recorded for the feed's last load."""
    offset = ledger_ops.stored_offset(_t(spark, root, "load_ledger"), feed, "Results")
    return _t(spark, root, "round_results").where(F.col("line_no") > F.lit(offset))


def extract_links(spark, root):
    """Every anchor of every fetched page, in document order."""
    return pages.extract_links(_t(spark, root, "export_pages"))


def first_archive_link(spark, root):
    """Each page's first linked TSV archive, as an absolute address."""
    return pages.first_archive_link(_t(spark, root, "export_pages")).select("page_id", "href", "archive_url")


def discover_export_archive(spark, root):
    """Per feed, the archive offered on its most recently fetched page."""
    return pages.discover_export_archive(_t(spark, root, "export_pages"))


def detect_new_versions(spark, root):
    """Per page, whether its offered version differs from the feed's last load."""
    return pages.detect_new_versions(_t(spark, root, "export_pages"), _t(spark, root, "load_ledger"))


def check_export_version(spark, root):
    """Per feed, whether the archive now offered is a version not yet loaded."""
    return pages.check_export_version(_t(spark, root, "export_pages"), _t(spark, root, "load_ledger"))


# -- archive members ---------------------------------------------------------------------
def select_export_members(spark, root):
    """The unpacked archive members a load reads."""
    return members.select_members(_t(spark, root, "export_lines"))


def count_member_lines(spark, root):
    """Physical lines of each unpacked member, header included."""
    return members.count_member_lines(_t(spark, root, "export_lines"))


def file_parts(spark, root):
    """Archive and member paths split into base name, stem and extension."""
    return members.file_parts(_t(spark, root, "export_lines"))


def version_token(spark, root):
    """Version token and number of each landed archive."""
    return members.archive_versions(_t(spark, root, "export_lines"))


def read_tsv_member(spark, root):
    """Competitions members parsed into typed records by header name."""
    lines = members.wanted_member_lines(_t(spark, root, "export_lines"), ["Competitions"])
    parsed = members.parse_records(lines, members.SOURCE_SCHEMAS["Competitions"], keep=["archive", "line_no"])
    return parsed


def parse_export_members(spark, root):
    """Parse every wanted member, write one table per export table under a
    fresh folder, and report the record count of each member."""
    lines = _t(spark, root, "export_lines")
    members.write_parsed_members(members.parse_members(lines), new_work_dir(spark, "parsed-members"))
    return members.member_record_counts(lines).select("archive", "table_name", "n_records")


def replay_export_versions(spark, root, warehouse: str | None = None):
    """Load each site's versions one after another, each time only the records
    appended since, and report every version's status."""
    tables = RunTables(spark, warehouse or new_work_dir(spark, "replayed"))
    return replay.replay_in_order(tables, _t(spark, root, "export_lines"))


# -- loads ---------------------------------------------------------------------------------
def open_warehouse(spark: SparkSession, root: str, label: str, folder: str | None = None) -> StarWarehouse:
    """The warehouse in ``folder``, or a new one under the shared work folder.
    An empty ledger starts with the landed ledger's history."""
    wh = StarWarehouse(spark, folder or new_work_dir(spark, label))
    wh.create_star_tables()
    wh.seed_ledger(_t(spark, root, "load_ledger"))
    return wh


def create_star_tables(spark, root):
    """Load the export into a fresh star schema and declare its six tables in
    the session's catalog; returns their columns as the catalog has them."""
    wh = open_warehouse(spark, root, "star")
    load_export(wh, export_of(spark, root), MAIN_FEED, CURRENT_VERSION)
    database = f"star_{uuid.uuid4().hex[:12]}"
    wh.declare_tables(database)
    rows = [(database, t, c.name, c.dataType) for t in STAR_TABLES for c in spark.catalog.listColumns(f"{database}.{t}")]
    return spark.createDataFrame(rows, "database string, table_name string, column_name string, data_type string")


def unpack_archives(spark, root):
    """Every line of every member of the landed ZIP archives; an archive that
    cannot be read gives one row without a member."""
    files = _t(spark, root, "archive_files").dropDuplicates(["url"])
    return archives.unpack_contents(files.select(F.col("url").alias("archive"), "content"))


def record_load(spark, root, feed: str = MAIN_FEED, version: str = CURRENT_VERSION, warehouse: str | None = None):
    """Load the current tables and return the ledger rows that record it,
    appended after every table is written."""
    wh = open_warehouse(spark, root, "ledger", warehouse)
    load_export(wh, export_of(spark, root), feed, version)
    return wh.ledger().where((F.col("feed") == feed) & (F.col("version") == version))


def full_star_load(spark, root, feed: str = MAIN_FEED, version: str = CURRENT_VERSION, warehouse: str | None = None):
    """Load the whole export into the star schema; returns the rows each table holds."""
    wh = open_warehouse(spark, root, "star", warehouse)
    report = load_export(wh, export_of(spark, root), feed, version)
    return held_rows(spark, report)


def incremental_star_load(spark, root, feed: str = MAIN_FEED, version: str = CURRENT_VERSION, warehouse: str | None = None):
    """Load only result lines appended since the feed's last load; returns the new fact batch."""
    wh = open_warehouse(spark, root, "star", warehouse)
    report = load_export(wh, export_of(spark, root), feed, version, incremental=True)
    return report.fact_batch


def load_archive_history(spark, root, warehouse: str | None = None):
    """Load every site's landed export versions in order, each adding its new
    result records; returns the stored fact by site and version."""
    wh = StarWarehouse(spark, warehouse or new_work_dir(spark, "history"))
    return archive_loads.load_archive_history(wh, _t(spark, root, "export_lines"), _t(spark, root, "demonyms"))


def repair_incremental_load(spark, root, warehouse: str | None = None):
    """Load every site's versions, then correct what appending alone got wrong;
    returns each corrected sum of the stored fact."""
    wh = StarWarehouse(spark, warehouse or new_work_dir(spark, "repair"))
    return corrections.repair_history(wh, _t(spark, root, "export_lines"), _t(spark, root, "demonyms"))


def admit_late_results(spark, root, warehouse: str | None = None):
    """Load all feeds' versions; results wait until a version completes their
    competition.  Returns the stored fact."""
    tables = RunTables(spark, warehouse or new_work_dir(spark, "late-results"))
    return late_results.admit_late_results(tables, _t(spark, root, "archive_files"))


def track_competition_changes(spark, root, warehouse: str | None = None):
    """Every state that a competition had across its feed's versions, and how many
    results arrived meanwhile."""
    tables = RunTables(spark, warehouse or new_work_dir(spark, "competition-history"))
    return competition_history.track_competition_changes(tables, _t(spark, root, "archive_files"))


def check_landed_archives(spark, root, folder: str | None = None):
    """What is wrong with each landed archive's tables; archives that lack one are held back."""
    return archive_checks.check_landed_archives(_t(spark, root, "archive_files"), folder or new_work_dir(spark, "checked"))


def edited_export_fields(spark, root):
    """Every field that a later export version changed in a record already exported."""
    return edits.edited_export_fields(_t(spark, root, "archive_files"))


def refresh_star_from_pages(spark, root, warehouse: str | None = None):
    """Load the archive that each feed's latest page offers, if it is new;
    returns the facts loaded."""
    wh = open_warehouse(spark, root, "refresh", warehouse)
    return archive_loads.refresh_from_pages(
        wh, _t(spark, root, "export_pages"), _t(spark, root, "archive_files"), _t(spark, root, "demonyms"))


# -- reference SQL of the jobs over the landed tables (DuckDB dialect) -------------
CONFORM_RESULT_COLUMNS_SQL = """
SELECT line_no, competitionId AS Competition_id, eventId AS Puzzle_id, personCountryId AS Nationality_id,
       personId AS Person_id, NULL::VARCHAR AS Batch FROM round_results
"""

MAP_DEMONYMS_SQL = "SELECT k.id, d.demonym FROM countries k LEFT JOIN demonyms d ON d.country = k.id"

DISTINCT_PERSONS_SQL = "SELECT DISTINCT id, subid, name, countryId, gender FROM persons"

KEEP_FIRST_PER_KEY_SQL = """
SELECT competitionId, eventId, roundTypeId, personId, line_no, best, average, personCountryId FROM (
  SELECT *, row_number() OVER (PARTITION BY competitionId, eventId, roundTypeId, personId ORDER BY line_no) AS rn
  FROM round_results) WHERE rn = 1
"""

COUNT_BY_KEYS_SQL = """
SELECT competitionId, eventId, roundTypeId, count(*)::BIGINT AS n_lines FROM round_results GROUP BY ALL
"""

WITH_GROUP_SIZE_SQL = """
SELECT line_no, competitionId, eventId,
       count(*) OVER (PARTITION BY competitionId, eventId)::BIGINT AS group_size FROM round_results
"""

ENFORCE_NOT_NULL_SQL = """
SELECT line_no, list_filter([CASE WHEN competitionId IS NULL THEN 'competitionId' END,
                             CASE WHEN eventId IS NULL THEN 'eventId' END,
                             CASE WHEN personCountryId IS NULL THEN 'personCountryId' END],
                   lambda x: x IS NOT NULL) AS missing
FROM round_results WHERE competitionId IS NULL OR eventId IS NULL OR personCountryId IS NULL
"""

ENFORCE_PRIMARY_KEY_SQL = """
SELECT id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct FROM (
  SELECT id, subid, name, countryId, gender, count(*) AS c FROM persons GROUP BY ALL)
GROUP BY id HAVING sum(c) > 1
"""

_DIMENSION_SQL = {
    "Competition_id": dims.DIM_COMPETITION_SQL,
    "Localization_id": dims.DIM_LOCALIZATION_SQL,
    "Puzzle_id": dims.DIM_PUZZLE_SQL,
    "Nationality_id": dims.DIM_NATIONALITY_SQL,
    "Time_id": dims.DIM_TIME_SQL,
}

AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{key}' AS key, count(*)::BIGINT AS rows FROM ({facts.FACT_ATTENDANCE_SQL}) f "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({sql}) d WHERE d.Id = f.{key})"
    for key, sql in _DIMENSION_SQL.items()
)

ORPHAN_KEYS_DETAIL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{key}' AS key, f.{key} AS value, count(*)::BIGINT AS fact_rows, "
    f"sum(f.Number_of_participants)::BIGINT AS participants FROM ({facts.FACT_ATTENDANCE_SQL}) f "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({sql}) d WHERE d.Id = f.{key}) GROUP BY f.{key}"
    for key, sql in _DIMENSION_SQL.items()
)

CURRENT_LOAD_STATE_SQL = """
SELECT feed, table_name, max(seq) AS seq, arg_max(version, seq) AS version, arg_max(n_records, seq) AS n_records
FROM load_ledger GROUP BY ALL
"""

_EXPORT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS current FROM {n}" for t, n in LANDED_NAMES.items()
)

CLASSIFY_GROWTH_SQL = f"""
SELECT f.feed, c.table_name, coalesce(s.n_records, 0)::BIGINT AS previous, c.current,
       CASE WHEN c.current > coalesce(s.n_records, 0) THEN 'grown'
            WHEN c.current = coalesce(s.n_records, 0) THEN 'unchanged' ELSE 'shrunk' END AS status,
       (c.current - coalesce(s.n_records, 0))::BIGINT AS difference
FROM (SELECT DISTINCT feed FROM load_ledger) f CROSS JOIN ({_EXPORT_COUNTS_SQL}) c
LEFT JOIN ({CURRENT_LOAD_STATE_SQL}) s ON s.feed = f.feed AND s.table_name = c.table_name
"""

_MAIN_RESULTS_OFFSET_SQL = f"""
coalesce((SELECT arg_max(n_records, seq) FROM load_ledger
          WHERE feed = '{MAIN_FEED}' AND table_name = 'Results'), 0)
"""

READ_APPENDED_RESULTS_SQL = f"SELECT * FROM round_results WHERE line_no > {_MAIN_RESULTS_OFFSET_SQL}"

INCREMENTAL_STAR_LOAD_SQL = facts.FACT_ATTENDANCE_SQL.replace(
    "FROM round_results r", f"FROM (SELECT * FROM round_results WHERE line_no > {_MAIN_RESULTS_OFFSET_SQL}) r"
)

FULL_STAR_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows FROM ({sql})"
    for t, sql in [
        ("Competitions", dims.DIM_COMPETITION_SQL),
        ("Puzzle", dims.DIM_PUZZLE_SQL),
        ("Time", dims.DIM_TIME_SQL),
        ("Localization", dims.DIM_LOCALIZATION_SQL),
        ("Nationality", dims.DIM_NATIONALITY_SQL),
        ("Attendance", facts.FACT_ATTENDANCE_SQL),
    ]
)
