"""DDL schemas for the warehouse's input and log tables."""

LANDING = (
    "uk_release_id string, movie_title string, release_date date, imdb_id_ref string, "
    "poster_url string, genres string, cast_members string"
)
LANDING_COLUMNS = [field.split()[0] for field in LANDING.split(",")]

SNAPSHOTS = f"{LANDING}, snapshot_date date, arrived_at timestamp_ntz"
HISTORY = f"{LANDING}, valid_from_uda date, valid_to_uda date, is_current_uda boolean"
PAGES = "page_id bigint, url string, fetched_at timestamp_ntz, html string"

FILM_KEYS = "imdb_id_ref string, sk_film_release bigint"
ACTOR_KEYS = "actor_name string, sk_actor bigint"
GENRE_KEYS = "genre_name string, sk_genre bigint"

QUALITY_LOG = (
    "run_time timestamp_ntz, job_name string, check_name string, stage string, "
    "target_table_name string, source_table_name string, check_status string, "
    "actual_1 bigint, actual_2 bigint, threshold bigint, log_message string"
)
RUN_LOG = (
    "run_date date, run_time timestamp_ntz, step string, step_id bigint, status string, "
    "table_rows bigint, message string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "seconds double"
)
SCHEDULE = (
    "step_id bigint, notebook_path string, description string, job_frequency string, "
    "schedule_number int, is_active boolean, layer string"
)
MERGE_RULES = (
    "source_schema string, source_table string, target_schema string, target_table string, "
    "merge_key string, merge_pattern string"
)
VIEW_SPEC_FILE = (
    "target_view_name string, source_schema string, source_table string, "
    "source_columns string, target_columns string, filter_condition string"
)
VIEW_SPECS = f"line_no bigint, {VIEW_SPEC_FILE}"

INPUT_TABLES = {
    "calendar_pages": PAGES,
    "release_snapshots": SNAPSHOTS,
    "release_history": HISTORY,
    "film_keys": FILM_KEYS,
    "actor_keys": ACTOR_KEYS,
    "genre_keys": GENRE_KEYS,
    "quality_log": QUALITY_LOG,
    "job_schedule": SCHEDULE,
    "run_steps": SCHEDULE,
    "merge_rules": MERGE_RULES,
    "view_specs": VIEW_SPECS,
}
