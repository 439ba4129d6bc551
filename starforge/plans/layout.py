"""Layer and table names for the film release warehouse."""

GOLD = "gold"
LAYERS = ("landing", "quarantine", "bronze", "silver", GOLD, "main")

LANDING = "landing.releases"
LANDING_SNAPSHOTS = "landing.release_snapshots"
DATED_LANDING = "landing.dated_releases"
INGEST_REJECTS = "quarantine.ingest_rejects"

HISTORY = "bronze.release_history"
FILM_HISTORY = "bronze.film_history"
ROLLED_BACK_VERSIONS = "quarantine.undone_versions"

DATE_DIM = "silver.date_dim"
FILM_DIM = "silver.film_release_dim"
ACTOR_DIM = "silver.actor_dim"
GENRE_DIM = "silver.genre_dim"
ACTOR_BRIDGE = "silver.film_actor_bridge"
GENRE_BRIDGE = "silver.film_genre_bridge"
RELEASE_FACT = "silver.film_release_fact"
STAR_TABLES = (
    DATE_DIM,
    FILM_DIM,
    ACTOR_DIM,
    GENRE_DIM,
    ACTOR_BRIDGE,
    GENRE_BRIDGE,
    RELEASE_FACT,
)
CREDIT_HISTORY = "silver.credit_history_bridge"
ACTOR_REGISTRY = "silver.actor_key_registry"

QUALITY_LOG = "main.quality_log"
RUN_LOG = "main.run_log"

# Tables written only by streaming jobs.
LANDING_ENTRIES = "landing.page_releases"
LANDING_DISTINCT = "landing.distinct_releases"
STREAMED_SNAPSHOTS = "landing.streamed_snapshots"
LISTED_DATES = "landing.listed_release_dates"
LATE_ROWS = "quarantine.late_rows"
OUTDATED_SNAPSHOTS = "quarantine.outdated_snapshots"
OUTDATED_DATES = "quarantine.outdated_release_dates"
LATEST_LISTINGS = "silver.latest_listings"
STARTING_DATES = "silver.starting_release_dates"
RESCHEDULE_ALERTS = "silver.reschedule_alerts"
WEEKLY_CHECK_COUNTS = "main.weekly_check_counts"
JOB_RUNS = "main.job_runs"

# Maps each dimension to the input table of surrogate keys assigned by a previous warehouse.
KEY_TABLES = {FILM_DIM: "film_keys", ACTOR_DIM: "actor_keys", GENRE_DIM: "genre_keys"}
