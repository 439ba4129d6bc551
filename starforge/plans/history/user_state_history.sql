WITH states AS (
    SELECT user_id, event_type, ts::DATE AS day
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, ts::DATE ORDER BY ts DESC, event_id DESC, event_type DESC NULLS LAST
    ) = 1
),
openings AS (
    FROM states
    WINDOW days AS (PARTITION BY user_id ORDER BY day)
    QUALIFY row_number() OVER days = 1 OR event_type IS DISTINCT FROM lag(event_type) OVER days
)
SELECT user_id, event_type, day AS valid_from_uda, lead(day) OVER days - 1 AS valid_to_uda,
       lead(day) OVER days IS NULL AS is_current_uda
FROM openings
WINDOW days AS (PARTITION BY user_id ORDER BY day)
