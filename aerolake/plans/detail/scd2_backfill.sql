-- uses: reports_by_first_run
WITH per_run AS (
    SELECT * FROM reports_by_first_run
    QUALIFY row_number() OVER (PARTITION BY icao24, run_at ORDER BY ingestion_ts DESC, seq DESC) = 1
), opened AS (
    SELECT * FROM per_run
    WINDOW w AS (PARTITION BY icao24 ORDER BY run_at)
    QUALIFY row_number() OVER w = 1
         OR callsign IS DISTINCT FROM lag(callsign) OVER w
         OR origin_country IS DISTINCT FROM lag(origin_country) OVER w
)
SELECT icao24, callsign, origin_country, airline_code, run_at AS valid_from,
       coalesce(strftime(lead(run_at) OVER later, '%Y-%m-%d %H:%M:%S'), '9999-12-31 23:59:59') AS valid_to,
       lead(run_at) OVER later IS NULL AS is_current
FROM opened
WINDOW later AS (PARTITION BY icao24 ORDER BY run_at)
