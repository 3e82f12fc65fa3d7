-- uses: aircraft_changes
WITH changed AS (SELECT DISTINCT icao24 FROM aircraft_changes WHERE change_kind NOT IN ('absent', 'unchanged')),
carried AS (SELECT *, is_current AND icao24 IN (SELECT icao24 FROM changed) AS closes FROM stored_versions)
SELECT icao24, callsign, origin_country, airline_code, valid_from,
       CASE WHEN closes THEN '2024-02-01 12:00:00' ELSE strftime(valid_to, '%Y-%m-%d %H:%M:%S') END AS valid_to,
       is_current AND NOT closes AS is_current,
       false AS is_new
FROM carried
UNION ALL
SELECT icao24, callsign, origin_country, airline_code, TIMESTAMP '2024-02-01 12:00:00', '9999-12-31 23:59:59', true, true
FROM latest_attributes JOIN changed USING (icao24)
