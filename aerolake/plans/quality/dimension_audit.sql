SELECT icao24, count(*) AS versions, count(*) FILTER (is_current) AS open_versions,
       count(*) FILTER (valid_from > earlier.valid_to) AS gap_count,
       count(*) FILTER (valid_from < earlier.valid_to) AS overlap_count,
       count(earlier) FILTER (callsign IS NOT DISTINCT FROM earlier.callsign
                              AND origin_country IS NOT DISTINCT FROM earlier.origin_country) AS redundant_count,
       open_versions = 1 AND gap_count = 0 AND overlap_count = 0 AS sound
FROM (
    SELECT *, lag(struct_pack(valid_to, callsign, origin_country)) OVER (PARTITION BY icao24 ORDER BY valid_from) AS earlier
    FROM aircraft_dim
)
GROUP BY icao24
