-- uses: facts
SELECT icao24, callsign, origin_country, airline_code
FROM facts
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY ingestion_ts DESC NULLS LAST, seq DESC) = 1
