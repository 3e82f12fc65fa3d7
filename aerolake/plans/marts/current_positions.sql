-- uses: recent_facts
SELECT * FROM recent_facts QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC NULLS LAST) = 1
