-- uses: facts, low_facts
WITH recent AS (
    SELECT *, max(ingestion_ts) OVER () AS as_of FROM facts QUALIFY ingestion_ts >= as_of - INTERVAL 15 MINUTE
), fast AS (
    SELECT icao24 FROM recent
    WHERE velocity > (SELECT quantile_cont(velocity, 0.95) FROM recent HAVING count(velocity) > 10)
    ORDER BY velocity DESC, icao24, seq
    LIMIT 50
)
SELECT icao24, seq, region,
       icao24 IN (SELECT icao24 FROM recent SEMI JOIN low_facts USING (seq)) AS low_altitude,
       icao24 IN (SELECT icao24 FROM fast) AS unusual_speed,
       as_of
FROM recent
QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY time_position DESC NULLS LAST) = 1
