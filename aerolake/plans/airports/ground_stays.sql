-- uses: movements
SELECT icao24, airport_iata, lag(time_position) OVER turns AS landed, time_position AS took_off
FROM movements
WINDOW turns AS (PARTITION BY icao24 ORDER BY time_position, landing DESC)
QUALIFY NOT landing AND lag(landing) OVER turns AND airport_iata = lag(airport_iata) OVER turns
