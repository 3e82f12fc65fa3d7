-- uses: ground_stays
SELECT airport_iata, count(seconds) AS turnarounds, count(*) - turnarounds AS touch_and_goes,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM (SELECT *, CASE WHEN took_off - landed >= 600 THEN CAST(took_off - landed AS DOUBLE) END AS seconds FROM ground_stays)
GROUP BY airport_iata
