-- uses: enriched_reports
SELECT region, airline_code, count(*) AS reports, avg(km) AS mean_km, max(km) AS max_km
FROM (
    SELECT *, pow(sin(radians(latitude) / 2), 2) + cos(radians(latitude)) * pow(sin(radians(longitude) / 2), 2) AS h,
           2 * 6371 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) AS km
    FROM enriched_reports
)
GROUP BY region, airline_code
