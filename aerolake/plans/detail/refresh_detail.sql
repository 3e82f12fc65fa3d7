-- uses: append_facts, scd2_merge
WITH f AS (
    SELECT icao24, count(*) AS fact_rows, count(*) FILTER (is_new) AS facts_added, count(DISTINCT region) AS regions
    FROM append_facts GROUP BY icao24
), d AS (
    SELECT *, count(*) OVER aircraft AS versions, count(*) FILTER (is_current) OVER aircraft AS open_versions
    FROM scd2_merge
    WINDOW aircraft AS (PARTITION BY icao24)
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY is_new DESC, valid_from DESC) = 1
)
SELECT icao24, coalesce(fact_rows, 0) AS fact_rows, coalesce(facts_added, 0) AS facts_added,
       coalesce(regions, 0) AS regions, coalesce(versions, 0) AS versions, coalesce(open_versions, 0) AS open_versions,
       callsign, origin_country, airline_code, valid_from
FROM f FULL JOIN d USING (icao24)
