-- uses: latest_attributes, stored_versions
SELECT coalesce(o.icao24, n.icao24) AS icao24,
       o.valid_from AS old_valid_from,
       CASE WHEN o.icao24 IS NULL THEN 'new'
            WHEN n.icao24 IS NULL THEN 'absent'
            WHEN o.callsign IS DISTINCT FROM n.callsign AND o.origin_country IS DISTINCT FROM n.origin_country THEN 'both'
            WHEN o.callsign IS DISTINCT FROM n.callsign THEN 'callsign'
            WHEN o.origin_country IS DISTINCT FROM n.origin_country THEN 'country'
            ELSE 'unchanged' END AS change_kind,
       o.callsign AS old_callsign, o.origin_country AS old_country,
       n.callsign AS new_callsign, n.origin_country AS new_country
FROM (SELECT * FROM stored_versions WHERE is_current) o
FULL JOIN latest_attributes n ON o.icao24 = n.icao24
