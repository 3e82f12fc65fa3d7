-- uses: stored_versions
SELECT f.seq, f.icao24, f.ingestion_ts, v.valid_from, v.callsign AS version_callsign, v.origin_country
FROM (SELECT seq, icao24, make_timestamp(epoch_us(ingestion_ts)) AS ingestion_ts FROM stored_facts) f
LEFT JOIN stored_versions v ON v.icao24 = f.icao24 AND v.valid_from <= f.ingestion_ts AND f.ingestion_ts < v.valid_to
QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY v.valid_from DESC) = 1
