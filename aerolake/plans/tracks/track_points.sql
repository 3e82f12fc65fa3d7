-- uses: facts
SELECT * FROM facts WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
