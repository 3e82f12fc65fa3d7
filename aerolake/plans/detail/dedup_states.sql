-- uses: facts
SELECT * EXCLUDE (airline_code, region, event_time, event_hour, event_date) FROM facts
