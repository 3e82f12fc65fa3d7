-- uses: append_facts
SELECT date_trunc('hour', ingestion_ts) AS ingestion_hour,
       count(*) AS staged,
       count(*) - count(DISTINCT seq) AS replayed,
       count(DISTINCT seq) FILTER (NOT is_fact) AS superseded,
       count(DISTINCT seq) FILTER (is_fact AND NOT is_appended) AS already_stored,
       count(DISTINCT seq) FILTER (is_appended) AS appended
FROM (
    SELECT seq, ingestion_ts, seq IN (SELECT seq FROM facts) AS is_fact,
           seq IN (SELECT seq FROM append_facts WHERE is_new) AS is_appended
    FROM enriched_reports
)
GROUP BY 1
