-- uses: snapshot_vectors
SELECT snapshot_id, fetched_at, status,
       len(state_vectors) AS vectors,
       len([v FOR v IN state_vectors IF json_array_length(v) < 17]) AS short_vectors,
       len([v FOR v IN state_vectors IF json_array_length(v) > 17]) AS long_vectors,
       len(list_distinct([json_extract_string(v, 0) FOR v IN state_vectors])) AS aircraft
FROM snapshot_vectors
