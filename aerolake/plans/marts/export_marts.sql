-- uses: refresh_marts
SELECT table_name, row_count, row_count AS rows_sent, updated_at FROM refresh_marts
