-- Query traffic per UTC hour of issue; a line logged again counts once, with its earliest arrival.
WITH d AS (SELECT q_id, conds, issued_at, min(logged_at) AS logged_at FROM query_log GROUP BY q_id, conds, issued_at)
SELECT make_timestamp(CAST(floor(epoch_us(issued_at) / 3600000000) AS BIGINT) * 3600000000) AS hour_start,
       count(*) AS lines, count(DISTINCT q_id) AS queries,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(issued_at) > 3600000000) AS late
FROM d GROUP BY 1
