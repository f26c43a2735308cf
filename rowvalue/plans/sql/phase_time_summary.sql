-- Per method over distinct lines: runs, mean phase times, popularity share of the total.
SELECT method, count(*) AS runs, avg(t_read) AS mean_read, avg(t_popularity) AS mean_popularity,
       avg(t_compute) AS mean_compute, avg(t_write) AS mean_write, avg(t_total) AS mean_total,
       sum(t_popularity) / nullif(sum(t_total), 0) AS popularity_share
FROM (SELECT DISTINCT * FROM run_log) GROUP BY method
