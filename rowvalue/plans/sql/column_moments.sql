-- with: relation_rows
-- Count, mean and sample standard deviation of each feature over distinct rows.
SELECT 'col_1' AS "column", count(col_1) AS "values", avg(col_1) AS mean, CASE WHEN count(col_1) >= 2 THEN stddev_samp(col_1) END AS sd FROM rel
UNION ALL SELECT 'col_2', count(col_2), avg(col_2), CASE WHEN count(col_2) >= 2 THEN stddev_samp(col_2) END FROM rel
UNION ALL SELECT 'col_3', count(col_3), avg(col_3), CASE WHEN count(col_3) >= 2 THEN stddev_samp(col_3) END FROM rel
UNION ALL SELECT 'col_4', count(col_4), avg(col_4), CASE WHEN count(col_4) >= 2 THEN stddev_samp(col_4) END FROM rel
UNION ALL SELECT 'col_5', count(col_5), avg(col_5), CASE WHEN count(col_5) >= 2 THEN stddev_samp(col_5) END FROM rel
UNION ALL SELECT 'col_6', count(col_6), avg(col_6), CASE WHEN count(col_6) >= 2 THEN stddev_samp(col_6) END FROM rel
