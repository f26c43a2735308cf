-- Runtime against relation size: 1000 x the digits of the first 'R_<digits>k' in the path.
SELECT method, dataset, threshold,
       CASE WHEN regexp_matches(dataset, 'R_[0-9]+k') THEN CAST(regexp_extract(dataset, 'R_([0-9]+)k', 1) AS BIGINT) * 1000 END AS rows,
       t_total
FROM run_log
