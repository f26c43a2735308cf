-- with: relation_rows
-- Each feature as (x - mean) / sd over distinct rows; a zero or null sd counts as 1.
, st AS (SELECT avg(col_1) m1, coalesce(nullif(stddev_samp(col_1), 0), 1) s1, avg(col_2) m2, coalesce(nullif(stddev_samp(col_2), 0), 1) s2,
                 avg(col_3) m3, coalesce(nullif(stddev_samp(col_3), 0), 1) s3, avg(col_4) m4, coalesce(nullif(stddev_samp(col_4), 0), 1) s4,
                 avg(col_5) m5, coalesce(nullif(stddev_samp(col_5), 0), 1) s5, avg(col_6) m6, coalesce(nullif(stddev_samp(col_6), 0), 1) s6 FROM rel),
    zrel AS (SELECT row_id, (col_1 - m1) / s1 AS col_1, (col_2 - m2) / s2 AS col_2, (col_3 - m3) / s3 AS col_3,
                    (col_4 - m4) / s4 AS col_4, (col_5 - m5) / s5 AS col_5, (col_6 - m6) / s6 AS col_6 FROM rel, st)
SELECT * FROM zrel
