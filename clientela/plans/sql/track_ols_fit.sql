-- track_ols_fit
WITH m0 AS (SELECT DISTINCT ON (cohort_id, track) * FROM track_results),
m AS (
  SELECT cohort_id, lower(trim(track)) AS track, sum(applicants) AS applicants, sum(passed) AS passed
  FROM m0 WHERE track IS NOT NULL GROUP BY 1, 2
),
tm AS (SELECT cohort_id, track, CAST(applicants AS BIGINT) AS applicants, CAST(passed AS BIGINT) AS passed, CAST(applicants - passed AS BIGINT) AS failed FROM m),
fit AS (
  SELECT track, count(*) AS points, regr_slope(passed, applicants) AS slope, regr_intercept(passed, applicants) AS intercept, var_pop(applicants) AS vx
  FROM tm WHERE applicants IS NOT NULL AND passed IS NOT NULL GROUP BY track
  UNION ALL
  SELECT 'all', count(*), regr_slope(passed, applicants), regr_intercept(passed, applicants), var_pop(applicants)
  FROM tm WHERE applicants IS NOT NULL AND passed IS NOT NULL
)
SELECT track, points, CASE WHEN points >= 2 AND vx > 0 THEN slope END AS slope, CASE WHEN points >= 2 AND vx > 0 THEN intercept END AS intercept FROM fit
