-- track_column_sums
WITH m0 AS (SELECT DISTINCT ON (cohort_id, track) * FROM track_results),
m AS (
  SELECT cohort_id, lower(trim(track)) AS track, sum(applicants) AS applicants, sum(passed) AS passed
  FROM m0 WHERE track IS NOT NULL GROUP BY 1, 2
),
tm AS (SELECT cohort_id, track, CAST(applicants AS BIGINT) AS applicants, CAST(passed AS BIGINT) AS passed, CAST(applicants - passed AS BIGINT) AS failed FROM m)
SELECT track, count(*) AS cohorts, CAST(coalesce(sum(applicants), 0) AS BIGINT) AS applicants, CAST(coalesce(sum(passed), 0) AS BIGINT) AS passed, CAST(coalesce(sum(failed), 0) AS BIGINT) AS failed FROM tm GROUP BY 1
