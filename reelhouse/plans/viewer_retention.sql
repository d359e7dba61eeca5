WITH active AS (
    SELECT DISTINCT userId, date_trunc('month', DATE '1970-01-01' + (floor(timestamp / 86400.0)::INT))::DATE AS month
    FROM ratings
    WHERE timestamp BETWEEN -62135596800 AND 253402300799
), cohorts AS (
    SELECT *, min(month) OVER (PARTITION BY userId) AS cohort FROM active
), sizes AS (
    SELECT cohort, count(DISTINCT userId) AS cohort_users FROM cohorts GROUP BY cohort
)
SELECT cohort, datediff('month', cohort, month)::INT AS months_later, any_value(cohort_users) AS cohort_users,
       count(*) AS active_users, count(*) / any_value(cohort_users) AS share
FROM cohorts JOIN sizes USING (cohort)
GROUP BY cohort, months_later
