-- For each job, the ten others with the most common users.
WITH clicks AS (
  SELECT DISTINCT uid, job_id FROM log_tracking
  WHERE custom_track = 'click' AND uid IS NOT NULL AND job_id IN (SELECT id FROM job)
), users AS (
  SELECT job_id, count(*) AS n FROM clicks GROUP BY job_id
), pairs AS (
  SELECT a.job_id, b.job_id AS related_job_id, count(*) AS shared_users
  FROM clicks a JOIN clicks b ON a.uid = b.uid AND a.job_id <> b.job_id GROUP BY ALL
), rated AS (
  SELECT p.*, shared_users / (u.n + v.n - shared_users) AS overlap
  FROM pairs p JOIN users u ON p.job_id = u.job_id JOIN users v ON p.related_job_id = v.job_id
)
SELECT job_id, related_job_id,
       CAST(row_number() OVER (PARTITION BY job_id ORDER BY shared_users DESC, overlap DESC, related_job_id) AS INTEGER) AS rank,
       shared_users, overlap
FROM rated QUALIFY rank <= 10
