-- Distinct non-null publisher ids with their row counts.
SELECT id AS publisher_id, count(*) AS rows FROM master_publisher WHERE id IS NOT NULL GROUP BY id
