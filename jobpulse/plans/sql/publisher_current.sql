-- One row per publisher id: the newest created_at, its row's name and status, and the row count.
WITH r AS (
  SELECT id, timezone('UTC', created_at) AS created_at, publisher_name, status,
         row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id) AS versions
  FROM master_publisher WHERE id IS NOT NULL
)
SELECT id AS publisher_id, created_at, publisher_name, status, versions FROM r WHERE rn = 1
