-- uses: _milestones
SELECT order_id, created_at, created_at + INTERVAL 72 HOUR AS deadline,
       least(picked_up_at, completed_at) AS moved_at
FROM _milestones
WHERE deadline < (SELECT max(changed_at) FROM status_changes)
  AND (moved_at IS NULL OR moved_at > deadline)
