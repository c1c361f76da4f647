-- Every review decision with the plan's status right after it.
WITH decisions AS (
    SELECT event_id, plan_id, action, CAST(ts AS TIMESTAMPTZ) AS t
    FROM audit_log
    WHERE actor = 'reviewer'
      AND action IN ('approve', 'modify', 'regenerate_section', 'save_draft', 'reject',
                     'acknowledge', 'share', 'schedule_reminder')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY plan_id, ts, action) = 1
)
SELECT plan_id, event_id, t AS ts, action AS decision,
       coalesce(last_value(CASE action WHEN 'approve' THEN 'approved' WHEN 'reject' THEN 'rejected' END IGNORE NULLS)
                OVER (PARTITION BY plan_id ORDER BY t, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                'draft') AS status_after
FROM decisions
