-- Review status per plan: the latest approve or reject decides.
WITH decisions AS (
    SELECT event_id, plan_id, action, CAST(ts AS TIMESTAMPTZ) AS t
    FROM audit_log
    WHERE actor = 'reviewer'
      AND action IN ('approve', 'modify', 'regenerate_section', 'save_draft', 'reject',
                     'acknowledge', 'share', 'schedule_reminder')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY plan_id, ts, action) = 1
),
final AS (
    SELECT plan_id, action, t FROM decisions WHERE action IN ('approve', 'reject')
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY t DESC, event_id DESC) = 1
),
counts AS (SELECT plan_id, count(*) AS decisions FROM decisions GROUP BY plan_id)
SELECT p.plan_id,
       CASE f.action WHEN 'approve' THEN 'approved' WHEN 'reject' THEN 'rejected' ELSE 'draft' END AS status,
       f.t AS decided_at,
       coalesce(c.decisions, 0) AS decisions
FROM (SELECT DISTINCT plan_id FROM audit_log) p
LEFT JOIN final f USING (plan_id)
LEFT JOIN counts c USING (plan_id)
