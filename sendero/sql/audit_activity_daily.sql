-- Events, plans and pending events per UTC day, chain and action.
WITH one AS (
    SELECT * FROM audit_log
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY hash IS NULL, hash) = 1
)
SELECT CAST(timezone('UTC', CAST(ts AS TIMESTAMPTZ)) AS DATE) AS day, chain_id, action,
       count(*) AS events, count(DISTINCT plan_id) AS plans, count(*) FILTER (WHERE hash IS NULL) AS pending
FROM one
GROUP BY ALL
