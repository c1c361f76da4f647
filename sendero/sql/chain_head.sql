-- Head of each audit chain: the hashed row with the latest instant (ties: greatest event id).
WITH heads AS (
    SELECT chain_id, event_id, CAST(ts AS TIMESTAMPTZ) AS t, hash
    FROM audit_log WHERE hash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY chain_id ORDER BY CAST(ts AS TIMESTAMPTZ) DESC, event_id DESC) = 1
)
SELECT c.chain_id, h.event_id AS head_event_id, h.t AS head_ts, coalesce(h.hash, '') AS head_hash
FROM (SELECT DISTINCT chain_id FROM audit_log) c LEFT JOIN heads h USING (chain_id)
