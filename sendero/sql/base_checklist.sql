-- Ordered personal and activity-specific kit keys per activity.
WITH k AS (SELECT DISTINCT activity_type, section, pos, key FROM kit_items)
SELECT activity_type,
       coalesce(list(key ORDER BY pos) FILTER (WHERE section = 'personal'), []) AS personal,
       coalesce(list(key ORDER BY pos) FILTER (WHERE section = 'activity_specific'), []) AS activity_specific
FROM k GROUP BY activity_type
