-- Every key in every language: own text, else English, else the key itself.
WITH m AS (SELECT DISTINCT key, lang, template FROM message_texts WHERE template <> ''),
langs AS (SELECT unnest(['en', 'de', 'fr', 'es', 'it', 'pl', 'ro', 'nl', 'pt', 'el']) AS lang),
grid AS (SELECT k.key, l.lang FROM (SELECT DISTINCT key FROM message_texts) k, langs l)
SELECT g.key, g.lang, coalesce(o.template, e.template, g.key) AS text,
       CASE WHEN o.template IS NOT NULL THEN 'own' WHEN e.template IS NOT NULL THEN 'en' ELSE 'key' END AS fallback
FROM grid g
LEFT JOIN m o ON o.key = g.key AND o.lang = g.lang
LEFT JOIN m e ON e.key = g.key AND e.lang = 'en'
