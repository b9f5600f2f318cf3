WITH occurrences AS (
    SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           unnest(regexp_extract_all(coalesce(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS raw
    FROM documents
), terms AS (
    SELECT row, lang, source, translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM occurrences
), kept AS (
    SELECT lang, term, count(*) AS n FROM terms GROUP BY ALL HAVING count(DISTINCT row) >= 10
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM terms JOIN kept USING (lang, term) GROUP BY ALL
), groups AS (
    SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), grid AS (
    SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS all_n,
           sum(coalesce(c.n, 0)) OVER (PARTITION BY g.lang, g.source) + 2 * count(*) OVER (PARTITION BY g.lang, g.source) AS size,
           sum(k.n) OVER (PARTITION BY g.lang, g.source) + 2 * count(*) OVER (PARTITION BY g.lang, g.source) AS all_size
    FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n, 1 + CAST(1000000000::HUGEINT * (n + 2) // size AS HUGEINT) AS p,
           1 + CAST(1000000000::HUGEINT * (all_n + 2) // all_size AS HUGEINT) AS q
    FROM grid
), pairs AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) FROM shares x JOIN shares y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
), found AS (
    SELECT * FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 10
