WITH docs AS (
    SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS (
    SELECT d, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
langs AS (
    SELECT lang, term, count(*) AS m FROM uses GROUP BY ALL HAVING count(DISTINCT d) >= 10),
sizes AS (SELECT lang, count(*) AS v, sum(m) AS lang_total FROM langs GROUP BY lang),
-- Every source with every kept term of its language.
grid AS (
    SELECT g.lang, g.source, l.term, l.m, count(u.d) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) g JOIN langs l USING (lang)
    LEFT JOIN uses u ON u.lang = g.lang AND u.source = g.source AND u.term = l.term
    GROUP BY ALL),
shares AS (
    SELECT lang, source, term, n,
           1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source) + 2 * v)::HUGEINT AS p,
           1 + (1000000000::HUGEINT * (m + 2)) // (lang_total + 2 * v)::HUGEINT AS q
    FROM grid JOIN sizes USING (lang)),
pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) a
    JOIN (SELECT DISTINCT lang, source FROM docs) b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (
        SELECT x.lang, x.source, y.source AS other, sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)) AS value
        FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term GROUP BY ALL) s
      ON s.lang = a.lang AND s.source = a.source AND s.other = b.source),
results AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)))::INT AS rank
FROM results
QUALIFY part = 'pair' OR rank <= 10
