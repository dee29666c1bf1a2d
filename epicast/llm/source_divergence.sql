-- Differences between the sources of every language over the terms of at least 30 documents.
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents
),
found AS (
  SELECT doc, lang, source,
    unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM docs
),
kept AS (SELECT lang, term, count(*) AS uses FROM found GROUP BY lang, term HAVING count(DISTINCT doc) >= 30),
langs AS (
  SELECT lang, count(kept.term) AS v, coalesce(sum(kept.uses), 0)::HUGEINT AS n
  FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN kept USING (lang) GROUP BY lang
),
uses AS (SELECT lang, source, term, count(*) AS uses FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (
  SELECT g.lang, g.source, coalesce(sum(u.uses), 0)::HUGEINT AS n
  FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN uses u ON g.lang = u.lang AND g.source = u.source GROUP BY ALL
),
chances AS (
  SELECT s.lang, s.source, k.term, coalesce(u.uses, 0) AS uses,
    1 + (1000000000 * (coalesce(u.uses, 0) + 5)::HUGEINT) // (s.n + 5 * l.v) AS p,
    1 + (1000000000 * (k.uses + 5)::HUGEINT) // (l.n + 5 * l.v) AS q
  FROM sources s JOIN langs l USING (lang) JOIN kept k USING (lang)
  LEFT JOIN uses u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term
),
sums AS (
  SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
  FROM chances a JOIN chances b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL
),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, p - q FROM chances WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
  row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
