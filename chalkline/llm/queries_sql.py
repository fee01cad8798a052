"""DuckDB equivalents of the corpus jobs, or the parts of them that can be expressed in SQL."""

URL_VERDICTS_SQL = """
WITH rules (verdict, domain, start) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
         ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
  SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
         translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM pages
)
SELECT page_id, host, path, domain || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || start) DESC) = 1
"""

NAMED_LICENSES_SQL = r"""
WITH split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM documents
), places AS (
  SELECT doc_id, place, CASE
    WHEN words[place + 1 : place + 2] = ['mit', 'license'] THEN 'mit'
    WHEN words[place + 1 : place + 2] = ['apache', 'license'] THEN 'apache'
    WHEN words[place + 1 : place + 3] = ['general', 'public', 'license'] THEN 'gpl' END AS label
  FROM (SELECT *, unnest(range(len(words))) AS place FROM split)
), named AS (
  SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
         string_agg(DISTINCT label, ',' ORDER BY label) AS labels
  FROM places WHERE label IS NOT NULL GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM split LEFT JOIN named USING (doc_id)
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
  FROM documents
), places AS (
  SELECT lang, words[place : place + 4] AS ahead
  FROM (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM pieces)
), counts AS MATERIALIZED (
  SELECT lang, ahead[1 : size] AS words, count(*) AS f
  FROM (SELECT *, unnest(range(1, len(ahead) + 1)) AS size FROM places)
  GROUP BY ALL HAVING f >= 100
), covers AS (
  SELECT lang, words[first : last] AS words, max(f) AS f
  FROM counts, range(1, 5) firsts(first), range(2, 6) lasts(last)
  WHERE first < last AND last <= len(words) AND last - first + 1 < len(words) GROUP BY ALL
), cuts AS (
  SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN covers USING (lang, words, f)
), scored AS (
  SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.f AS a, head.f AS l,
         tail.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
  FROM cuts JOIN (SELECT lang, count(*) AS n FROM places GROUP BY ALL) USING (lang)
  JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[1 : k]
  JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1 :]
  QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
