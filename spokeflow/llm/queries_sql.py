"""DuckDB SQL reference implementations of some of the corpus queries. Suitable only for small tables."""

from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = (
    f"translate({_TEXT_SQL}, '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^.,;:!?\x0A-\x0D]+')), {_WORD_PATTERN}) AS words
    FROM documents
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM (
        SELECT unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
               AS phrase, lang, size
        FROM pieces, range(1, 6) AS sizes(size))
    GROUP BY ALL
), totals AS (SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS (SELECT *, f AS a, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 100),
weakest AS (
    SELECT c.lang, c.phrase, a, head.f AS l, rest.f AS r, n,
           CAST(CAST(1000 AS HUGEINT) * a * n // (CAST(head.f AS HUGEINT) * rest.f) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    JOIN totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest w
WHERE NOT EXISTS (
    SELECT 1 FROM candidates longer
    WHERE longer.lang = w.lang AND longer.a >= w.a AND longer.phrase <> w.phrase
      AND contains(' ' || longer.phrase || ' ', ' ' || w.phrase || ' '))
QUALIFY rank <= 2000
"""

JACCARD_CLASSES_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents))
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER five = 5
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

FILTER_ORDERS_SQL = f"""
WITH flagged AS (
    SELECT coalesce(lang, '') AS part, quality, toxic,
           concat(CASE WHEN len(words) < 100 THEN 'A' END,
                  CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
                  CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body) THEN 'C' END,
                  CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
                  CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END) AS fails
    FROM (SELECT *, {_TEXT_SQL} AS body, regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents)
    LEFT JOIN labels USING (doc_id)
), steps AS (
    SELECT *, filter_order[step] AS letter
    FROM (SELECT unnest({["".join(order) for order in permutations("ABCDE")]}) AS filter_order), range(1, 6) AS s(step)
), fates AS (
    SELECT *, contains(fails, letter) AS fails_here, translate(fails, left(filter_order, step - 1), '') <> fails AS gone
    FROM flagged, steps
), counted AS (
    SELECT part, filter_order, CAST(step AS INT) AS step, letter,
           count(*) FILTER (NOT gone AND NOT fails_here) AS kept,
           count(*) FILTER (NOT gone AND fails_here) AS removed,
           count(*) FILTER (gone AND fails_here) AS redundant,
           count(*) FILTER (fails = letter) AS unique_fails,
           count(*) FILTER (NOT gone AND fails_here AND quality = 1) AS good_lost,
           count(*) FILTER (NOT gone AND fails_here AND toxic = 1) AS toxic_lost
    FROM fates GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley FROM counted
"""
