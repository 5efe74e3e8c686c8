-- Every phrase of up to four words is counted directly.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), windows AS (
    SELECT lang, unnest([words[place:place + 3] FOR place IN range(1, len(words) + 1)]) AS ahead
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(len(ahead) + 1)) AS size FROM windows)
    GROUP BY ALL HAVING f >= 30
), held AS (
    SELECT lang, part AS words, max(f) AS longer
    FROM (SELECT *, unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
          FROM counts)
    WHERE len(part) < len(words) GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM counts LEFT JOIN held USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * f
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           whole.f AS n, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    JOIN counts whole ON whole.lang = c.lang AND len(whole.words) = 0
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
