"""DuckDB SQL equivalents of the corpus queries, limited to the columns expressible in SQL."""

URL_VERDICTS_SQL = r"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict,
           CASE WHEN verdict IS NOT NULL THEN NULL
                WHEN contains(host, 'casino') THEN '*casino**'
                WHEN contains(host, 'pills') THEN '*pills**'
                WHEN contains(host, 'porn') THEN '*porn**'
                WHEN contains(path, '/wp-admin/') THEN '**/wp-admin/**'
                WHEN ends_with(path, '/login') THEN '**/login'
                WHEN ends_with(path, '.exe') THEN '*/**.exe' END AS wildcard
    FROM urls LEFT JOIN rules
      ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE WHEN wildcard IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       wildcard
FROM judged
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, data.vec_id,
           list_dot_product(query.vector, data.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS data ON query.vec_id <> data.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""

# Lines of five or more words at edit distance 1 must share their first two or last two words.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents)
), lines AS MATERIALIZED (
    SELECT doc_id, line, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM split
), firsts AS MATERIALIZED (
    SELECT words, min(place) AS place FROM lines GROUP BY words
), ends AS MATERIALIZED (
    SELECT place, words, unnest([words[1:2], words[-2:]]) AS pair FROM firsts WHERE len(words) >= 5
), pairs AS (
    SELECT own.place, list_zip(own.words, other.words) AS forwards,
           list_zip(list_reverse(own.words), list_reverse(other.words)) AS backwards
    FROM ends AS own JOIN ends AS other USING (pair)
    WHERE other.place < own.place AND abs(len(own.words) - len(other.words)) <= 1
), originals AS (
    SELECT place FROM firsts
    EXCEPT
    SELECT place FROM pairs
    WHERE list_position([two[1] IS DISTINCT FROM two[2] FOR two IN forwards], true)
        + list_position([two[1] IS DISTINCT FROM two[2] FOR two IN backwards], true) > len(forwards)
), cut AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT kept) AS n_removed_lines,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (kept), '') AS text
    FROM (SELECT *, len(words) = 0 OR place IN (FROM originals) AS kept FROM lines)
    GROUP BY doc_id
)
SELECT doc_id, cut.text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cut USING (doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own,
                     lead(word, 3) OVER own, lead(word, 4) OVER own) AS shingle
    FROM words
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), shared AS (
    SELECT own.doc_id, other.doc_id AS other_id, count(*) AS common
    FROM shingles AS own JOIN shingles AS other USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT own.doc_id, other_id
    FROM shared JOIN sizes AS own USING (doc_id) JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * common >= 85 * (own.size + other.size - common)
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other_id) AS component_id,
       doc_id = min(other_id) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""
