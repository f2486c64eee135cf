"""Naive DuckDB SQL reference implementations of the corpus queries, intended for small tables."""

_LOWER_TEMPLATE = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_TOKENS = rf"regexp_extract_all({_LOWER_TEMPLATE.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WHITESPACE_SPLIT_TOKENS = (
    rf"regexp_extract_all({_LOWER_TEMPLATE.format('text')}, '[^\x20\x09-\x0D]+')"
)
# Bitwise CRC-32 of doc_id as a decimal string; 3988292384 is the reversed polynomial.
_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[ascii(digit)::BIGINT >> place & 1 FOR place IN range(8)] FOR digit IN split(doc_id::VARCHAR, '')]),
    lambda crc, next: xor(crc >> 1, xor(crc & 1, next) * 3988292384), 4294967295))"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS passage
    FROM items WHERE size > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM windows)
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

# The language model score columns that can be computed without the model.
WORD_FREQUENCY_SCORES = f"""
WITH folded AS (SELECT doc_id, text, {_ID_CRC32} % 5 = 1 AS held_out FROM documents),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_SPLIT_TOKENS}, ' ')) AS token FROM folded),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5)::DOUBLE / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SPLIT_TOKENS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM texts
), postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, coalesce(partners, 0) AS n_links
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS partners FROM links WHERE partner <> doc_id GROUP BY doc_id) USING (doc_id)
"""

URL_VERDICTS = f"""
WITH rules(verdict, site, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id, {_LOWER_TEMPLATE.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule,
       coalesce(
           arg_max(verdict, length(site || prefix)),
           if(regexp_matches(host, '(^|[.-])(ads|adult|bets|betting|casino|pills|poker|porn|spam|xxx)[.-]'),
              'block', 'allow')
       ) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""
