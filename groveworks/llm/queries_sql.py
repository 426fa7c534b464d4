"""What the corpus queries return, as far as DuckDB SQL can state it. The tests compare both."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

# The columns of `url_verdicts` that do not depend on reputation.
URL_RULE_MATCHES = f"""
WITH rules(host, path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
        ('com', '/de/')
), parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT *, (
    SELECT arg_max(r.host || r.path, length(r.host || r.path)) FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
) AS rule
FROM parts p
"""

# The columns of `quality_verdicts` that the base policy uses.
BASE_QUALITY = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT row, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT row, place, list(word) OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS five
    FROM words
), repeated AS (
    SELECT row, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY row, five) > 1
), covered AS (
    SELECT row, count(DISTINCT place + ahead) AS n FROM repeated, range(5) t(ahead) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row)
"""

# The columns of `language_model_scores` that come from the unigram baseline. The checksum is
# CRC-32, folded over the bits of the id's digits with its reversed polynomial.
UNIGRAM_SCORES = f"""
WITH lowered AS (
    SELECT doc_id, translate(text, {_LOWERCASE_TRANSLATE_ARGS}) AS text,
        flatten([
            [(ascii(digit) >> bit) & 1 FOR bit IN range(8)]
            FOR digit IN string_split(doc_id::VARCHAR, '')
        ]) AS bits
    FROM documents
), docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, list_append({_WORDS}, ' end') AS tokens,
        coalesce(xor(4294967295, list_reduce(
            bits, lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295
        )) % 10 = 0, false) AS held_out
    FROM lowered
), tokens AS (
    SELECT row, doc_id, held_out, unnest(tokens) AS token FROM docs
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1e0) / (n + 0.1e0 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row, doc_id, held_out, n
"""
