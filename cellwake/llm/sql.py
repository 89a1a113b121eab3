"""DuckDB reference SQL for testing a subset of the corpus queries."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

UNREPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead = 13 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS is_repeat
    FROM windows),
covered AS (
    SELECT *,
        bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM items WHERE width > 0),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, width, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS phrase
    FROM words, (SELECT DISTINCT width FROM item_windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM windows JOIN item_windows USING (width, phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

URL_VERDICTS_SQL = f"""
WITH rules (verdict, rule_host, rule_path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
            unnest(regexp_extract_all(translate(text, {_LOWERCASE_TRANSLATE_ARGS}), '[^.,;:!?\x0A-\x0D]+')) AS piece
        FROM documents)),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS phrase
        FROM pieces, range(1, 5) AS widths (width))
    GROUP BY lang, phrase HAVING f >= 30),
candidates AS (FROM frequent WHERE len(words) > 1),
cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head,
        array_to_string(words[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates)),
scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, rests.f AS r,
        (2000000::HUGEINT * a // (heads.f + rests.f))::BIGINT AS score
    FROM cuts
    JOIN frequent heads ON heads.lang = cuts.lang AND heads.phrase = head
    JOIN frequent rests ON rests.lang = cuts.lang AND rests.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1),
inner_phrases AS (
    SELECT lang, f, array_to_string(words[i:j], ' ') AS phrase
    FROM candidates, range(1, 5) AS firsts (i), range(1, 5) AS lasts (j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
WHERE NOT EXISTS (
    FROM inner_phrases inside
    WHERE inside.lang = scored.lang AND inside.phrase = scored.phrase AND 100 * f >= 80 * a)
QUALIFY rank <= 2000
"""
