"""DuckDB SQL reference implementations of selected corpus queries, without sketches or fingerprints."""

BOILERPLATE_FREE_TEXTS = r"""
WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
widespread AS (SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10),
cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(w.bare) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (w.bare IS NULL), '') AS kept_text
    FROM lines LEFT JOIN widespread w ON lines.bare = w.bare GROUP BY doc_id)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines, kept_text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark WHERE size > 0),
tested AS (
    SELECT item_id, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS passage
    FROM items),
trained AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM texts, (SELECT DISTINCT size FROM items)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM trained JOIN tested USING (passage)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item) AS items_hit,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items_hit, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
