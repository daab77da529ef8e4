"""Independent DuckDB reference implementations used to cross-check some of the corpus queries."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
item_places AS (
    SELECT item_id, words, least(len(words), 13) AS n, unnest(range(1, len(words) - least(len(words), 13) + 2)) AS i
    FROM items WHERE len(words) > 0
),
windows AS (SELECT DISTINCT item_id, n, array_to_string(words[i:i + n - 1], ' ') AS phrase FROM item_places),
phrases AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS i,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(i, i + n)) AS place FROM phrases JOIN windows USING (n, phrase)),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)"""

# Template markers add 23 characters per turn, and escaping adds one backslash per embedded control string.
CONVERSATION_DIGESTS_SQL = r"""
WITH plain AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
turns AS (
    SELECT *, row_number() OVER so_far AS place, lead(role) OVER so_far IS NULL OR role = 'assistant' AS ends_example,
        sum(23 + length(role || text) + len(regexp_extract_all(
            role || ' ' || text, '<\\*(\|(turn|text|end)\||/?s)>|\[\\*/?INST\]'))) OVER so_far AS chars
    FROM plain WINDOW so_far AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text ROWS UNBOUNDED PRECEDING)
),
joined AS (
    SELECT conv_id, count(*) AS n_turns, string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS lines,
        coalesce(string_agg(text, '' ORDER BY place) FILTER (role = 'assistant'), '') AS replies,
        sum(chars) FILTER (ends_example) AS chars, count(*) FILTER (ends_example) AS n_examples
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(lines) AS turns_sha256, length(replies) AS loss_chars, sha256(replies) AS loss_sha256,
    chars::BIGINT AS formatted_chars, n_examples
FROM joined"""
