WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, false AS is_item FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text, true FROM benchmark),
split AS (
    SELECT doc_id, item_id, is_item, regexp_extract_all(
        {{ascii_lower_text}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS phrase
    FROM split WHERE is_item AND len(words) > 0),
occurrences AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
    WHERE NOT is_item),
hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
    FROM occurrences JOIN windows USING (phrase)),
leaks AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, leaks.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN leaks USING (doc_id) WHERE NOT is_item
