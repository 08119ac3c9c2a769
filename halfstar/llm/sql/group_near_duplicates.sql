WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({{ascii_lower_text}}, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n, other.n
    HAVING 100 * count(*) >= 80 * (one.n + other.n - count(*))),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other_id
    FROM reached JOIN links ON links.doc_id = reached.other_id)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other_id) AS component_id
FROM reached GROUP BY doc_id
