WITH RECURSIVE shingled AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
                                  FOR i IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]) AS shingles
    FROM {{llm/document_words}}),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM shingled
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM shingled JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
