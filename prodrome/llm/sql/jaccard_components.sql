-- Every pair of documents that share a shingle, then the smallest id that each can reach.
WITH RECURSIVE split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT row_no, doc_id, list_distinct(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM split
), postings AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.row_no, other.row_no AS partner
    FROM postings one JOIN postings other ON one.shingle = other.shingle AND one.row_no <> other.row_no
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT partner, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_no = sets.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE links.row_no = sets.row_no) AS n_links
FROM sets
