-- Every pair of documents that shares a shingle of four words, and the closure of the links.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingled AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 3, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1:i + 4], ' ')
    )) AS shingles
    FROM worded
), posting AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled
), link AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM posting AS a
    JOIN posting AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, link.other_id FROM reach JOIN link ON link.doc_id = reach.reached
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = shingled.doc_id) AS component_id,
       (SELECT count(*) FROM link WHERE link.doc_id = shingled.doc_id) AS n_links
FROM shingled
