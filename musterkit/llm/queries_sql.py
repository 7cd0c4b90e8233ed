"""DuckDB reference SQL for the corpus queries that have an exact expected result."""

CONTAMINATION_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), items AS (
    SELECT row_number() OVER () AS item, id, words, least(len(words), 5) AS width
    FROM (SELECT DISTINCT id, words FROM worded WHERE is_item AND len(words) > 0)
), item_shingles AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n_shingles
    FROM (
        SELECT DISTINCT item, id, unnest(list_transform(
            range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
        )) AS shingle
        FROM items
    )
), doc_shingles AS (
    SELECT DISTINCT id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i:i + width - 1], ' ')
    )) AS shingle
    FROM worded, (SELECT DISTINCT width FROM items)
    WHERE NOT is_item
)
SELECT d.id AS doc_id, i.id AS item_id, n_shingles, count(*) AS n_found,
    count(*) / n_shingles AS containment
FROM item_shingles i JOIN doc_shingles d USING (shingle)
GROUP BY d.id, i.item, i.id, n_shingles
HAVING 4 * count(*) >= 3 * n_shingles
"""

HAMMING_NEIGHBORS_SQL = """
WITH codes AS (
    SELECT vec_id, list_filter(
        range(1, len(embedding) + 1), lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])
    ) AS ones
    FROM embeddings
    WHERE embedding IS NOT NULL
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
        (len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)))::INTEGER AS distance
    FROM codes q, codes c
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id))::INTEGER AS rank,
    neighbor_id, distance
FROM distances
QUALIFY rank <= 10
"""

LINKED_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 4 * count(*) >= 3 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id,
    (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached r WHERE r.doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents d
"""

DOCUMENT_GROUPS_SQL = (
    f"SELECT doc_id, n_shingles, component_id FROM ({LINKED_DOCUMENTS_SQL})"
)

ARCHIVED_RECORDS_SQL = """
WITH digests AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(hex, 5 * (i // 4) + 1, 5))::BIGINT >> (15 - 5 * (i % 4))) % 32
    ]), '') AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM digests
"""
