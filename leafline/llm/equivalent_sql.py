"""Brute-force DuckDB SQL reference implementations of the corpus queries, used by the tests."""

# Connected components over bidirectional ``links``: compute the transitive closure, then label each
# linked node with the smallest node reachable from it.
_COMPONENTS_SQL = """
reached(node, other) AS (
    SELECT node, node FROM links
    UNION
    SELECT links.node, reached.other FROM links JOIN reached ON reached.node = links.other
),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY node)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
),
resolved AS (
    SELECT
        *,
        CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
        END AS refers_to
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type,
    refers_to
FROM resolved
"""

EMBEDDING_CLASSES_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda part: isfinite(part))) = len(embedding)
        AND len(list_filter(embedding, lambda part: part != 0)) > 0
),
links AS (
    SELECT one.vec_id AS node, two.vec_id AS other
    FROM usable AS one JOIN usable AS two ON one.vec_id != two.vec_id
    WHERE list_cosine_similarity(one.vector, two.vector) >= 0.9
),
degrees AS (SELECT node, count(*) AS n_links FROM links GROUP BY node),
{_COMPONENTS_SQL}
SELECT
    vec_id,
    coalesce(n_links, 0) AS n_links,
    coalesce(component, vec_id) AS component_id,
    component_id = vec_id AS kept
FROM embeddings LEFT JOIN (degrees JOIN components USING (node)) ON node = vec_id
"""

NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
        ) AS shingle
    FROM placed
    QUALIFY place = 0 OR place + 5 <= n_words
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id AS node, two.doc_id AS other
    FROM sized AS one JOIN sized AS two USING (shingle)
    GROUP BY one.doc_id, two.doc_id, one.size, two.size
    HAVING 100 * count(*) >= 75 * (one.size + two.size - count(*))
),
{_COMPONENTS_SQL}
SELECT
    doc_id,
    coalesce(size, 0) AS n_shingles,
    coalesce(component, doc_id) AS component_id,
    component_id = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON node = doc_id
"""
