"""Brute-force DuckDB reference queries for the three duplicate searches, for use on small tables."""

from __future__ import annotations

# Connected components: label each of ``nodes`` with its smallest reachable id. ``links`` must
# contain each edge in both directions.
_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
"""

SIMILAR_EMBEDDINGS_SQL = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
),
{_COMPONENTS}
SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
FROM components LEFT JOIN links USING (id)
GROUP BY id, component_id
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id AS id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (SELECT id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS MATERIALIZED (
    SELECT DISTINCT id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
    )) AS shingle
    FROM split WHERE len(words) > 0
),
nodes AS MATERIALIZED (
    SELECT id, count(shingle) AS n_shingles FROM lowered LEFT JOIN shingles USING (id) GROUP BY id
),
meetings AS (
    SELECT a.id, b.id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.id, b.id
),
links AS MATERIALIZED (
    SELECT meetings.id, other
    FROM meetings JOIN nodes a ON a.id = meetings.id JOIN nodes b ON b.id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
{_COMPONENTS}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

REPEATED_PASSAGES_SQL = r"""
WITH
texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
places AS (SELECT doc_id, content, unnest(range(1, octet_length(content) + 1)) AS place FROM texts),
bytes AS MATERIALIZED (
    SELECT doc_id, place, hex(content[place:place]) AS digits,
           CASE WHEN place + 399 <= octet_length(content)
                THEN md5_number(content[place:place + 399]) END AS digest
    FROM places
),
repeats AS (SELECT digest FROM bytes GROUP BY digest HAVING count(digest) > 1),
marked AS (
    SELECT doc_id, place, digits, repeats.digest IS NOT NULL AS starts_repeat,
           place - max(CASE WHEN repeats.digest IS NOT NULL THEN place END) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS since_repeat
    FROM bytes LEFT JOIN repeats ON repeats.digest = bytes.digest
),
cut AS (
    SELECT doc_id,
           count(*) FILTER (starts_repeat OR since_repeat < 400) AS n_removed,
           count(*) FILTER (starts_repeat AND (since_repeat <= 400) IS NOT TRUE) AS n_spans,
           string_agg(digits, '' ORDER BY place)
               FILTER ((starts_repeat OR since_repeat < 400) IS NOT TRUE) AS kept
    FROM marked GROUP BY doc_id
),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
passages AS MATERIALIZED (
    SELECT doc_id, place, md5_number(array_to_string(words[place:place + 50], ' ')) AS digest
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 49)) AS place FROM split)
),
copied AS (
    SELECT doc_id, place - lag(place) OVER (PARTITION BY doc_id ORDER BY place) AS step
    FROM passages WHERE digest IN (SELECT digest FROM passages GROUP BY digest HAVING count(*) > 1)
),
counted AS (SELECT doc_id, sum(least(coalesce(step, 51), 51)) AS words FROM copied GROUP BY doc_id)
SELECT doc_id, octet_length(content) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
       coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256,
       coalesce(words, 0)::BIGINT AS n_repeated_words
FROM texts LEFT JOIN cut USING (doc_id) LEFT JOIN counted USING (doc_id)
"""
