"""DuckDB reference queries for the near-duplicate jobs, using exact all-pairs comparison."""

_CONNECTED_COMPONENTS_CTE = """
    reached(node, other) AS (
        SELECT node, node FROM nodes
        UNION
        SELECT reached.node, links.b FROM reached JOIN links ON reached.other = links.a
    ),
    components AS (SELECT node, min(other) AS component_id FROM reached GROUP BY node)
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            generate_series(1, greatest(len(words) - 4, 1)),
            lambda place: array_to_string(words[place : place + 4], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0
    ),
    nodes AS (
        SELECT doc_id AS node, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    overlapping AS (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
        FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
    ),
    links AS (
        SELECT a, b
        FROM overlapping JOIN nodes one ON one.node = a JOIN nodes other ON other.node = b
        WHERE 100 * shared >= 85 * (one.n_shingles + other.n_shingles - shared)
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT node AS doc_id, n_shingles, component_id, node = component_id AS kept
    FROM nodes JOIN components USING (node)
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
    WITH RECURSIVE nodes AS (SELECT vec_id AS node FROM embeddings),
    usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links AS (
        SELECT one.vec_id AS a, other.vec_id AS b
        FROM usable one JOIN usable other USING (label)
        WHERE a != b AND list_cosine_similarity(one.vector, other.vector) >= 0.98
    ),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT node AS vec_id, (SELECT count(*) FROM links WHERE a = node) AS n_links,
           component_id, node = component_id AS kept
    FROM components
"""
