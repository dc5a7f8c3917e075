"""Brute-force DuckDB SQL reference implementations of some reports in ``queries``. Input ids must be unique."""

from __future__ import annotations

import string


def _words(pattern: str) -> str:
    lowercase_sql = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"regexp_extract_all({lowercase_sql}, '{pattern}')"


_ALNUM_WORDS_SQL = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WHITESPACE_WORDS_SQL = _words(r"[^\x20\x09-\x0D]+")

# Connected components, labelled by their smallest node. ``links(node, other)`` must hold each edge in both directions.
_COMPONENTS_CTE = """
reached(node, other) AS (
    SELECT node, node FROM links
    UNION
    SELECT links.node, reached.other FROM links JOIN reached ON links.other = reached.node
    WHERE reached.other < links.node
),
components AS (SELECT node, min(other) AS component_id FROM reached GROUP BY node)
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALNUM_WORDS_SQL} AS words FROM documents),
items AS (SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_ALNUM_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[place:place + 12] FOR place IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM items WHERE len(words) > 0
),
places AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
passages AS (
    SELECT doc_id, place, unnest([ahead[1:size] FOR size IN sizes]) AS passage
    FROM (SELECT *, (SELECT list(DISTINCT len(passage)) FROM windows) AS sizes FROM places)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

SIMILAR_DOCUMENT_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
            AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    )
    QUALIFY place <= greatest(n_words - 3, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS node, b.doc_id AS other
    FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
LEFT JOIN components ON node = doc_id
"""

DUPLICATE_EMBEDDINGS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([number FOR number IN embedding IF isfinite(number)]) = len(embedding)
        AND len([number FOR number IN embedding IF number <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS node, b.vec_id AS other
    FROM usable AS a JOIN usable AS b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(partners, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
    coalesce(component_id = vec_id, true) AS kept
FROM embeddings
LEFT JOIN (SELECT node AS vec_id, count(*) AS partners FROM links GROUP BY node) USING (vec_id)
LEFT JOIN components ON node = vec_id
"""
