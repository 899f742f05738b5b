"""DuckDB reference queries for cross-checking the corpus logic that plain SQL can express."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), split AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(
        [array_to_string(words[place:place + 4], ' ')
         FOR place IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), items AS (
    SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), contained AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.size AS containment
    FROM shingles d JOIN items i USING (shingle)
    WHERE NOT d.is_item
    GROUP BY d.id, i.id, i.size
    HAVING 5 * count(*) >= 4 * i.size
), summary AS (
    SELECT doc_id, max(containment) AS best, list(item_id ORDER BY item_id) AS found
    FROM contained GROUP BY doc_id
)
SELECT doc_id, best IS NOT NULL AS contaminated, coalesce(best, 0) AS containment,
       coalesce(found, []) AS item_ids
FROM documents LEFT JOIN summary USING (doc_id)
"""

# Word-level baseline for `lattice_scores`. Requires a `held_out` column in `documents`.
WORD_BASELINE = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0) AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

# Longest rule matching each page's own URL in `url_verdicts`. Requires a `rules` table.
LONGEST_URL_RULE = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, arg_max(r.host || r.path, length(r.host || r.path)) AS rule
FROM parts p LEFT JOIN rules r
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""
