WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT row_id, is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT DISTINCT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), hit_words AS (
    SELECT row_id, item_id, unnest(range(place, place + size)) AS place
    FROM (SELECT row_id, place, size, run[:size] AS run FROM runs, (SELECT DISTINCT len(run) AS size FROM windows)
          WHERE NOT is_item AND len(run) >= size)
    JOIN windows USING (run)
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM hit_words GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
WHERE NOT is_item
