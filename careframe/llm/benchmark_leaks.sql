WITH split AS (
    SELECT
        doc_id,
        item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[first : first + 9] AS stretch
    FROM split, unnest(range(1, greatest(len(words) - 8, 2))) AS places(first)
    WHERE doc_id IS NULL AND len(words) > 0
),
stretches AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - size + 2)) AS first,
        unnest(
            list_transform(range(1, len(words) - size + 2), lambda i: words[i : i + size - 1])
        ) AS stretch
    FROM split
    JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS word
        FROM stretches
        JOIN windows USING (stretch)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM split
LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
