WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, words, unnest(range(1, len(words) + 1)) AS start FROM texts
), windows AS (
    SELECT id AS item_id,
           least(len(words), 10) AS width,
           array_to_string(words[start:start + 9], ' ') AS phrase
    FROM places
    WHERE is_item AND (start = 1 OR start + 9 <= len(words))
), probes AS (
    SELECT id, start, width, array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM places JOIN (SELECT DISTINCT width FROM windows) AS widths
        ON start + width - 1 <= len(words)
    WHERE NOT is_item
), found AS (
    SELECT id,
           count(DISTINCT word) AS n_hit,
           count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))), ',') AS items
    FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word
          FROM probes JOIN windows USING (phrase, width))
    GROUP BY id
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
