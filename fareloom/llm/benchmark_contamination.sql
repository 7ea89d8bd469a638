WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS position
    FROM worded
), stretches AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ahead
    FROM words
), windows AS (
    SELECT DISTINCT id AS item_id, ahead AS content, len(ahead) AS width
    FROM stretches WHERE is_item AND len(ahead) = least(n_words, 10)
), hits AS (
    SELECT id, CAST(item_id AS VARCHAR) AS item, unnest(range(position, position + width)) AS hit
    FROM (
        SELECT id, position, width, ahead[1:width] AS content
        FROM stretches, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
    ) JOIN windows USING (width, content)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
