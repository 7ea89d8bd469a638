-- The defects of each phone's inherited history.
WITH chained AS (
    SELECT *, lead(start_dt) OVER history AS next_start, lead(card_num) OVER history AS next_card
    FROM (SELECT *, count(*) AS copies FROM trimmed_inherited_clients GROUP BY ALL)
    WINDOW history AS (PARTITION BY phone_num ORDER BY start_dt, end_dt, card_num, deleted_flag)
)
SELECT phone_num, (sum(copies) - count(*))::BIGINT AS repeated_cnt,
       count(*) FILTER (end_dt IS NULL) AS open_cnt,
       count(*) FILTER (end_dt < start_dt) AS backward_cnt,
       count(*) FILTER (end_dt + INTERVAL 1 SECOND < next_start) AS gap_cnt,
       count(next_start) FILTER (end_dt IS NULL OR end_dt >= next_start) AS overlap_cnt,
       count(next_start) FILTER (card_num IS NOT DISTINCT FROM next_card) AS same_card_cnt
FROM chained
GROUP BY phone_num
HAVING open_cnt != 1 OR repeated_cnt + backward_cnt + gap_cnt + overlap_cnt + same_card_cnt > 0
