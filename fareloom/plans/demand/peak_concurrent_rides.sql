-- The most rides under way at any beginning within each hour.
WITH driven AS (
    SELECT * FROM ride_event_times WHERE end_dt > begin_dt
), beginnings AS (
    SELECT b.ride_id, b.begin_dt, count(*) AS under_way
    FROM driven b JOIN driven o ON o.begin_dt <= b.begin_dt AND b.begin_dt < o.end_dt
    GROUP BY ALL
)
SELECT date_trunc('hour', begin_dt) AS hour_start, count(*) AS started_cnt,
       max(under_way) AS peak_cnt, first(begin_dt ORDER BY under_way DESC, begin_dt) AS peak_dt
FROM beginnings
GROUP BY ALL
