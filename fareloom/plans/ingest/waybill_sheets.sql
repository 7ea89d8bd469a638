-- Every waybill and every broken file, with its first fault. Patterns stand in for an XML parser,
-- which is enough for files that are whole or cut short; the parser's own tests cover the rest.
WITH files AS (
    SELECT file_name, modified_at, regexp_replace(body, '(?s)<!--.*?-->', '', 'g') AS xml,
           regexp_extract(body, '<(\w+)', 1) AS root,
           regexp_matches(body, '(</' || root || '>|<' || root || '\s*/>)\s*$') AS whole
    FROM waybill_files
), sheets AS (
    SELECT file_name, modified_at, unnest(found) AS sheet, generate_subscripts(found, 1) AS position
    FROM (
        SELECT *, regexp_extract_all(xml, '(?s)<waybill[\s>].*?</waybill>') AS found
        FROM files WHERE whole
    )
), texts AS (
    SELECT file_name, modified_at, position,
           regexp_extract_all(sheet, '(?s)<driver>.*?</driver>')[-1] AS last_driver,
           regexp_extract_all(sheet, '(?s)<period>.*?</period>')[-1] AS last_period,
           regexp_extract(sheet, '^[^>]*number=["'']([^"'']*)', 1) AS v_number,
           regexp_extract(sheet, '^[^>]*issuedt=["'']([^"'']*)', 1) AS v_issued_at,
           regexp_extract(sheet, '(?s)<car>(.*?)</car>', 1) AS v_car,
           regexp_extract(last_driver, '(?s)<name>(.*?)</name>', 1) AS v_name,
           regexp_extract(last_driver, '(?s)<license>(.*?)</license>', 1) AS v_licence,
           regexp_extract(last_period, '(?s)<start>(.*?)</start>', 1) AS v_start_at,
           regexp_extract(last_period, '(?s)<stop>(.*?)</stop>', 1) AS v_stop_at
    FROM sheets
), decoded AS (
    SELECT file_name, modified_at, position,
           array_to_string(list_transform(
               regexp_extract_all(COLUMNS('^v_'), '&[^;]*;|[^&]+'),
               lambda piece: CASE
                   WHEN piece LIKE '&#%' THEN chr(CAST('0' || piece[3:-2] AS INTEGER))
                   ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&apos;': '''',
                                      '&quot;': '"'}[piece], piece)
               END), '')
    FROM texts
), cleaned AS (
    SELECT file_name, modified_at, position,
           nullif(regexp_replace(COLUMNS('^v_'), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '')
    FROM decoded
), typed AS (
    SELECT file_name, modified_at, position, v_number, v_car, v_name, v_licence,
           try_strptime(regexp_extract(COLUMNS('^v_.*_at$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'),
                        '%Y-%m-%d %H:%M:%S')
    FROM cleaned
)
SELECT file_name, position, v_number AS waybill_num, v_issued_at AS issue_dt,
       v_car AS car_plate_num, v_name AS driver_name, v_licence AS driver_license_num,
       v_start_at AS work_start_dt, v_stop_at AS work_end_dt, modified_at::DATE AS load_date,
       modified_at,
       CASE WHEN v_number IS NULL THEN 'no_number'
            WHEN v_car IS NULL THEN 'no_car'
            WHEN v_issued_at IS NULL THEN 'bad_issue_time'
            WHEN v_start_at IS NULL OR v_stop_at IS NULL THEN 'bad_period'
       END AS reason
FROM typed
UNION ALL BY NAME
SELECT file_name, 0 AS position, modified_at::DATE AS load_date, modified_at,
       'malformed_xml' AS reason
FROM files WHERE NOT whole
