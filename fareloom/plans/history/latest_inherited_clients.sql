-- Each phone's latest inherited version.
SELECT *
FROM trimmed_inherited_clients
QUALIFY row_number() OVER (
    PARTITION BY phone_num ORDER BY start_dt DESC, end_dt IS NULL DESC, card_num DESC NULLS LAST
) = 1
