-- Orders by load day.
SELECT *, dt::DATE AS load_date FROM trimmed_orders WHERE dt IS NOT NULL
