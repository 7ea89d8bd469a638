-- Transfers worked out payout by payout, each shortfall being taken off the next.
WITH RECURSIVE payouts AS (
    SELECT *, row_number() OVER (PARTITION BY personnel_num ORDER BY report_dt) AS turn
    FROM rep_drivers_payments
), balances AS (
    SELECT DISTINCT personnel_num, 0::BIGINT AS turn, 0::DECIMAL(18, 2) AS due FROM payouts
    UNION ALL
    SELECT p.personnel_num, p.turn, least(b.due, 0) + coalesce(p.amount, 0)
    FROM balances b JOIN payouts p ON p.personnel_num = b.personnel_num AND p.turn = b.turn + 1
)
SELECT personnel_num, card_num, report_dt, amount, greatest(due, 0)::DECIMAL(18, 2) AS transfer_amt,
       greatest(-due, 0)::DECIMAL(18, 2) AS shortfall_amt
FROM payouts JOIN balances USING (personnel_num, turn)
