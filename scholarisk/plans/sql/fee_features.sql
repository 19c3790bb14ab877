-- uses: clean_fee_bills
SELECT bill_no, roll_no,
       CASE WHEN total_fee <> 0 THEN paid_fee / total_fee END AS fee_paid_ratio,
       total_fee - paid_fee AS fee_balance,
       CASE WHEN total_fee <> 0 THEN (total_fee - paid_fee) / total_fee END AS fee_balance_ratio,
       CAST(date_diff('day', last_date, payment_date) AS INTEGER) AS payment_delay_days,
       CASE WHEN date_diff('day', last_date, payment_date) <= 0 THEN 1 ELSE 0 END AS payment_on_time,
       CASE WHEN date_diff('day', last_date, payment_date) > 0 THEN 1 ELSE 0 END AS payment_delayed,
       CASE WHEN date_diff('day', last_date, payment_date) > 30 THEN 1 ELSE 0 END AS severely_delayed
FROM clean_fee_bills
