-- uses: clean_fee_bills
SELECT roll_no, total_fee, paid_fee, last_date, payment_date,
       CASE WHEN total_fee > 0 THEN paid_fee / total_fee ELSE 1.0 END AS fee_paid_ratio,
       CAST(CASE WHEN payment_date IS NOT NULL AND last_date IS NOT NULL AND payment_date > last_date
                 THEN date_diff('day', last_date, payment_date)
                 WHEN last_date IS NOT NULL AND paid_fee < total_fee
                 THEN greatest(0, date_diff('day', last_date, DATE '2025-04-01'))
                 ELSE 0 END AS INTEGER) AS payment_delay_days
FROM (SELECT roll_no, sum(total_fee) AS total_fee, sum(paid_fee) AS paid_fee,
             max(last_date) AS last_date, max(payment_date) AS payment_date
      FROM clean_fee_bills GROUP BY roll_no) l
