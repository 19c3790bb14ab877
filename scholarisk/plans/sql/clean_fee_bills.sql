-- Latest export per bill, missing amounts as 0, ISO or dd/MM/yyyy dates.
SELECT bill_no, roll_no, name, coalesce(total_fee, 0) AS total_fee, coalesce(paid_fee, 0) AS paid_fee,
       CASE WHEN regexp_full_match(regexp_replace(last_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(last_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(last_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(last_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END AS last_date,
       CASE WHEN regexp_full_match(regexp_replace(payment_date, '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(regexp_replace(payment_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(regexp_replace(payment_date, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(regexp_replace(payment_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE) END AS payment_date,
       exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY bill_no ORDER BY exported_at DESC) AS rn FROM fee_bills) b
WHERE rn = 1
