-- uses: student_master
SELECT roll_no, 'Fee Paid' AS status, fee_paid_ratio AS ratio FROM student_master
UNION ALL SELECT roll_no, 'Fee Unpaid', 1.0 - fee_paid_ratio FROM student_master
