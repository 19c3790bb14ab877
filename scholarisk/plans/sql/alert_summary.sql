-- uses: _rule_scored_master, parent_contacts
SELECT count(*) AS alerts, count(*) FILTER (WHERE p.deliverable) AS deliverable,
       count(*) - count(*) FILTER (WHERE p.deliverable) AS undeliverable
FROM _rule_scored_master r LEFT JOIN parent_contacts p ON p.roll_no = r.roll_no
WHERE r.risk_tier IN ('Medium', 'High')
