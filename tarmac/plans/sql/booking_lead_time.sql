-- Days from issue to flight per validating carrier and issue month, counted in booking windows.
WITH {deliveries}, {coupons},
x AS (
    SELECT c.validating_carrier AS carrier, strftime(c.date_of_issue, '%Y-%m') AS issue_month,
           date_diff('day', c.date_of_issue,
                     CASE WHEN regexp_full_match(substr(d.value, 352, 8), '[0-9]{8}')
                          THEN CAST(TRY_STRPTIME(substr(d.value, 352, 8), '%Y%m%d') AS DATE) END) AS lead
    FROM coupons c JOIN details d USING (source, line_number)
)
SELECT carrier, issue_month, count(*) AS coupons, count(lead) AS dated_coupons,
       count(*) FILTER (WHERE lead < 0) AS flown_before_issue,
       count(*) FILTER (WHERE lead BETWEEN 0 AND 7) AS within_7_days,
       count(*) FILTER (WHERE lead BETWEEN 8 AND 30) AS within_30_days,
       count(*) FILTER (WHERE lead BETWEEN 31 AND 90) AS within_90_days,
       count(*) FILTER (WHERE lead > 90) AS beyond_90_days,
       min(lead) AS min_lead_days, max(lead) AS max_lead_days, avg(lead) AS mean_lead_days
FROM x GROUP BY carrier, issue_month
