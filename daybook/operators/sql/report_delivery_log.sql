SELECT as_of, bundle, seq, min(attempted_at) AS delivered_at, count(*) AS times_sent
FROM report_deliveries
WHERE status = 'sent'
GROUP BY as_of, bundle, seq
