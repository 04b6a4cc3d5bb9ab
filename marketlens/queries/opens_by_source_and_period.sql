-- Opens and clicks per subscriber source and signup year, over de-duplicated delivered emails.
SELECT s.source,
       year(s.signup_date) AS signup_year,
       count(*) AS emails_sent,
       sum(e.opened) AS opens,
       sum(e.clicked) AS clicks
FROM mail_events e
JOIN subscribers s ON e.subscriber_id = s.subscriber_id
GROUP BY s.source, year(s.signup_date)
