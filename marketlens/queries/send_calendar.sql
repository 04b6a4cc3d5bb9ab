-- Sends per campaign with their first and last date and the number of resends.
SELECT campaign_id,
       min(send_date) AS first_send,
       max(send_date) AS last_send,
       count(*) AS sends
FROM sends
GROUP BY campaign_id
