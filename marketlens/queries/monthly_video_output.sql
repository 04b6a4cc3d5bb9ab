-- Videos published per channel and month, from the loaded video table.
SELECT channel_id, date_format(video_date, 'yyyy-MM') AS month, count(*) AS videos_published
FROM videos
GROUP BY channel_id, date_format(video_date, 'yyyy-MM')
