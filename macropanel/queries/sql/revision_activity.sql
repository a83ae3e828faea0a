SELECT published_at::DATE AS published_day, continent, count(*) AS revisions,
       count(*) FILTER (value IS NULL) AS withdrawals,
       count(*) FILTER (received_at > published_at + INTERVAL 24 HOUR) AS late_revisions,
       max(epoch_us(received_at) - epoch_us(published_at)) / 1e6 AS max_delay_seconds
FROM clean_revisions
GROUP BY published_day, continent
