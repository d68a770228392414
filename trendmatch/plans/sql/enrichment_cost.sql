WITH prompts AS (
  SELECT feed_date, batch_start, attempt, max(batch_rows) AS batch_rows FROM keyword_replies GROUP BY ALL),
texts AS (
  SELECT p.feed_date, p.batch_start, p.attempt,
         length(string_agg((f.row_ord - p.batch_start + 1) || ': ' || coalesce(f.short_description, 'nan'), chr(10) ORDER BY f.row_ord)) AS n
  FROM prompts p LEFT JOIN {{load_catalog_feed}} f ON f.row_ord BETWEEN p.batch_start AND p.batch_start + p.batch_rows - 1
  WHERE f.row_ord IS NOT NULL GROUP BY ALL)
SELECT feed_date, count(*) AS prompts, count(*) FILTER (attempt > 1) AS retries, coalesce(sum(n), 0)::BIGINT AS characters_sent
FROM prompts LEFT JOIN texts USING (feed_date, batch_start, attempt) GROUP BY feed_date
