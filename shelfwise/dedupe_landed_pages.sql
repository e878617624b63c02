-- Each landed page once, with the length of its HTML in characters.
SELECT DISTINCT page_id, page_kind, url, run_id, fetched_at, landed_at, row_no, profile_id, channel,
       CAST(length(html) AS INTEGER) AS html_length
FROM web_pages
