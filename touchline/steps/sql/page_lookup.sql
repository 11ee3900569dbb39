-- The captures of each needed address.
SELECT * FROM {{page_urls}} LEFT JOIN {{page_scan}} USING (kind, url)
