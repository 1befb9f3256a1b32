-- uses: manifest
SELECT crawl_id, target_path, l.href AS lost_href, m.href AS kept_href, count(*) AS n_listings
FROM listings l JOIN manifest m USING (crawl_id, target_path)
WHERE l.href <> m.href
GROUP BY ALL
