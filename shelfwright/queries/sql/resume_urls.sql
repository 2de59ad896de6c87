SELECT url, min(url_id) AS url_id, arg_min(process_no, url_id) AS process_no
FROM search_urls
WHERE NOT contains(url, 'search_error') AND NOT contains(url, '/search_detail')
    AND url NOT IN (SELECT entry FROM checkpoint_read WHERE list_kind = 'done_urls')
GROUP BY url
