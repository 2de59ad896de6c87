SELECT l.maker, count(DISTINCT l.part_no) AS listed, count(DISTINCT r.part_no) AS collected,
    collected / listed AS coverage
FROM site_listings l LEFT JOIN raw_records r ON r.maker = l.maker AND r.part_no = l.part_no
WHERE NOT coalesce(discontinued, false) AND l.maker IS NOT NULL AND l.part_no <> ''
GROUP BY l.maker
