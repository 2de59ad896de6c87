SELECT * FROM (
    SELECT maker, position, (position >= count(*) OVER () // 2)::INTEGER AS worker
    FROM maker_list_build
)
WHERE maker NOT IN (SELECT entry FROM checkpoint_read WHERE list_kind = 'done_makers')
