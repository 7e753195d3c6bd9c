-- uses: gridded_events
SELECT
    device_id,
    count(*) AS play_count,
    count(cell) AS located_plays,
    count(DISTINCT cell) AS cells,
    first(cell[1] ORDER BY in_cell DESC, cell) AS home_lat,
    first(cell[2] ORDER BY in_cell DESC, cell) AS home_lon,
    max(in_cell) / nullif(count(cell), 0) AS home_share
FROM (SELECT *, count(cell) OVER (PARTITION BY device_id, cell) AS in_cell FROM gridded_events)
GROUP BY ALL
