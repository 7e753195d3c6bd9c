-- uses: summary_kpis, top_artists, weather_share, location_center, time_of_day_histogram
-- uses: day_of_week_histogram, album_rotation_report, recent_plays
SELECT report, row_count, plays::BIGINT AS plays
FROM (
    SELECT 'summary_kpis', count(*), sum(total_plays) FROM summary_kpis
    UNION ALL SELECT 'top_artists', count(*), coalesce(sum(total_plays), 0) FROM top_artists
    UNION ALL SELECT 'weather_share', count(*), coalesce(sum(play_count), 0) FROM weather_share
    UNION ALL SELECT 'location_center', count(*), NULL FROM location_center
    UNION ALL SELECT 'time_of_day_histogram', count(*), coalesce(sum(play_count), 0)
        FROM time_of_day_histogram
    UNION ALL SELECT 'day_of_week_histogram', count(*), coalesce(sum(play_count), 0)
        FROM day_of_week_histogram
    UNION ALL SELECT 'album_rotation_report', count(*), coalesce(sum(total_plays), 0)
        FROM album_rotation_report
    UNION ALL SELECT 'recent_plays', count(*), NULL FROM recent_plays
) reports (report, row_count, plays)
