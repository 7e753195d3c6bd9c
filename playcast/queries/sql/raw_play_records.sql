-- One row per record; a file that is set aside whole gives one row without a position.
WITH files AS (
    SELECT
        path,
        string_split(path, '/')[-4] AS source,
        try_strptime(string_split(path, '/')[-1], 'plays_%Y%m%dT%H%M%SZ.json') AS arrival,
        try_cast(body AS JSON) AS content,
        CASE
            WHEN (source <> '' AND ends_with(
                path,
                strftime(arrival, 'dt=%Y-%m-%d/') || source
                    || strftime(arrival, '/hr=%H/min=%M/plays_%Y%m%dT%H%M%SZ.json')
            )) IS NOT TRUE THEN 'unexpected path'
            WHEN (json_type(content) IN ('ARRAY', 'OBJECT')) IS NOT TRUE THEN 'unreadable body'
        END AS refusal,
        if(refusal IS NULL AND json_type(content) = 'ARRAY', content -> '$[*]', [content])
            AS records
    FROM raw_play_files
),
typed AS (
    SELECT
        path,
        CASE WHEN refusal IS NULL THEN place - 1 END AS position,
        CASE WHEN json_type(j -> 'id') = 'VARCHAR' THEN j ->> 'id' END AS id,
        CASE WHEN json_type(j -> 'track_id') = 'VARCHAR' THEN j ->> 'track_id' END AS track_id,
        CASE WHEN json_type(j -> 'track_name') = 'VARCHAR' THEN j ->> 'track_name' END
            AS track_name,
        CASE WHEN json_type(j -> 'artist_name') = 'VARCHAR'
            THEN j ->> 'artist_name' END AS artist_name,
        CASE WHEN json_type(j -> 'album_name') = 'VARCHAR' THEN j ->> 'album_name' END
            AS album_name,
        CASE WHEN regexp_full_match((j -> 'duration_ms')::VARCHAR, '-?\d+(\.0+)?')
            THEN try_cast(j ->> 'duration_ms' AS BIGINT) END AS duration_ms,
        regexp_extract(
            j ->> 'played_at',
            '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
            ['clock', 'zone']
        ) AS spelled,
        try_cast(spelled['clock'] || coalesce(nullif(spelled['zone'], ''), 'Z') AS TIMESTAMPTZ)
            AS played_at,
        CASE WHEN regexp_full_match(j ->> 'release_date', '\d{4}-\d\d-\d\d')
            AND NOT starts_with(j ->> 'release_date', '0000')
            THEN try_cast(j ->> 'release_date' AS DATE) END AS release_date,
        try_cast((j -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
        try_cast((j -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
        source,
        arrival AT TIME ZONE 'UTC' AS received_at,
        coalesce(refusal, if(json_type(j) = 'OBJECT', NULL, 'not an object')) AS flaw
    FROM (SELECT *, unnest(records) AS j, generate_subscripts(records, 1) AS place FROM files)
)
SELECT
    * EXCLUDE (spelled, flaw),
    coalesce(flaw, 'lacks ' || nullif(concat_ws(
        ',',
        if(id IS NULL, 'id', NULL),
        if(track_id IS NULL, 'track_id', NULL),
        if(track_name IS NULL, 'track_name', NULL),
        if(artist_name IS NULL, 'artist_name', NULL),
        if(played_at IS NULL, 'played_at', NULL)
    ), '')) AS reason
FROM typed
