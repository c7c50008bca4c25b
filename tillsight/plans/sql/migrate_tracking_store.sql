WITH files AS (
    SELECT
        split_part(file_path, '/', 1) AS experiment_id,
        split_part(file_path, '/', 2) AS run_id,
        split_part(file_path, '/', 3) AS folder,
        coalesce(array_to_string(string_split(file_path, '/')[4:], '/'), '') AS name,
        content
    FROM tracking_files
), lines AS (
    SELECT *, unnest(regexp_split_to_array(content, '\r?\n')) AS line FROM files
), meta AS (
    SELECT
        experiment_id, run_id, 'meta' AS kind, split_part(line, ': ', 1) AS name,
        regexp_replace(line[strpos(line, ': ') + 2:], '^''(.*)''$', '\1') AS text_value
    FROM lines
    WHERE folder = 'meta.yaml' AND lines.name = ''
        AND regexp_matches(line, '^(run_name|status|lifecycle_stage|user_id|start_time|end_time): ')
), facts AS (
    SELECT * FROM meta
    UNION ALL BY NAME
    SELECT experiment_id, run_id, folder[:-2] AS kind, name, content AS text_value
    FROM files
    WHERE folder IN ('params', 'tags') AND name <> ''
    UNION ALL BY NAME
    SELECT
        experiment_id, run_id, 'metric' AS kind, name,
        try_cast(split_part(line, ' ', 2) AS DOUBLE) AS value,
        coalesce(try_cast(split_part(line, ' ', 3) AS BIGINT), 0) AS step,
        epoch_ms(try_cast(split_part(line, ' ', 1) AS BIGINT)) AS logged_at
    FROM lines
    WHERE folder = 'metrics' AND name <> '' AND regexp_full_match(
        line, '[+-]?\d{1,14} ([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|nan|-?inf)( [+-]?\d{1,18})?'
    )
)
SELECT DISTINCT *
FROM facts SEMI JOIN (SELECT * FROM meta WHERE name = 'status') USING (experiment_id, run_id)
