-- uses: raw_cells
WITH rules(constraint_type, targets, most) AS (VALUES
    ('primary_key', ['auth.id', 'users.id'], NULL),
    ('primary_key', ['user_roles.id', 'user_divisions.id', 'user_logs.id'], NULL),
    ('unique', ['auth.email', 'users.username'], NULL),
    ('one_to_one', ['users.auth_id'], NULL),
    ('not_null', ['auth.email', 'auth.password', 'users.full_name', 'users.username'], NULL),
    ('not_null', ['user_roles.role', 'user_divisions.division_name', 'user_logs.action'], NULL),
    ('max_length', ['users.phone_number'], 20),
    ('max_length', ['users.username', 'user_roles.role'], 50),
    ('max_length', ['auth.email', 'users.full_name'], 100),
    ('max_length', ['user_divisions.division_name', 'user_logs.action'], 100),
    ('max_length', ['auth.password'], 255),
    ('foreign_key', ['users.auth_id'], NULL),
    ('foreign_key', ['user_roles.user_id', 'user_divisions.user_id', 'user_logs.user_id'], NULL),
    ('valid_json', ['users.profile_json'], NULL)
),
cells AS (
    SELECT
        table_name || '.' || column_name AS target,
        row_id,
        cell,
        count(cell) OVER (PARTITION BY table_name, column_name, cell) AS holders
    FROM raw_cells
)
SELECT
    split_part(target, '.', 1) AS table_name,
    split_part(target, '.', 2) AS column_name,
    constraint_type,
    count(row_id) FILTER (CASE constraint_type
        WHEN 'primary_key' THEN holders != 1
        WHEN 'not_null' THEN cell IS NULL
        WHEN 'max_length' THEN length(cell) > most
        WHEN 'foreign_key' THEN cell IS NOT NULL AND if(
            target = 'users.auth_id',
            cell NOT IN (SELECT id::VARCHAR FROM auth),
            cell NOT IN (SELECT id::VARCHAR FROM users)
        )
        -- Outside strings, json_valid lets trailing commas, NaN and Infinity through.
        WHEN 'valid_json' THEN NOT json_valid(cell) OR regexp_matches(
            regexp_replace(cell, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        )
        ELSE holders > 1
    END) AS violation_count
FROM (SELECT constraint_type, unnest(targets) AS target, most FROM rules)
LEFT JOIN cells USING (target)
GROUP BY 1, 2, 3
