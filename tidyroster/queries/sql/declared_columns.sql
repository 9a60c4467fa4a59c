SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position
FROM (VALUES
    ('auth', ['id', 'email', 'password', 'created_at', 'updated_at']),
    ('users', [
        'id', 'auth_id', 'full_name', 'username', 'birth_date', 'bio', 'long_bio', 'profile_json',
        'address', 'phone_number', 'created_at', 'updated_at'
    ]),
    ('user_roles', ['id', 'user_id', 'role', 'created_at']),
    ('user_divisions', ['id', 'user_id', 'division_name', 'created_at']),
    ('user_logs', ['id', 'user_id', 'action', 'created_at'])
) declared(table_name, names)
