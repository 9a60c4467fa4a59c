-- uses: prune_roles
SELECT * REPLACE (lower(trim(role, ' ')) AS role) FROM prune_roles
