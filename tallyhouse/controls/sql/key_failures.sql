-- The two key controls for each row of the enclosing statement's "keys", whose id lists all values.
SELECT relation, 'not_null' AS control, column_name, 'error' AS severity,
       coalesce(len(id) - list_count(id), 0) AS failures
FROM keys
UNION ALL
SELECT relation, 'unique', column_name, 'error',
       coalesce(len([n FOR n IN map_values(list_histogram(id)) IF n > 1]), 0)
FROM keys
