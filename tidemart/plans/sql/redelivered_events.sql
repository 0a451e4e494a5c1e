-- Groups of change events delivered more than once.
WITH ev AS (SELECT * FROM trade_changes UNION ALL SELECT * FROM catalog_changes)
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies, any_value(source['table']) AS table_name,
       any_value(op) AS op
FROM ev GROUP BY list_sort(map_entries(source)), op, list_sort(map_entries("before")), list_sort(map_entries("after"))
HAVING count(*) >= 2
