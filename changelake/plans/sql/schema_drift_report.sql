-- Row fields each value-schema version adds or removes against the previous version.
WITH f AS (
  SELECT subject, version, id,
         list_sort(CAST(json_extract_string(
           (SELECT b FROM (SELECT unnest(CAST(json_extract(schema, '$.fields[0].type') AS JSON[])) AS b) WHERE json_type(b) = 'OBJECT'),
           '$.fields[*].name') AS VARCHAR[])) AS names
  FROM schema_versions WHERE subject LIKE '%-value'
),
p AS (SELECT *, lag(names) OVER (PARTITION BY subject ORDER BY version) AS prev FROM f)
SELECT subject, version, id, len(names)::INTEGER AS fields,
       CASE WHEN prev IS NULL THEN '' ELSE array_to_string(list_sort(list_filter(names, lambda x: NOT list_contains(prev, x))), ',') END AS added,
       CASE WHEN prev IS NULL THEN '' ELSE array_to_string(list_sort(list_filter(prev, lambda x: NOT list_contains(names, x))), ',') END AS removed
FROM p
