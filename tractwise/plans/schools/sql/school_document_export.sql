WITH nodes AS (
  SELECT doc_id, 'indicadores' || replace(substr(fullkey, 2), '"', '') AS path,
         node.type = 'OBJECT' AS is_object, try_cast(atom::VARCHAR AS DOUBLE) AS field_value
  FROM published_schools, json_tree(to_json(indicadores)) AS node
), kept AS (
  SELECT * FROM nodes WHERE is_object OR isfinite(field_value)
)
SELECT doc_id,
       list_reduce(string_split(path, '_'), lambda a, b: a || upper(b[1]) || b[2:]) AS field_path,
       field_value
FROM kept parent
WHERE NOT EXISTS (
  SELECT 1 FROM kept child
  WHERE child.doc_id = parent.doc_id AND starts_with(child.path, parent.path || '.')
)
