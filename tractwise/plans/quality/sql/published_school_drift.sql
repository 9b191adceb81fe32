-- uses: loadable_documents identified_documents
SELECT coalesce(o.school_id, n.escola_id_inep) AS school_id, count(doc_id) AS documents,
       CASE WHEN count(doc_id) = 0 THEN 'unpublished'
            WHEN count(n.escola_id_inep) = 0 THEN 'orphaned'
            WHEN count(doc_id) > 1 THEN 'doubled'
            WHEN bool_or(o.escola_nome IS DISTINCT FROM n.escola_nome
                         OR o.dependencia_adm IS DISTINCT FROM n.dependencia_adm
                         OR $finite(localizacao.coordinates[1]) IS DISTINCT FROM longitude
                         OR $finite(localizacao.coordinates[2]) IS DISTINCT FROM latitude) THEN 'stale'
            ELSE 'equal' END AS status
FROM (SELECT * FROM identified_documents WHERE school_id IS NOT NULL) o
FULL JOIN loadable_documents n ON o.school_id = n.escola_id_inep
GROUP BY 1
