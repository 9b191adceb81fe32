SELECT *, coalesce(nullif($trim(escola_id_inep), ''), nullif($trim(co_entidade), '')) AS school_id
FROM published_schools
