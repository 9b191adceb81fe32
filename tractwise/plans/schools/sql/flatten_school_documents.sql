-- uses: identified_documents
WITH blocks AS (
  SELECT doc_id, school_id, localizacao.coordinates[1] AS lon, localizacao.coordinates[2] AS lat,
         indicadores AS i, indicadores.educacaoInfantil AS ei,
         indicadores.fundamentalAnosIniciais AS efi, indicadores.fundamentalAnosFinais AS eff,
         indicadores.ensinoMedio AS em
  FROM identified_documents
), lifted AS (
  SELECT doc_id, school_id,
         if($valid(lon; lat), lon, NULL) AS longitude, if($valid(lon; lat), lat, NULL) AS latitude,
         i.idebAnosIniciais AS ideb_anos_iniciais, i.idebAnosFinais AS ideb_anos_finais,
         i.idebEnsinoMedio AS ideb_ensino_medio,
         ei.docentes_superior AS dsu_ei, efi.docentes_superior AS dsu_efi,
         eff.docentes_superior AS dsu_eff, em.docentes_superior AS dsu_em,
         efi.horas_aula_diarias AS had_efi, eff.horas_aula_diarias AS had_eff,
         em.horas_aula_diarias AS had_em,
         efi.alunos_por_turma AS atu_efi, eff.alunos_por_turma AS atu_eff,
         em.alunos_por_turma AS atu_em,
         efi.afd AS afd_efi, eff.afd AS afd_eff, em.afd AS afd_em,
         efi.tdi AS tdi_efi, eff.tdi AS tdi_eff, em.tdi AS tdi_em,
         efi.taxa_aprovacao AS taxa_aprovacao_efi, eff.taxa_aprovacao AS taxa_aprovacao_eff,
         em.taxa_aprovacao AS taxa_aprovacao_em,
         efi.taxa_abandono AS taxa_abandono_efi, eff.taxa_abandono AS taxa_abandono_eff,
         em.taxa_abandono AS taxa_abandono_em
  FROM blocks
)
SELECT doc_id, school_id, $finite(COLUMNS(* EXCLUDE (doc_id, school_id))) FROM lifted
