SELECT nivel, unnest(['basico', 'demografia', 'cor_ou_raca', 'caracteristicas_domicilio1',
                      'caracteristicas_domicilio2', 'caracteristicas_domicilio3', 'alfabetizacao',
                      'obitos', 'parentesco']) AS tema
FROM (SELECT unnest(['municipio', 'bairro', 'setor']) AS nivel)
