-- uses: national_trend, bottom_entities, top_entities, entity_trend, fiscal_year_summary, regional_performance
SELECT 'national_trend' AS report, position, month AS label, measure, value
FROM national_trend UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, month))))
UNION ALL
SELECT 'bottom_entities', position, org_name, measure, value
FROM bottom_entities
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, org_code, org_name, region))))
UNION ALL
SELECT 'top_entities', position, org_name, measure, value
FROM top_entities
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, org_code, org_name, region))))
UNION ALL
SELECT 'entity_trend', position, month, measure, value
FROM entity_trend UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, month))))
UNION ALL
SELECT 'fiscal_year_summary', position, financial_year, measure, value
FROM fiscal_year_summary
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, financial_year))))
UNION ALL
SELECT 'regional_performance', position, region, measure, value
FROM regional_performance UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (position, region))))
