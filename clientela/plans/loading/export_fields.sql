-- The export's header names with their places and declared types.
SELECT
    field_name,
    place,
    CASE
        WHEN field_name = 'ID' THEN 'bigint'
        WHEN field_name IN ('Education', 'Marital_Status') THEN 'text'
        WHEN field_name = 'Income' THEN 'float'
        WHEN field_name = 'Dt_Customer' THEN 'date'
        WHEN regexp_matches(field_name, '^(Year_Birth|Recency|Mnt|Z_)') THEN 'int'
        ELSE 'smallint'
    END AS declared
FROM unnest([
    'ID', 'Year_Birth', 'Education', 'Marital_Status', 'Income', 'Kidhome', 'Teenhome', 'Dt_Customer', 'Recency',
    'MntWines', 'MntFruits', 'MntMeatProducts', 'MntFishProducts', 'MntSweetProducts', 'MntGoldProds',
    'NumDealsPurchases', 'NumWebPurchases', 'NumCatalogPurchases', 'NumStorePurchases', 'NumWebVisitsMonth',
    'AcceptedCmp1', 'AcceptedCmp2', 'AcceptedCmp3', 'AcceptedCmp4', 'AcceptedCmp5',
    'Complain', 'Z_CostContact', 'Z_Revenue', 'Response'
]) WITH ORDINALITY AS names (field_name, place)
