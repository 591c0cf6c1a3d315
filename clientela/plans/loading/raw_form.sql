-- Rows whose list v holds 29 readable texts, with that list as typed columns.
SELECT
    * EXCLUDE (v),
    v[1]::BIGINT AS ID,
    v[2]::INTEGER AS Year_Birth,
    v[3] AS Education,
    v[4] AS Marital_Status,
    v[5]::FLOAT AS Income,
    v[6]::SMALLINT AS Kidhome,
    v[7]::SMALLINT AS Teenhome,
    v[8]::DATE AS Dt_Customer,
    v[9]::INTEGER AS Recency,
    v[10]::INTEGER AS MntWines,
    v[11]::INTEGER AS MntFruits,
    v[12]::INTEGER AS MntMeatProducts,
    v[13]::INTEGER AS MntFishProducts,
    v[14]::INTEGER AS MntSweetProducts,
    v[15]::INTEGER AS MntGoldProds,
    v[16]::SMALLINT AS NumDealsPurchases,
    v[17]::SMALLINT AS NumWebPurchases,
    v[18]::SMALLINT AS NumCatalogPurchases,
    v[19]::SMALLINT AS NumStorePurchases,
    v[20]::SMALLINT AS NumWebVisitsMonth,
    v[21]::SMALLINT AS AcceptedCmp1,
    v[22]::SMALLINT AS AcceptedCmp2,
    v[23]::SMALLINT AS AcceptedCmp3,
    v[24]::SMALLINT AS AcceptedCmp4,
    v[25]::SMALLINT AS AcceptedCmp5,
    v[26]::SMALLINT AS Complain,
    v[27]::INTEGER AS Z_CostContact,
    v[28]::INTEGER AS Z_Revenue,
    v[29]::SMALLINT AS Response
FROM argument
