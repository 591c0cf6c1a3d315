WITH counted AS (
    SELECT *, list_count([UNPACK(COLUMNS(*)::VARCHAR)]) - coalesce(isnan(income), false)::INTEGER AS n_present
    FROM campaign_customers
), blanked AS (
    SELECT
        id,
        CASE WHEN year_birth BETWEEN 1891 AND 1996 THEN year_birth END AS year_birth,
        CASE WHEN trim(education, ' ') != '' THEN education END AS education,
        CASE WHEN trim(marital_status, ' ') != '' THEN marital_status END AS marital_status,
        CASE WHEN isfinite(income) AND income > 1000 THEN income END AS income,
        CASE WHEN COLUMNS('.*home') >= 0 THEN COLUMNS('.*home') END AS '\0',
        CASE WHEN year(dt_customer) BETWEEN 2012 AND 2014 THEN dt_customer END AS dt_customer,
        CASE WHEN COLUMNS('^(recency|mnt|num).*') >= 0 THEN COLUMNS('^(recency|mnt|num).*') END AS '\0',
        CASE WHEN COLUMNS('^(accepted|complain).*') IN (0, 1) THEN COLUMNS('^(accepted|complain).*') END AS '\0',
        z_costcontact,
        z_revenue,
        CASE WHEN response IN (0, 1) THEN response END AS response,
        n_present
    FROM counted
)
SELECT * EXCLUDE (n_present),
    (n_present - list_count([UNPACK(COLUMNS(* EXCLUDE (n_present))::VARCHAR)]))::INTEGER AS n_blanked
FROM blanked
