"""Business definitions: category translations, standard bands and reporting thresholds."""

from clientela.functions.bands import Band

# Portuguese translations of the export's category values. Unmapped values are left unchanged.
EDUCATION = {
    "Graduation": "Graduacao",
    "Master": "Mestrado",
    "Basic": "Basico",
    "2n Cycle": "Pos-graduacao",
}
MARITAL_STATUS = {
    "Single": "Solteiro",
    "Together": "Uniao_estavel",
    "Married": "Casado",
    "Divorced": "Divorciado",
    "Widow": "Viuvo",
    "Alone": "Sozinho",
}
TRANSLATIONS = {"education": EDUCATION, "marital_status": MARITAL_STATUS}

# Marital statuses that are reported individually, and the fallback label for all others.
COMMON_STATUSES = ("Solteiro", "Uniao_estavel", "Casado", "Divorciado", "Viuvo")
OTHER = "Outros"

# Age bands by birth year. The bounds are fixed so that reports do not depend on the run date.
AGE_BANDS = (
    Band("Mais de 100 anos", 1891, 1921),
    Band("Entre 80 e 100 anos", 1921, 1941),
    Band("Entre 60 e 80 anos", 1941, 1961),
    Band("Entre 40 e 60 anos", 1961, 1981),
    Band("Entre 20 e 40 anos", 1981, 1997),
)
BIRTH_YEARS = range(AGE_BANDS[0].lower, AGE_BANDS[-1].upper)

# Annual income bands, and the fallback label for out-of-range incomes, including those of 1000 or less.
INCOME_BANDS = (
    Band("1000----|20000", 1000, 20000, includes_lower=False),
    Band("20000---|40000", 20000, 40000),
    Band("40000---|60000", 40000, 60000),
    Band("60000---|80000", 60000, 80000),
    Band("80000--|100000", 80000, 100000),
)
OTHER_INCOME_BAND = "Acima de 100000"

# Years covered by the quarterly registration report.
REGISTRATION_YEARS = range(2012, 2015)

# Customers with more website purchases than this are classed as heavy buyers.
HEAVY_SITE_PURCHASES = 10

# The store purchase count used by the standard business queries.
TOP_STORE_PURCHASES = 13

# Rows with a missing income may be dropped as long as their share is below this percentage.
MAX_MISSING_PCT = 2
