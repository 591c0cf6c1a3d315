"""Schemas and column groups for the customer table, from the raw export to the curated layer."""

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def nullable(*fields: tuple[str, DataType]) -> StructType:
    """Build a schema of nullable columns from (name, type) pairs."""
    return StructType([StructField(name, data_type) for name, data_type in fields])


# The export's fields in file order: header name, type and Portuguese name.
# The two without a Portuguese name are constant columns and are excluded from analysis.
_EXPORT_FIELDS = (
    ("ID", LongType(), "ID"),
    ("Year_Birth", IntegerType(), "Ano_nascimento"),
    ("Education", StringType(), "Educacao"),
    ("Marital_Status", StringType(), "Status_civil"),
    ("Income", FloatType(), "Renda_familiar"),
    ("Kidhome", ShortType(), "Num_criancas"),
    ("Teenhome", ShortType(), "Num_adolescentes"),
    ("Dt_Customer", DateType(), "Data_cadastro"),
    ("Recency", IntegerType(), "Num_dias_ultima_compra"),
    ("MntWines", IntegerType(), "ValorGastoVinho"),
    ("MntFruits", IntegerType(), "ValorGastoFrutas"),
    ("MntMeatProducts", IntegerType(), "ValorGastoCarne"),
    ("MntFishProducts", IntegerType(), "ValorGastoPeixe"),
    ("MntSweetProducts", IntegerType(), "ValorGastoDoces"),
    ("MntGoldProds", IntegerType(), "ValorGastoOuro"),
    ("NumDealsPurchases", ShortType(), "ComprasComDesconto"),
    ("NumWebPurchases", ShortType(), "ComprasPeloSite"),
    ("NumCatalogPurchases", ShortType(), "ComprasPeloCatalogo"),
    ("NumStorePurchases", ShortType(), "ComprasEmLoja"),
    ("NumWebVisitsMonth", ShortType(), "VisitasSiteMes"),
    ("AcceptedCmp1", ShortType(), "AceiteOferta1Cam"),
    ("AcceptedCmp2", ShortType(), "AceiteOferta2Cam"),
    ("AcceptedCmp3", ShortType(), "AceiteOferta3Cam"),
    ("AcceptedCmp4", ShortType(), "AceiteOferta4Cam"),
    ("AcceptedCmp5", ShortType(), "AceiteOferta5Cam"),
    ("Complain", ShortType(), "Reclamacao"),
    ("Z_CostContact", IntegerType(), None),
    ("Z_Revenue", IntegerType(), None),
    ("Response", ShortType(), "Resposta"),
)

# Files and documents use the header names; stored tables use the same names in lower case.
RAW_SCHEMA = nullable(*((name, data_type) for name, data_type, _ in _EXPORT_FIELDS))
CUSTOMERS_SCHEMA = nullable(
    *((name.lower(), data_type) for name, data_type, _ in _EXPORT_FIELDS)
)
UPDATES_SCHEMA = nullable(
    ("update_id", LongType()),
    ("changed_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
    *((field.name, field.dataType) for field in CUSTOMERS_SCHEMA),
)

# Schemas for numbered raw CSV lines and for document collection dumps.
LINES_SCHEMA = nullable(
    ("file_name", StringType()), ("line_no", LongType()), ("line_text", StringType())
)
DUMP_SCHEMA = nullable(("doc_key", StringType()), ("doc_json", StringType()))

PORTUGUESE_NAMES = {
    name.lower(): target for name, _, target in _EXPORT_FIELDS if target
}

# From this stage on, birth year is a categorical grouping key and is stored as a string.
TYPED_SCHEMA = nullable(
    *(
        (target, StringType() if name == "Year_Birth" else data_type)
        for name, data_type, target in _EXPORT_FIELDS
        if target
    )
)

# Column groups, using the column names of the stored customer table.
ANALYSED_COLUMNS = tuple(PORTUGUESE_NAMES)
PROFILE_COLUMNS = tuple(
    name for name in ANALYSED_COLUMNS if name not in ("id", "response")
)
CATEGORY_COLUMNS = ("education", "marital_status")
AMOUNT_COLUMNS = tuple(name for name in ANALYSED_COLUMNS if name.startswith("mnt"))
ACTIVITY_COLUMNS = tuple(name for name in ANALYSED_COLUMNS if name.startswith("num"))
CHANNEL_COLUMNS = ("numwebpurchases", "numcatalogpurchases", "numstorepurchases")
OFFER_COLUMNS = tuple(
    name for name in ANALYSED_COLUMNS if name.startswith("acceptedcmp")
)
CAMPAIGN_COLUMNS = (*OFFER_COLUMNS, "response")
MEASURE_COLUMNS = (
    "income",
    "kidhome",
    "teenhome",
    "recency",
    *AMOUNT_COLUMNS,
    *ACTIVITY_COLUMNS,
)
UPDATE_ORDER = ("changed_at", "update_id")

TYPED_AMOUNT_COLUMNS = tuple(PORTUGUESE_NAMES[name] for name in AMOUNT_COLUMNS)
TYPED_CHANNEL_COLUMNS = tuple(PORTUGUESE_NAMES[name] for name in CHANNEL_COLUMNS)
TYPED_OFFER_COLUMNS = tuple(PORTUGUESE_NAMES[name] for name in OFFER_COLUMNS)

# Typed columns that are renamed in the curated table.
CURATED_NAMES = {
    "Ano_nascimento": "AnoNascimento",
    "Status_civil": "EstadoCivil",
    "Renda_familiar": "RendaFamiliar",
}

CURATED_SCHEMA = nullable(
    *(
        (CURATED_NAMES.get(field.name, field.name), field.dataType)
        for field in TYPED_SCHEMA
        if field.name not in TYPED_OFFER_COLUMNS
    ),
    ("CampanhasAceitas", IntegerType()),
    ("GastoTotal", LongType()),
    ("FaixadeIdade", StringType()),
    ("FaixaSalarial", StringType()),
    ("PeriodoCadastro", StringType()),
)
