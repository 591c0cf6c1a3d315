"""Date parsing, filtering and formatting expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, quarter, when, year


def in_years(date_col: Column, years: range) -> Column:
    """Check whether the date is in ``years``. Unlike ``year(date_col)``, a range allows predicate pushdown."""
    return date_col.between(date(years[0], 1, 1), date(years[-1], 12, 31))


def quarter_label(date_col: Column, years: range) -> Column:
    """Return the Portuguese quarter label, such as '3º trimestre 2012', or null outside ``years``."""
    label = concat(
        quarter(date_col).cast("string"),
        lit("º trimestre "),
        year(date_col).cast("string"),
    )
    return when(in_years(date_col, years), label)


def iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null for other formats and invalid dates."""
    return when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_day_first_date(text: Column) -> Column:
    """Parse a strict dd-MM-yyyy date, returning null for other formats and invalid dates."""
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(
        text.rlike(r"^[0-9]{2}-[0-9]{2}-(?!0000)[0-9]{4}\z"), iso_text.try_cast("date")
    )
