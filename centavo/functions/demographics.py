"""Standardised gender, marital status and age bracket values for the silver layer."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from centavo.functions.columns import ColumnOrName
from centavo.functions.dates import age_in_years

# Gender label -> abbreviations used on the sign-up forms.
GENDER_ABBREVIATIONS = {"FEMININO": ("F", "FEM"), "MASCULINO": ("M", "MASC")}
OTHER_GENDER = "OUTRO"
GENDERS = (*GENDER_ABBREVIATIONS, OTHER_GENDER)

# Age brackets in ascending order. ADULT_BRACKETS maps each label to its inclusive upper bound.
ADULT_AGE = 18
MINOR_BRACKET = "MENOR_18"
ADULT_BRACKETS = {"18-25": 25, "26-35": 35, "36-45": 45, "46-60": 60}
OLDEST_BRACKET = "60+"
AGE_BRACKETS = (MINOR_BRACKET, *ADULT_BRACKETS, OLDEST_BRACKET)


def normalize_gender(gender: ColumnOrName) -> Column:
    """Map abbreviations to labels, ignoring case. All other values, including null and full labels, become OUTRO."""
    upper_gender = F.upper(gender)
    labels = (
        F.when(upper_gender.isin(*codes), label)
        for label, codes in GENDER_ABBREVIATIONS.items()
    )
    return F.coalesce(*labels, F.lit(OTHER_GENDER))


def normalize_marital_status(status: ColumnOrName) -> Column:
    """Remove the gender-inclusive suffix '/a' (lower case only): 'casado/a' becomes 'casado'."""
    return F.replace(status, F.lit("/a"))


def age_bracket(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return the age bracket on ``as_of``. Future birth dates map to the minor bracket and nulls to the oldest."""
    age = age_in_years(birth_date, F.lit(as_of))
    bracket = F.when(age < ADULT_AGE, MINOR_BRACKET)
    for label, max_age in ADULT_BRACKETS.items():
        bracket = bracket.when(age <= max_age, label)
    return bracket.otherwise(OLDEST_BRACKET)
