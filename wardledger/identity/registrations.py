"""Patient registrations with their identifying fields normalized for matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.functions.dates import utc_day
from wardledger.functions.text import digits, folded, hospital_key
from wardledger.model import PATIENTS
from wardledger.operators.versions import get_latest_records

SSN_DIGITS = 9
PHONE_DIGITS = 10


def get_latest_registrations(patients: DataFrame) -> DataFrame:
    """Return the latest record for each registration. Empty strings and placeholder numbers become null.

    Addresses keep the words from all their lines, with punctuation and line breaks replaced by spaces.
    """
    columns = ["first_name", "last_name", "dob", "ssn", "phone_number", "address"]
    return get_latest_records(patients, PATIENTS, *columns).select(
        hospital_key(PATIENTS.id).alias("patient_key"),
        *PATIENTS.key,
        _normalize_text(F.col("first_name")).alias("first_name"),
        _normalize_text(F.col("last_name")).alias("last_name"),
        utc_day("dob").alias("birth_day"),
        digits("ssn").alias("ssn_digits"),
        _normalize_number("ssn", SSN_DIGITS).alias("ssn"),
        _normalize_number("phone_number", PHONE_DIGITS).alias("phone"),
        _normalize_text(F.regexp_replace("address", r"[^\p{L}\p{N}]+", " ")).alias(
            "address"
        ),
    )


def _normalize_text(text: Column) -> Column:
    return F.nullif(folded(text), F.lit(""))


def _normalize_number(column: str, length: int) -> Column:
    """Return the column's digits if there are exactly `length` and they are not all identical, otherwise null."""
    number = digits(column)
    return F.when(
        (F.length(number) == length)
        & (number != F.repeat(F.left(number, F.lit(1)), length)),
        number,
    )
