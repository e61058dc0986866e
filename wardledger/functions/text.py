"""String normalization and identifier formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardledger.functions.columns import ColumnOrName, as_column
from wardledger.model import HEADER_DEPT_ID, HOSPITAL, HOSPITALS


def folded(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def digits(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def full_name() -> Column:
    """Format a patient or provider name as 'First, Last', or return null if either part is null."""
    return F.concat("first_name", F.lit(", "), "last_name")


def hospital_key(record_id: ColumnOrName) -> Column:
    """Append the hospital code to make an ID unique across hospitals. Returns null if either is null."""
    return F.concat(record_id, F.lit("-"), HOSPITAL)


def provider_code(provider_id: ColumnOrName) -> Column:
    """Extract the join key from a provider ID, e.g. 'PROV42' from 'H1-PROV42'. Returns null if there is no dash."""
    return F.get(F.split(provider_id, "-"), 1)


def cpt_code(procedure_code: ColumnOrName) -> Column:
    """Zero-pad a numeric procedure code to at least five characters to match the CPT code list."""
    text = as_column(procedure_code).cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(5)), "0")


def is_header_row(dept_id: ColumnOrName = "dept_id") -> Column:
    """Return true for a header row that was loaded as data."""
    return as_column(dept_id).eqNullSafe(HEADER_DEPT_ID)


def hospital_from_file_name(file_name: ColumnOrName) -> Column:
    """Derive the hospital code from a claims file name, or return null if no hospital matches."""
    name = as_column(file_name)
    return F.coalesce(
        *[F.when(name.contains(h.claims_file_marker), h.code) for h in HOSPITALS]
    )


def claims_label(hospital_code: ColumnOrName) -> Column:
    """Map a hospital code to its label in the bronze and silver claims tables."""
    return F.coalesce(
        *[F.when(as_column(hospital_code) == h.code, h.claims_label) for h in HOSPITALS]
    )


def hospital_from_label(label: ColumnOrName) -> Column:
    """Map a claims label to its hospital code; the inverse of `claims_label`."""
    return F.coalesce(
        *[F.when(as_column(label) == h.claims_label, h.code) for h in HOSPITALS]
    )
