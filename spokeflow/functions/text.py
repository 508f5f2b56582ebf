"""Address normalisation and tokenisation. Unicode normalisation uses the ICU library bundled with Spark."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    java_method,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    substring_index,
    translate,
    trim,
    when,
)

from spokeflow.functions.columns import ColumnOrName, as_column


def _normalise(text: ColumnOrName, method: str) -> Column:
    text = as_column(text)
    normalised = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit(method), text, lit(False)
    )
    # Skip ASCII text (one byte per character), which is unchanged by every normalisation form.
    return when(octet_length(text) > length(text), normalised).otherwise(text)


def normalise_nfc(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFC."""
    return _normalise(text, "compose")


def normalise_nfd(text: ColumnOrName) -> Column:
    """Normalise text to Unicode NFD."""
    return _normalise(text, "decompose")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z only; `lower` would also convert the Kelvin sign to "k"."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenise_for_search(text: ColumnOrName) -> Column:
    """Return the sorted, distinct alphanumeric tokens, lowercased and with accents removed."""
    folded_text = lower(regexp_replace(normalise_nfd(text), r"\p{M}", ""))
    tokens = regexp_extract_all(folded_text, lit(r"[\p{L}\p{Nd}]+"), lit(0))
    return sort_array(array_distinct(tokens))


def normalise_address(address: ColumnOrName) -> Column:
    """Normalise an address to lowercase NFC, trimming and collapsing whitespace. Accents are preserved."""
    return trim(regexp_replace(lower(normalise_nfc(address)), r"[ \t\r\n]+", " "))


def extract_street_name(address: ColumnOrName) -> Column:
    """Return the normalised street name from "street, number, town", or null if there is none."""
    street = trim(lower(normalise_nfc(substring_index(address, ",", 1))))
    return regexp_substr(street, lit(r"(?s).+"))
