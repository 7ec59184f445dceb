"""Validation and normalization of identifiers: UUIDs, phone numbers and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.text import digits_only

UUID_LENGTH = 36
UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)

# Dialling codes of the chain's countries (US, GB, DE), and extensions such as "x204".
PHONE_PREFIXES_AND_EXTENSIONS = r"(?U)\+1|\+44|\+49|x\w+"
US_PHONE_DIGITS = 10


def has_uuid_length(cell: Column) -> Column:
    """Check whether the value has the length of a UUID, ignoring format; false for null."""
    return F.length(cell).eqNullSafe(UUID_LENGTH)


def is_uuid(cell: Column) -> Column:
    """Check whether the value is 8-4-4-4-12 hex digits, ignoring case; null for null input."""
    return cell.rlike(UUID_PATTERN)


def canonical_uuid(cell: Column) -> Column:
    """Lowercase a UUID for use as a case-insensitive join key; null if malformed."""
    return F.when(is_uuid(cell), F.lower(cell))


def pack_uuid(uuid: Column) -> Column:
    """Encode a well-formed UUID as 16 bytes, reducing its shuffle size by more than half."""
    return F.unhex(F.replace(uuid, F.lit("-")))


def unpack_uuid(packed: Column) -> Column:
    """Decode the bytes produced by ``pack_uuid`` into a lowercase UUID string."""
    uuid_str = F.lower(F.hex(packed))
    for position in (9, 14, 19, 24):
        uuid_str = F.overlay(uuid_str, F.lit("-"), position, 0)
    return uuid_str


def normalize_phone(phone: Column, country_code: Column) -> Column:
    """Normalize a phone number to digits in national format; null if it has no digits.

    US numbers keep their last ten digits and GB numbers start with a zero.
    """
    digits = digits_only(F.regexp_replace(phone, PHONE_PREFIXES_AND_EXTENSIONS, ""))
    return (
        F.when(
            country_code == "US", F.substring(digits, -US_PHONE_DIGITS, US_PHONE_DIGITS)
        )
        .when(country_code == "GB", F.regexp_replace(digits, r"\A0?", "0"))
        .otherwise(digits)
    )


def normalize_email(address: Column) -> Column:
    """Trim and lowercase an email address; null if it has no ``@``."""
    return F.when(address.contains("@"), F.lower(F.trim(address)))
