"""Column expressions for names, addresses, demographic groups and normalized contact details."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_SEPARATOR = ", "
VOTING_AGE = 18

# Minimum age of each band, in descending order. Minors and unknown ages map to OTHER.
AGE_BANDS = {"65+": 65, "45-64": 45, "30-44": 30, "18-29": VOTING_AGE}
GENDERS = ("female", "male")
OTHER = "other"


def concat_non_null(separator: str, *parts: Column) -> Column:
    """Concatenate the non-null parts, including empty strings. Return null if all are null."""
    return F.when(F.coalesce(*parts).isNotNull(), F.concat_ws(separator, *parts))


def full_name(name: Column) -> Column:
    """Format a profile's name struct as ``first last``."""
    return concat_non_null(" ", name["first"], name["last"])


def postal_address(location: Column) -> Column:
    """Format a profile's location struct as ``number street, city, state, country``."""
    street = location["street"]
    return concat_non_null(
        ADDRESS_SEPARATOR,
        concat_non_null(" ", street["number"].cast("string"), street["name"]),
        location["city"],
        location["state"],
        location["country"],
    )


def has_location(address: Column) -> Column:
    """Check whether an address has at least four parts (the last three: city, state, country)."""
    return F.substring_index(address, ADDRESS_SEPARATOR, -3) != address


def parse_location(address: Column) -> dict[str, Column]:
    """Extract country, state and city verbatim. All are null if the address has no location."""

    def get_part(position_from_end: int) -> Column:
        suffix = F.substring_index(address, ADDRESS_SEPARATOR, -position_from_end)
        return F.when(
            has_location(address), F.substring_index(suffix, ADDRESS_SEPARATOR, 1)
        )

    return {"country": get_part(1), "state": get_part(2), "city": get_part(3)}


def age_band(age: Column) -> Column:
    """Bucket an age into one of ``AGE_BANDS``, or ``OTHER``."""
    bands = (F.when(age >= min_age, band) for band, min_age in AGE_BANDS.items())
    return F.coalesce(*bands, F.lit(OTHER))


def gender_group(gender: Column) -> Column:
    """Trim and lowercase a gender, mapping values not in ``GENDERS`` to ``OTHER``."""
    normalized = F.lower(F.trim(gender))
    return F.when(normalized.isin(*GENDERS), normalized).otherwise(OTHER)


def normalize_name(name: Column) -> Column:
    """Lowercase a name and remove its spaces."""
    return F.replace(F.lower(name), F.lit(" "))


def comparable_email(email: Column) -> Column:
    """Trim and lowercase an email address. Return null for placeholders without an ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def comparable_phone(phone: Column) -> Column:
    """Strip non-digits from a phone number. Return null for placeholders with no nonzero digit."""
    return F.when(phone.rlike("[1-9]"), F.regexp_replace(phone, "[^0-9]+", ""))
