"""Business rules for products and sales: weights, delivery classes, channels and revenue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.numbers import UNSIGNED_DECIMAL
from tillstar.functions.text import JUNK_PATTERN

# Conversion factors to kilograms; one millilitre is treated as one gram.
KILOGRAMS_PER_UNIT = {
    "kg": Decimal("1"),
    "g": Decimal("0.001"),
    "ml": Decimal("0.001"),
    "oz": Decimal("0.0283495"),
}

# Inclusive lower bound of each delivery class, in kilograms.
WEIGHT_CLASSES = {"Light": 0, "Mid_sized": 2, "Heavy": 40, "Truck_Required": 140}

WEB_STORE_TYPE = "Web Portal"
REMOVED_STATUS = "Removed"

# Capture groups: pack count, amount and unit.
_WEIGHT_PATTERN = rf"\A *+(?:([0-9]++) *+x *+)?({UNSIGNED_DECIMAL}) *+({'|'.join(KILOGRAMS_PER_UNIT)})?[ .]*+\z"


def weight_to_kg(weight: Column, multiply_packs: bool = True) -> Column:
    """Convert a weight such as ``250g``, ``16oz`` or ``12 x 100g`` to exact decimal kilograms.

    The unit defaults to kilograms. Junk and unparseable values yield null, as do multipacks when
    ``multiply_packs`` is false.
    """
    packs, amount, unit = (
        F.regexp_extract(weight, _WEIGHT_PATTERN, group) for group in (1, 2, 3)
    )
    factors = F.create_map(
        *(F.lit(part) for item in KILOGRAMS_PER_UNIT.items() for part in item)
    )
    one = F.lit(Decimal(1))
    # Ten consecutive digits match JUNK_PATTERN, so these types fit valid weights without rounding.
    kilograms = (
        F.coalesce(packs.try_cast("decimal(9,0)"), one)
        * amount.try_cast("decimal(18,9)")
        * F.coalesce(F.try_element_at(factors, unit), one)
    )
    is_valid = ~weight.rlike(JUNK_PATTERN)
    return F.when(is_valid if multiply_packs else is_valid & (packs == ""), kilograms)


def weight_class(kilograms: Column) -> Column:
    """Return the delivery class for a weight; null for null input."""
    heaviest_first = reversed(WEIGHT_CLASSES.items())
    return F.coalesce(
        *(F.when(kilograms >= min_kg, name) for name, min_kg in heaviest_first)
    )


def availability_flag(status: Column) -> Column:
    """Return false only for products marked as removed; an unknown status counts as available."""
    return ~status.eqNullSafe(REMOVED_STATUS)


def sales_channel(store_type: Column) -> Column:
    """Return ``Web`` for the web store and ``Offline`` for any other store type, including null."""
    return F.when(store_type == WEB_STORE_TYPE, "Web").otherwise("Offline")


def line_revenue(quantity: Column, price: Column) -> Column:
    """Multiply quantity by unit price without rounding; null if either is null."""
    return quantity * price
