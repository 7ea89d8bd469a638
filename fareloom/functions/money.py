"""Monetary arithmetic. Amounts stay decimal, are summed exactly and are rounded once at the end."""

from dataclasses import dataclass
from decimal import Decimal

MAX_AMOUNT = "9999999999.99"


def round_money(amount: str) -> str:
    """Round ``amount`` to two decimal places, with halves rounded away from zero."""
    return f"CAST(round({amount}, 2) AS DECIMAL(18, 2))"


def money_sum(amount: str) -> str:
    """Build a SQL aggregate for the rounded sum of non-null amounts, or 0 if there are none."""
    return round_money(f"coalesce(sum({amount}), 0)")


@dataclass(frozen=True)
class PayTerms:
    """The commission and costs the fleet deducts from a fare. Defaults are the current terms."""

    commission: Decimal = Decimal("0.2")
    fuel_price_per_litre: Decimal = Decimal("47.26")
    litres_per_100_km: Decimal = Decimal("7")
    wear_per_km: Decimal = Decimal("5")

    @property
    def cost_per_km(self) -> Decimal:
        return (
            self.fuel_price_per_litre * self.litres_per_100_km / 100 + self.wear_per_km
        )

    def net_fare(self, price: str, distance: str) -> str:
        """Build SQL for a driver's unrounded ride earnings: fare minus commission, fuel and wear."""
        return (
            f"({1 - self.commission:f} * {price} - {self.cost_per_km:f} * {distance})"
        )


STANDARD_TERMS = PayTerms()
