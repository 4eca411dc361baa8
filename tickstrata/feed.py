"""Price feed configuration: payload fields and accepted values."""

from __future__ import annotations

from dataclasses import dataclass

# Quote timestamps are epoch seconds up to 2100-01-01; larger values are in another unit or invalid.
MAX_EPOCH_SECONDS = 4_102_444_800


@dataclass(frozen=True)
class Currency:
    """A quote currency and the payload fields that hold its price and its rolling 24-hour volume."""

    code: str
    price_field: str
    volume_field: str

    @classmethod
    def named(cls, code: str) -> Currency:
        """Create a currency whose fields follow the ``price_<code>`` / ``volume_<code>`` convention."""
        return cls(code.upper(), f"price_{code.lower()}", f"volume_{code.lower()}")


@dataclass(frozen=True)
class Feed:
    """Configuration shared by all jobs that process a feed.

    ``zone`` is the time zone used to derive a quote's trade date. ``accepted_assets`` and ``max_price`` are
    enforced by the data tests. Assets are priced against ``lead_asset`` and compared in ``base_currency``.
    Each message produces one silver row per entry in ``currencies``, plus one per entry in
    ``optional_currencies`` for which it has a price.
    """

    source: str = "quotefeed"
    zone: str = "Australia/Melbourne"
    currencies: tuple[Currency, ...] = (Currency.named("AUD"), Currency.named("USD"))
    accepted_assets: tuple[str, ...] = ("bitcoin", "ethereum")
    lead_asset: str = "bitcoin"
    base_currency: str = "USD"
    max_price: float = 500_000.0
    optional_currencies: tuple[Currency, ...] = ()

    @property
    def currency_codes(self) -> list[str]:
        """Currency codes, in configured order."""
        return [currency.code for currency in self.currencies]

    @property
    def counter_currency(self) -> str:
        """The currency used for exchange rate monitoring: the first non-base currency, falling back to the base."""
        return next(
            (code for code in self.currency_codes if code != self.base_currency),
            self.base_currency,
        )

    @property
    def price_fields(self) -> list[str]:
        """Distinct price fields in the payload."""
        return list(dict.fromkeys(currency.price_field for currency in self.currencies))

    @property
    def measure_fields(self) -> list[str]:
        """Distinct numeric fields in the payload: prices first, then volumes."""
        return list(
            dict.fromkeys(
                [
                    *self.price_fields,
                    *(currency.volume_field for currency in self.currencies),
                ]
            )
        )


DEFAULT_FEED = Feed()
