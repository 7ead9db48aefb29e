"""A common interface to the silver tables, whether stored or derived on demand."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from tillhouse.silver import cleaning
from tillhouse.silver.promotions import join_calendar, build_promotion_calendar
from tillhouse.silver.sales import (
    enrich_sales,
    order_lines,
    apply_best_offer,
    with_amounts,
)
from tillhouse.sources.lake import Layer
from tillhouse.sources.scratch import materialize

SALES_ENRICHED = "sales_enriched"
PROMOTION_RESOLUTION = "promotion_resolution"

_DERIVED_AMOUNTS = (
    "gross_amount",
    "calculated_discount_amount",
    "calculated_net_amount",
)


def clean_name(table: str) -> str:
    """Return the name of the cleaned silver table for a source table."""
    return f"{table}_clean"


class Silver:
    """Cleaned tables and the sales lines derived from them.

    `clean` returns the cleaned rows of a source table by name; tables are opened lazily.
    Sales lines are derived from those tables unless `stored_lines` supplies them.
    """

    def __init__(
        self,
        clean: Callable[[str], DataFrame],
        stored_lines: Callable[[], DataFrame] | None = None,
    ):
        self.clean = cache(clean)
        self._stored_lines = stored_lines

    @classmethod
    def from_raw(cls, read_raw: Callable[[str], DataFrame]) -> "Silver":
        """Derive silver lazily from a raw reader, such as `feed.snapshot` or `lake.bronze.read`."""
        return cls(lambda table: cleaning.clean(table, read_raw(table)))

    @classmethod
    def stored(cls, layer: Layer) -> "Silver":
        """Return a view of the stored silver layer."""
        return cls(
            lambda table: layer.read(clean_name(table)), layer[SALES_ENRICHED].read
        )

    @classmethod
    def changed_since(cls, layer: Layer, versions: Mapping[str, int]) -> "Silver":
        """Return a view of the dimension members and lines written after the given table versions.

        Orders are read in full because the date dimension must cover all of them.
        """

        def read(name: str) -> DataFrame:
            since_version = 0 if name == clean_name("orders") else versions.get(name, 0)
            return layer[name].read_since(since_version)

        return cls(lambda table: read(clean_name(table)), lambda: read(SALES_ENRICHED))

    @property
    def has_stored_lines(self) -> bool:
        """Whether `lines` reads from storage instead of joining and pricing."""
        return self._stored_lines is not None

    def calendar(self) -> DataFrame:
        """Build the calendar of top-ranked promotions per product and period."""
        return build_promotion_calendar(self.clean("promotions"), self.clean("orders"))

    def unpriced_lines(self) -> DataFrame:
        """Return order items joined to their orders, for jobs that don't need promotions."""
        return order_lines(self.clean("order_items"), self.clean("orders"))

    def lines(self) -> DataFrame:
        """Return order items with their orders, best promotions and computed amounts."""
        if self._stored_lines:
            return self._stored_lines()
        with_offers = join_calendar(self.unpriced_lines(), self.calendar())
        return apply_best_offer(cleaning.recompute_derived_columns(with_offers))

    def priced_once(self) -> "Silver":
        """Return a view with its lines materialized in scratch space, for reuse across jobs.

        Only the id, code and discount percentage of each line's `promotion` are kept.
        """
        lines = materialize(self.lines().drop("promotion", *_DERIVED_AMOUNTS))
        return Silver(
            self.clean, lambda: with_amounts(cleaning.recompute_derived_columns(lines))
        )

    def enriched_lines(self) -> DataFrame:
        """Recompute the priced lines with customer, product and store attributes."""
        return enrich_sales(
            self.clean("order_items"),
            self.clean("orders"),
            self.calendar(),
            self.clean("customers"),
            self.clean("products"),
            self.clean("stores"),
        )
