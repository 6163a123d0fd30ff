"""Declarative specs of the twelve retail entities kept as current-state snapshots.

Each spec names the load-history table, the business key and the ordered output columns of
its snapshot. Input columns resolve case-insensitively; ``sources`` maps an output name to a
differently spelled input column (both region columns become ``region_name``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class EntitySpec:
    name: str
    keys: tuple[str, ...]
    columns: tuple[str, ...]
    sources: dict[str, str] = field(default_factory=dict)
    version: str = "load_date"

    @property
    def table(self) -> str:
        return f"input_{self.name}"

    @property
    def snapshot(self) -> str:
        return f"{self.name}_current"

    @property
    def payload(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.keys)

    def conform(self, history: DataFrame, keep_version: bool = True) -> DataFrame:
        """Select the spec's columns from a history under their output names."""
        by_lower = {c.lower(): c for c in history.columns}
        names = list(self.columns) + ([self.version] if keep_version else [])
        out = []
        for name in names:
            found = by_lower[self.sources.get(name, name).lower()]
            # Alias only real renames: identical subplans then stay identical wherever they
            # occur in a plan, so Spark can share their exchanges.
            out.append(F.col(f"`{found}`") if found == name else F.col(f"`{found}`").alias(name))
        return history.select(*out)


INVENTORY = EntitySpec(
    "inventory",
    keys=("location_code", "product_code", "date_id"),
    columns=("location_code", "product_code", "date_id", "stock_quantity", "stock_quantity_unit"),
)
LOCATION = EntitySpec(
    "location",
    keys=("location_code",),
    columns=(
        "location_code", "location_desc", "location_category_name", "city", "county",
        "region_name", "country", "capacity", "channel",
    ),
)
PASSENGER = EntitySpec(
    "passenger",
    keys=("tarihid", "region_name", "giriscikis"),
    columns=("tarihid", "region_name", "giriscikis", "yolcusayisi"),
)
PRICE = EntitySpec(
    "price",
    keys=("product_code", "channel", "location_code", "start_date_id", "end_date_id", "update_date_id"),
    columns=(
        "product_code", "channel", "location_code", "price_type", "price", "currency",
        "start_date_id", "end_date_id", "update_date_id", "price_unit",
    ),
)
PRODUCT = EntitySpec(
    "product",
    keys=("product_code",),
    columns=(
        "product_code", "product_desc", "status", "product_brand", "product_brand_type",
        "create_date_id", "activation_date_id", "exit_date_id",
        "hierarchy_1_code", "hierarchy_2_code", "hierarchy_3_code", "hierarchy_4_code",
        "hierarchy_1_desc", "hierarchy_2_desc", "hierarchy_3_desc", "hierarchy_4_desc",
        "year", "limit_category_code", "limit_category_desc", "arrival_limit", "arrival_unit_desc",
        "departure_limit", "departure_unit_desc", "main_measure_desc", "main_measure_value",
        "category_code", "category_name", "is_delist", "product_color", "alcohol_degree",
        "is_travelkit",
    ),
)
PRODUCT_MARKET_PRICE = EntitySpec(
    "product_market_price",
    keys=("TarihID", "UrunKod", "FiyatLokasyonID"),
    columns=("TarihID", "UrunKod", "FiyatLokasyonID", "PiyasaTLTutar"),
)
PROMOTION = EntitySpec(
    "promotion",
    keys=("receipt_date", "product_code", "promotion_id", "promotion_type_id", "promotion_code"),
    columns=(
        "receipt_date", "product_code", "promotion_id", "promotion_type_id", "promotion_code",
        "promotion_name", "promotion_description", "quantity", "discount_amount_sales",
        "currency_code", "integration_type_id",
    ),
)
SALES = EntitySpec(
    "sales",
    keys=("product_code", "location_code", "sales_date"),
    columns=(
        "product_code", "location_code", "sales_date", "sales_quantity", "sales_quantity_unit",
        "sales_revenue", "purchase_amount", "currency_code",
    ),
)
SUPPLIER = EntitySpec(
    "supplier",
    keys=("product_id", "supplier_code"),
    columns=("product_id", "supplier_code", "supplier_name", "leadtime"),
)
EMPLOYEE_COUNT = EntitySpec(
    "employee_count",
    keys=("region_name", "AyId"),
    columns=("region_name", "AyId", "SatisKisiSayisi"),
    sources={"region_name": "Region_Name"},
)
CASH_REGISTER_COUNT = EntitySpec(
    "cash_register_count",
    keys=("location_code",),
    columns=("location_code", "count_of_cash_register"),
)
LOCATION_AREA = EntitySpec(
    "location_area",
    keys=("region_name", "GirisCikis"),
    columns=("region_name", "GirisCikis", "MagazaMetrekare"),
    sources={"region_name": "Region_Name"},
)

ENTITIES: dict[str, EntitySpec] = {
    s.name: s
    for s in (
        INVENTORY, LOCATION, PASSENGER, PRICE, PRODUCT, PRODUCT_MARKET_PRICE, PROMOTION,
        SALES, SUPPLIER, EMPLOYEE_COUNT, CASH_REGISTER_COUNT, LOCATION_AREA,
    )
}
