"""Market profiles and city settings.

The sale and rent markets share almost every rule; where they differ, the
difference lives here as data, so each operator is written once and takes a
``Market``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Centre of Prague used for the distance feature (Old Town).
CITY_CENTRE = (50.087, 14.421)
# Point used when a coordinate or a valuation request cannot be located.
DEFAULT_POINT = (50.088, 14.420)
# Mean Earth radius in kilometres for the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Portal code lists (integer code -> label), exactly as the portal defines them.
LAYOUT_CODES = {
    2: "1+kk", 3: "1+1", 4: "2+kk", 5: "2+1", 6: "3+kk", 7: "3+1", 8: "4+kk",
    9: "4+1", 10: "5+kk", 11: "5+1", 12: "6+kk", 13: "6+1", 16: "Atypický",
}
BUILDING_TYPE_CODES = {
    1: "Cihlová", 2: "Panelová", 3: "Smíšená", 4: "Skeletová", 5: "Kamenná",
    6: "Dřevostavba", 7: "Jiná",
}
OWNERSHIP_CODES = {1: "Osobní", 2: "Družstevní", 3: "Státní/obecní", 4: "Ostatní"}
CONDITION_CODES = {
    1: "Velmi dobrý", 2: "Dobrý", 3: "Špatný", 4: "Panel", 5: "Cihlový",
    6: "Novostavba", 7: "Před rekonstrukcí", 8: "Po rekonstrukci", 9: "Projekt",
}
FURNISHING_CODES = {1: "Vybavený", 2: "Částečně vybavený", 3: "Nevybavený"}

# Energy label letters and their ordinal rank; anything else ranks as D.
ENERGY_RANKS = {"A": 1, "B": 2, "C": 3, "D": 4, "E": 5, "F": 6, "G": 7}
ENERGY_RANK_UNKNOWN = 4

# Values a yes/no attribute must spell (lower-cased) to count as yes.
YES_WORDS = ("ano", "true", "1", "yes")

NUMERIC_FEATURES = (
    "usable_area", "floor", "latitude", "longitude", "distance_to_center_km", "energy_num",
)
BASE_CATEGORICALS = ("disposition", "district", "neighborhood", "building_type", "building_condition")
FLAG_FEATURES = ("lift", "garage", "has_outdoor")


@dataclass(frozen=True)
class Market:
    """Everything that differs between the sale and the rent market."""

    name: str
    table: str
    target: str
    unit_price: str
    predicted: str
    url_segment: str
    serving_cap: int
    train_target_range: tuple[int, int]
    train_area_range: tuple[int, int]
    min_training_rows: int | None
    extra_categoricals: tuple[str, ...]
    breakdown_column: str
    display_scale: float
    request_area_default: float
    # Detail attribute names tried for the living area, in order; "summary"
    # stands for the list-page value.
    area_chain: tuple[str, ...]
    # Detail attribute names tried for the balcony flag, in order.
    balcony_chain: tuple[str, ...]
    # Whether the title's layout (e.g. "2+kk") overrides the layout code at ingest.
    layout_from_title: bool
    # Whether the stored layout is used as a model feature before the title's.
    stored_layout_feature: bool
    # Title when neither summary nor detail has one.
    missing_title: str | None
    # Columns an upsert overwrites for a known listing.
    mutable_columns: tuple[str, ...]

    @property
    def categoricals(self) -> tuple[str, ...]:
        return BASE_CATEGORICALS + self.extra_categoricals

    @property
    def feature_columns(self) -> tuple[str, ...]:
        return NUMERIC_FEATURES + self.categoricals + FLAG_FEATURES


_COMMON_MUTABLE = (
    "updated_at", "price_note", "title", "description", "usable_area", "district", "address_full",
    "latitude", "longitude", "floor", "building_condition", "energy_class", "photo_count", "tags",
)

SALE = Market(
    name="sale",
    table="flats",
    target="price",
    unit_price="price_per_m2",
    predicted="predicted_price",
    url_segment="prodej",
    serving_cap=45_000_000,
    train_target_range=(100_000, 35_000_000),
    train_area_range=(10, 250),
    min_training_rows=None,
    extra_categoricals=("ownership_type",),
    breakdown_column="building_condition",
    display_scale=1e6,
    request_area_default=40.0,
    area_chain=("summary", "Plocha", "Užitná plocha"),
    balcony_chain=("Balkon",),
    layout_from_title=False,
    stored_layout_feature=False,
    missing_title=None,
    mutable_columns=_COMMON_MUTABLE + ("price", "price_per_m2"),
)

RENT = Market(
    name="rent",
    table="rentals",
    target="monthly_rent",
    unit_price="rent_per_m2",
    predicted="predicted_rent",
    url_segment="pronajem",
    serving_cap=100_000,
    train_target_range=(3_000, 100_000),
    train_area_range=(10, 300),
    min_training_rows=20,
    extra_categoricals=("furnished", "location_type"),
    breakdown_column="furnished",
    display_scale=1e3,
    request_area_default=50.0,
    area_chain=("Užitná ploch", "Užitná plocha", "Plocha", "summary"),
    balcony_chain=("Balkón", "Balkon"),
    layout_from_title=True,
    stored_layout_feature=True,
    missing_title="",
    mutable_columns=_COMMON_MUTABLE + ("monthly_rent", "rent_per_m2", "furnished"),
)

MARKETS = (SALE, RENT)


def market(name: str) -> Market:
    """Look up a market profile by name ('sale' or 'rent')."""
    for m in MARKETS:
        if m.name == name:
            return m
    raise ValueError(f"unknown market {name!r}")
