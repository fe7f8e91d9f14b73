"""Business codes and constants of the packhouse ERP.

All values are defaults; the jobs take them as parameters so a site can
override them without code changes.
"""

from __future__ import annotations

import datetime as dt

# Crop code of a season, from a word in the season's name (checked in this
# order, case-insensitively): grape, avocado, blueberry.
SEASON_NAME_CROPS = (("UVA", "2"), ("PALTA", "3"), ("ARANDANO", "4"))

# Default reporting period (one production day) and crop code.
DEFAULT_START = dt.date(2026, 1, 21)
DEFAULT_END = dt.date(2026, 1, 21)
DEFAULT_CROP = "2"

# Article types.
ARTICLE_PALLET = 0
ARTICLE_BOX = 1
ARTICLE_PRODUCT = 2

# Movement direction and document types of the stock ledger.
DIRECTION_IN = 0
DIRECTION_OUT = 1
DOC_MANUAL = 0
DOC_RECEPTION = 2
DOC_PRODUCTION = 5
DOC_SHIPMENT = 9
DOC_RELOCATION = 17
VALID_DOC_TYPES = (0, 2, 5, 9, 17)

# Reservation kind of a sale.
RESERVATION_SALE = 1

# Batch attribute ids: harvest date (text) and field guide number.
ATTR_HARVEST_DATE = 50000057
ATTR_GUIDE_NO = 50000210

# Plant codes searched in names. Warehouse names are tested P2 first, line
# codes P1 first (a transit warehouse is named "P1-P2 TRANSITO", a shared
# packing line "P1-P2-L09").
WAREHOUSE_PLANT_ORDER = ("P2", "P1", "P3")
LINE_PLANT_ORDER = ("P1", "P2", "P3")

# Dump queue status labels; any other code is "S/E".
QUEUE_STATUS_LABELS = {0: "EN COLA", 1: "ACTIVO", 2: "CONSUMIENDO", 3: "FINALIZADA"}
QUEUE_STATUS_OTHER = "S/E"

# Entity type of a dump queue entry that is a pallet with a serial.
ENTITY_SERIAL = 3

# Forecast version labels; any other number is shown as text.
FORECAST_VERSION_LABELS = {1: "Proyeccion", 2: "Confirmacion", 3: "Actualizacion"}

# Forecast form template and season.
FORECAST_TEMPLATE = "1456"
SEASON_START = dt.date(2025, 11, 1)
SEASON_END = dt.date(2026, 4, 30)

# Work before this time of day belongs to the previous process day.
DAY_CUTOFF = dt.time(6, 0, 0)

# Load conversions: kilos per equivalent export box, pallets per container.
KG_PER_BOX = "8.2"
PALLETS_PER_CONTAINER = 20

# Stock report: packing warehouses searched for export boxes, the box-name
# prefix, the earliest build date, and the margin around the build dates.
STOCK_WAREHOUSES = (76, 77, 78, 79, 82, 83)
EXPORT_BOX_PREFIX = "EMP/"
STOCK_BUILT_AFTER = dt.date(2025, 10, 1)
STOCK_WINDOW_MARGIN_DAYS = 3

# Stock report exclusions (case-insensitive contains).
EXCLUDED_LOCATION_WORDS = ("DESPACHO", "TUNEL", "PACKING")
EXCLUDED_PRODUCT_WORDS = ("MERCADO NACIONAL", "DESCARTE", "MATERIA SECA", "VIDA ANAQUEL")
EXCLUDED_SIZE_WORDS = ("MCDO NACIONAL",)
DISPATCHED_CONTAINER_WORD = "DESPACHADO"

# Storage zone rules, first match wins: (text contained in the location
# name, zone label). TUNEL 01..16 map to themselves.
ZONE_RULES = (
    [(f"TUNEL {n:02d}", f"TUNEL {n:02d}") for n in range(1, 17)]
    + [
        ("PSM1-C01", "CAMARA 1"),
        ("CAMARA 01", "CAMARA 1"),
        ("CAMARA 02", "CAMARA 2"),
        ("CAMARA 03", "CAMARA 3"),
        ("CAMARA 04", "CAMARA 4"),
        ("CAMARA 05", "CAMARA 5"),
        ("CAMARA 06", "CAMARA 6"),
        ("CAMARA DE SALDOS", "CAMARA SALDOS"),
        ("DESPACHO", "ZONA DESPACHO"),
    ]
)

# Room capacity in pallets, first match wins: (plants, text contained in
# the location name, capacity).
CAPACITY_RULES = (
    (("P1", "P2"), "CAMARA 1", 140),
    (("P1", "P2"), "CAMARA 3", 320),
    (("P1", "P2"), "CAMARA 4", 420),
    (("P1", "P2"), "CAMARA 5", 240),
    (("P3",), "CAMARA 01", 420),
    (("P3",), "CAMARA 02", 400),
    (("P3",), "CAMARA 03", 420),
    (("P3",), "CAMARA 04", 240),
    (("P3",), "CAMARA 05", 100),
    (("P3",), "DESPACHO", 160),
)

# As-of time of the stock ageing (never the clock).
STOCK_AS_OF = dt.datetime(2026, 3, 22, 0, 1)

# Recall default estate.
RECALL_ESTATE = "F01"
