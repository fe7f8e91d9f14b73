"""The twelve packhouse tables, read from Parquet with declared schemas.

Each table is one Parquet file or folder ``<root>/<name>.parquet``. Reading
with the declared schema keeps column types stable across exports and lets
Catalyst push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_Q = T.DecimalType(13, 3)
_W = T.DecimalType(12, 3)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TABLES: dict[str, T.StructType] = {
    "families": _schema(
        ("family_id", T.LongType()), ("parent_id", T.LongType()), ("code", T.StringType()), ("name", T.StringType())
    ),
    "articles": _schema(
        ("article_id", T.LongType()),
        ("code", T.StringType()),
        ("name", T.StringType()),
        ("article_type", T.IntegerType()),
        ("family_id", T.LongType()),
        ("stock_unit", T.StringType()),
        ("serial_tracked", T.BooleanType()),
        ("raw_material", T.BooleanType()),
        ("box_kg", T.DecimalType(10, 3)),
        ("tare_kg", _Q),
        (
            "traits",
            T.ArrayType(
                _schema(("trait_id", T.LongType()), ("kind", T.IntegerType()), ("value", T.StringType()), ("dated_at", _TS))
            ),
        ),
    ),
    "locations": _schema(
        ("location_id", T.LongType()),
        ("warehouse_id", T.LongType()),
        ("warehouse_code", T.StringType()),
        ("warehouse_name", T.StringType()),
        ("location_code", T.StringType()),
        ("location_name", T.StringType()),
        ("zones", T.IntegerType()),
    ),
    "plots": _schema(
        ("plot_id", T.LongType()),
        ("plot_code", T.StringType()),
        ("lot_id", T.LongType()),
        ("lot_code", T.StringType()),
        ("lot_name", T.StringType()),
        ("lot_description", T.StringType()),
        ("estate_id", T.LongType()),
        ("estate_code", T.StringType()),
        ("estate_name", T.StringType()),
        ("site_id", T.IntegerType()),
        ("zone_name", T.StringType()),
        ("crop_code", T.StringType()),
        ("species", T.StringType()),
        ("variety", T.StringType()),
        ("box_factor", T.DecimalType(10, 3)),
    ),
    "batches": _schema(
        ("batch_id", T.LongType()),
        ("article_id", T.LongType()),
        ("plot_id", T.LongType()),
        ("brand", T.StringType()),
        ("series", T.StringType()),
        ("number", T.LongType()),
        ("batch_date", _TS),
        ("built_at", _TS),
        ("attrs", T.ArrayType(_schema(("attr_id", T.IntegerType()), ("value", T.StringType())))),
    ),
    "receptions": _schema(
        ("reception_line_id", T.LongType()),
        ("doc_id", T.LongType()),
        ("doc_series", T.StringType()),
        ("doc_number", T.LongType()),
        ("doc_date", _TS),
        ("created_at", _TS),
        ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()),
        ("batch_id", T.LongType()),
        ("pallet_id", T.LongType()),
        ("article_id", T.LongType()),
        ("crate_article_id", T.LongType()),
        ("boxes", T.IntegerType()),
        ("quantity", _Q),
        ("net_kg", _W),
        ("gross_kg", _W),
        ("warehouse_id", T.LongType()),
        ("location_id", T.LongType()),
        ("plot_id", T.LongType()),
    ),
    "pallet_items": _schema(
        ("item_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("article_id", T.LongType()),
        ("pallet_id", T.LongType()),
        ("serial", T.StringType()),
        ("location_id", T.LongType()),
        ("line_code", T.StringType()),
        ("palletizer", T.StringType()),
        ("built_at", _TS),
        ("quantity", _Q),
        ("boxes", _Q),
        ("net_kg", _W),
        ("gross_kg", _W),
        ("origins", T.ArrayType(_schema(("batch_id", T.LongType()), ("quantity", _Q)))),
        ("rework_serials", T.ArrayType(T.StringType())),
    ),
    "dump_queue": _schema(
        ("queue_id", T.LongType()),
        ("entry_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("pallet_id", T.LongType()),
        ("entity_type", T.IntegerType()),
        ("dump_point", T.IntegerType()),
        ("line_code", T.StringType()),
        ("status", T.IntegerType()),
        ("queued_at", _TS),
        ("started_at", _TS),
        ("ended_at", _TS),
        ("quantity", _Q),
        ("boxes", T.IntegerType()),
        ("available", _Q),
    ),
    "order_lines": _schema(
        ("order_line_id", T.LongType()),
        ("order_id", T.LongType()),
        ("order_series", T.StringType()),
        ("order_no", T.LongType()),
        ("order_date", _TS),
        ("ship_date", _TS),
        ("delivery_date", _TS),
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("ship_address", T.StringType()),
        ("country", T.StringType()),
        ("order_warehouse_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("line_kind", T.StringType()),
        ("pack_spec_code", T.StringType()),
        ("pack_spec_name", T.StringType()),
        ("boxes_per_pallet", T.IntegerType()),
        ("line_warehouse_id", T.LongType()),
        ("container_no", T.StringType()),
        ("container_status", T.StringType()),
        ("port", T.StringType()),
        ("exit_plant", T.StringType()),
        ("external_code", T.StringType()),
    ),
    "reservations": _schema(
        ("reservation_id", T.LongType()),
        ("order_line_id", T.LongType()),
        ("item_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("pallet_id", T.LongType()),
        ("kind", T.IntegerType()),
        ("reserved_at", _TS),
        ("quantity", _Q),
        ("shipment_no", T.StringType()),
        ("shipped_at", _TS),
    ),
    "stock_moves": _schema(
        ("move_line_id", T.LongType()),
        ("move_id", T.LongType()),
        ("moved_at", _TS),
        ("logged_at", _TS),
        ("doc_type", T.IntegerType()),
        ("direction", T.IntegerType()),
        ("move_code", T.StringType()),
        ("warehouse_id", T.LongType()),
        ("location_id", T.LongType()),
        ("item_id", T.LongType()),
        ("batch_id", T.LongType()),
        ("pallet_id", T.LongType()),
        ("article_id", T.LongType()),
        ("quantity", _Q),
        ("note", T.StringType()),
    ),
    "form_answers": _schema(
        ("answer_id", T.LongType()),
        ("record_id", T.LongType()),
        ("record_no", T.StringType()),
        ("template_ref", T.StringType()),
        ("template_version", T.LongType()),
        ("recorded_at", _TS),
        ("technician", T.StringType()),
        ("group_code", T.StringType()),
        ("concept_code", T.StringType()),
        *[(f"answer{i}", T.StringType()) for i in range(1, 11)],
    ),
}


# Lists that other systems keep; the loader of the packhouse's own exports leaves them as they are.
LISTS: dict[str, T.StructType] = {
    "seasons": _schema(("season_id", T.LongType()), ("name", T.StringType()), ("start_date", T.DateType()), ("end_date", T.DateType())),
    "product_box_standard_weights": _schema(("product_id", T.LongType()), ("box_id", T.LongType()), ("kg", T.DecimalType(10, 3))),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one table with its declared schema, columns in declared order."""
    schema = (TABLES | LISTS)[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).receptions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def replaced(self, **frames: DataFrame) -> Tables:
        """The same tables with some of them replaced."""
        other = Tables(self.spark, self.root)
        other._frames = self._frames | frames
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES | LISTS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]
