"""Parse the free-form variants JSON of products into typed elements.

The stored text may be SQL null, JSON null, an empty array, a lone object,
cut-off text, or an array of objects using English (size, color, colorLabel,
stock) or French (taille, couleur, stock) keys, with numeric sizes and stock
sometimes written as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from etalage.functions.columns import strip_ws

# Every key a variant element may carry, read as text so numbers keep their digits.
ELEMENT_TEXT_SCHEMA = ("size string, taille string, color string, couleur string, "
                       "colorLabel string, stock string")
ELEMENT_INT_STOCK_SCHEMA = "stock int"
VARIANT_ELEMENT_TYPE = ("struct<pos:int,size:string,color:string,"
                        "color_label:string,stock:int>")


def json_array_elements(text: Column) -> Column:
    """Elements of a JSON array as JSON text; null unless text is a JSON array."""
    return F.when(F.json_array_length(text).isNotNull(),
                  F.from_json(text, ArrayType(StringType())))


def _typed_stock(raw_elem: Column) -> Column:
    as_int = F.from_json(raw_elem, ELEMENT_INT_STOCK_SCHEMA)["stock"]
    as_text = F.from_json(raw_elem, ELEMENT_TEXT_SCHEMA)["stock"]
    return F.coalesce(as_int, F.when(as_text.rlike(r"^[0-9]+$"), as_text.try_cast("int")))


def variant_elements(text: Column) -> Column:
    """Array of struct<pos, size, color, color_label, stock> for object elements.

    pos is the element's 0-based index in the stored array; size falls back to
    taille and color to couleur; text is trimmed; stock is an integer when it is
    a JSON integer or digit text, else null.
    """
    indexed = F.transform(json_array_elements(text),
                          lambda e, i: F.struct(i.alias("pos"), e.alias("raw")))
    objects = F.filter(indexed, lambda x: strip_ws(x["raw"]).startswith("{"))

    def element(x: Column) -> Column:
        parsed = F.from_json(x["raw"], ELEMENT_TEXT_SCHEMA)
        return F.struct(
            x["pos"].cast("int").alias("pos"),
            strip_ws(F.coalesce(parsed["size"], parsed["taille"])).alias("size"),
            strip_ws(F.coalesce(parsed["color"], parsed["couleur"])).alias("color"),
            strip_ws(parsed["colorLabel"]).alias("color_label"),
            _typed_stock(x["raw"]).alias("stock"),
        )

    return F.transform(objects, element)


def variant_info_fields(text: Column) -> tuple[Column, Column]:
    """(size, color) of an order line's variant_info JSON, either key language."""
    parsed = F.from_json(text, "size string, taille string, color string, couleur string")
    return (F.coalesce(parsed["size"], parsed["taille"]),
            F.coalesce(parsed["color"], parsed["couleur"]))
