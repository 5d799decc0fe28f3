"""Edits of the variant arrays that products carry as JSON text.

An edit names a position in the array as earlier edits left it, so a removal moves
everything behind it. The edits of one product therefore act one after another: a
product and its edits are sorted next to each other, and one pass folds the edits over
the array. Memory holds one product's array, however many edits it gets, and only
products with edits take part.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.packaging import share_package

RESULT_SCHEMA = "record string, id bigint, store string, product_id bigint, outcome string, edits bigint, applied bigint, variants string"
_FRENCH_KEYS = {"size": "taille", "color": "couleur"}


def _key(element: dict, name: str) -> str:
    """The key under which an element holds its size or colour: the English one, unless it uses only the French one."""
    french = _FRENCH_KEYS.get(name)
    return french if name not in element and french in element else name


def _value(element: dict, name: str) -> str:
    return str(element.get(_key(element, name)) or "").strip()


def _stock(element: dict) -> int:
    """Stock as a whole number; missing or unreadable stock counts as 0."""
    text = str(element.get("stock")).strip()
    return int(text) if text.isascii() and text.isdigit() else 0


def to_json(elements: list) -> str:
    text = json.dumps(elements, ensure_ascii=False, separators=(",", ":"))
    # Half of a surrogate pair can't be stored as UTF-8 and stays escaped.
    return text if not any("\ud800" <= c <= "\udfff" for c in text) else json.dumps(elements, separators=(",", ":"))


class VariantArray:
    """One product's variants while its edits are applied. Labels and other keys of an element are kept."""

    def __init__(self, text: str | None):
        try:
            found = json.loads(text) if text and text.strip() else []
        except ValueError:
            found = False
        self.elements = [] if found is None else found
        self.edits = self.applied = 0

    def apply(self, edit) -> str:
        """Outcome of one edit: 'applied', or why it changed nothing."""
        self.edits += 1
        steps = {"append": self._append, "change": self._change, "remove": self._remove, "add_stock": self._add_stock}
        if edit.op not in steps:
            return "unknown_action"
        if not isinstance(self.elements, list):
            return "not_an_array"
        outcome = steps[edit.op](edit)
        self.applied += outcome == "applied"
        return outcome

    def _append(self, edit) -> str:
        if edit.stock is None or edit.stock < 0:
            return "bad_stock"
        self.elements.append({"size": edit.size, "color": edit.color, "stock": int(edit.stock)})
        return "applied"

    def _change(self, edit) -> str:
        if not self._has(edit.pos) or not isinstance(self.elements[int(edit.pos)], dict):
            return "no_such_variant"
        if edit.stock is not None and edit.stock < 0:
            return "bad_stock"
        element = self.elements[int(edit.pos)]
        for name in ("size", "color"):
            if getattr(edit, name):
                element[_key(element, name)] = getattr(edit, name)
        if edit.stock is not None:
            element["stock"] = int(edit.stock)
        return "applied"

    def _remove(self, edit) -> str:
        if not self._has(edit.pos):
            return "no_such_variant"
        del self.elements[int(edit.pos)]
        return "applied"

    def _add_stock(self, edit) -> str:
        if edit.stock is None:
            return "bad_stock"
        wanted = {name: getattr(edit, name).strip() for name in ("size", "color") if getattr(edit, name)}
        met = [e for e in self.elements if isinstance(e, dict) and "size" in wanted
               and all(_value(e, name) == value for name, value in wanted.items())]
        for element in met:
            element["stock"] = max(0, _stock(element) + int(edit.stock))
        return "applied" if met else "no_such_variant"

    def _has(self, pos) -> bool:
        return pos is not None and 0 <= pos < len(self.elements)


def fold_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold sorted rows (a product, then its edits) into results; the open array passes from batch to batch."""
    columns = [c.split()[0] for c in RESULT_SCHEMA.split(", ")]
    product, array = None, None

    def finished() -> list[dict]:
        if array is None or not array.applied:
            return []
        return [{"record": "product", "store": product[0], "product_id": product[1], "edits": array.edits,
                 "applied": array.applied, "variants": to_json(array.elements)}]

    for part in batches:
        out = []
        for row in part.astype(object).where(part.notna(), None).itertuples():
            if (row.store, row.product_id) != product:
                out += finished()
                product, array = (row.store, row.product_id), None
            if row.is_product:
                array = VariantArray(row.variants)
            else:
                out.append({"record": "edit", "id": row.id, "store": row.store, "product_id": row.product_id,
                            "outcome": array.apply(row) if array else "unknown_product"})
        yield pd.DataFrame(out, columns=columns).astype(object)
    yield pd.DataFrame(finished(), columns=columns).astype(object)


def edit_variants(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Results (RESULT_SCHEMA) of edits of products' variant arrays, taken in the order of (created_at, id).

    catalog: store, product_id, variants (JSON text), one row per product. edits: id,
    created_at, store, product_id, op, pos, size, color, stock, where op is

    - append: a new variant at the end; needs a stock of 0 or more
    - change: new size, colour or stock of the variant at pos; nulls and blanks keep the old value
    - remove: the variant at pos goes, and later ones move up
    - add_stock: stock is added to every variant of the size (and colour, if given), down to 0 at least

    pos counts from 0. Null, blank and JSON null variants are an empty array; other text
    that isn't an array is left for repair_variants. record is 'edit' for the outcome of
    each edit and 'product' for the new array of each product that changed.
    """
    share_package(edits.sparkSession)
    key = ["store", "product_id"]
    asked = edits.select("id", "created_at", *key, "op", "pos", "size", "color", "stock", F.lit(False).alias("is_product"))
    own = (catalog.select(*key, "variants", F.lit(True).alias("is_product"))
           .join(edits.select(*key).distinct(), key, "left_semi"))
    rows = asked.unionByName(own, allowMissingColumns=True)
    # Edits that name no product have no common state, so they are spread by their own id.
    return (rows.repartition("store", F.coalesce("product_id", "id"))
            .sortWithinPartitions(*key, F.col("is_product").desc(), "created_at", "id").drop("created_at")
            .mapInPandas(fold_edits, RESULT_SCHEMA))


def with_edited_variants(catalog: DataFrame, results: DataFrame) -> DataFrame:
    """The catalog with the new arrays of edited products."""
    new = results.filter(F.col("record") == "product").select("store", "product_id", F.struct("variants").alias("_new"))
    joined = catalog.join(new, ["store", "product_id"], "left")
    return joined.withColumn("variants", F.coalesce("_new.variants", "variants")).select(*catalog.columns)
