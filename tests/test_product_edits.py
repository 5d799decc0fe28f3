"""Variant edits, products from templates and sorted lists agree with walking their rows one at a time."""

import json
import os

import pytest
from pyspark.sql import functions as F

from etalage.functions.ranking import add_sorted_positions
from etalage.operators import catalog, templates, variant_edits
from etalage.plans import jobs
from etalage.sources.tables import ShopTables
from tests.conftest import data_root

EDITS = ("id bigint, created_at timestamp_ntz, store string, product_id bigint, op string, pos int, size string, color string, stock int")
TEMPLATES = ("id bigint, created_at timestamp, name string, brand string, price int, category_id bigint, store_type string, "
             "variants string, references array<string>, copies int")


def edited(spark, variants, steps):
    """New array and outcomes of made-up edits (op, pos, size, color, stock) of one product."""
    shelf = spark.createDataFrame([("main", 1, variants)], "store string, product_id bigint, variants string")
    edits = spark.createDataFrame([(i, None, "main", 1, *step) for i, step in enumerate(steps)], EDITS)
    rows = variant_edits.edit_variants(shelf, edits).collect()
    arrays = [json.loads(r.variants) for r in rows if r.record == "product"]
    return arrays[0] if arrays else None, [r.outcome for r in sorted(rows, key=lambda r: r.id or 0) if r.record == "edit"]


def test_edits_see_the_positions_that_earlier_ones_left(spark):
    # Made-up variants in both key languages.
    text = '[{"size":"S","color":"Noir","colorLabel":"N","stock":"2"},{"taille":"M","couleur":"écru","stock":1},{"size":"L","color":"Bleu"}]'
    array, outcomes = edited(spark, text, [
        ("remove", 0, None, None, None), ("change", 0, "XS", None, 4), ("change", 2, "XL", None, 1), ("append", None, "M", "Vert", 0),
        ("change", 2, None, "Rouge", None), ("add_stock", None, "L", None, 3), ("add_stock", None, "XS", "écru", -9),
        ("add_stock", None, "XS", "noir", 1), ("append", None, "M", "Noir", -1), ("remove", -1, None, None, None),
        ("remove", None, None, None, None), ("change", 0, None, None, -2), ("paint", 0, None, None, None)])
    assert array == [{"taille": "XS", "couleur": "écru", "stock": 0}, {"size": "L", "color": "Bleu", "stock": 3},
                     {"size": "M", "color": "Rouge", "stock": 0}]
    assert outcomes == ["applied", "applied", "no_such_variant", "applied", "applied", "applied", "applied", "no_such_variant",
                        "bad_stock", "no_such_variant", "no_such_variant", "bad_stock", "unknown_action"]


@pytest.mark.parametrize("text, array", [(None, [{"size": "M", "color": None, "stock": 1}]), ("null", [{"size": "M", "color": None, "stock": 1}]),
                                         ('{"size":"S"}', None), ('[{"size":', None)])
def test_missing_arrays_start_empty_and_broken_ones_stay(spark, text, array):
    assert edited(spark, text, [("append", None, "M", None, 1)]) == (array, ["applied" if array else "not_an_array"])


def test_removing_the_only_variant_leaves_an_empty_array(spark):
    assert edited(spark, '[{"size":"M","color":"Noir","stock":2}]', [("remove", 0, None, None, None)]) == ([], ["applied"])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_positional_edits_equal_a_plain_walk(spark, which):
    t = ShopTables(spark, os.path.join(data_root(), which))
    shelf = {(r.store, r.product_id): r.variants for r in catalog.unify_catalog(t.products).collect()}
    sizes, refused = {}, 0
    order = F.col("created_at"), F.col("id")
    for r in t.record_changes.filter("table_name = 'variants'").orderBy(*order).collect():
        key = (r.store, r.product_id)
        if key not in sizes:
            try:
                sizes[key] = len(json.loads(shelf.get(key) or "[]") or []) if key in shelf else None
                sizes[key] = None if (shelf.get(key) or "").startswith("{") else sizes[key]
            except ValueError:
                sizes[key] = None
        if sizes[key] is None:
            continue
        if r.action == "append" and r.stock is not None and r.stock >= 0:
            sizes[key] += 1
        elif r.action == "remove" and r.pos is not None and 0 <= r.pos < sizes[key]:
            sizes[key] -= 1
    found = {(r.store, r.product_id): len(json.loads(r.variants)) for r in jobs.edit_variants(spark, os.path.join(data_root(), which)).collect()}
    assert found and found == {key: sizes[key] for key in found}


def test_references_of_templates(spark):
    # Made-up templates; the first number of LUN is held by a product, the third by a listed reference.
    held = spark.createDataFrame([("main", 7, "LUN-00001-04"), ("kids", 9, " abc-1 ")], "store string, product_id bigint, store_reference string")
    rows = [(1, None, "a", "Lune", 1, 1, "adult", None, ["X-1", " ", None, "x-1", "ABC-1"], None),
            (2, None, "b", "Été", 1, 1, "adult", "[1]", ["X-1", "LUN-3-1", "X-2"], 5),
            (3, None, "c", "lune", 1, 1, "adult", None, None, 2), (4, None, "d", " L.u n", 1, 1, "adult", None, None, 1),
            (5, None, "e", "çà", 1, 1, "adult", None, None, 1), (6, None, "f", "99", 1, 1, "adult", None, None, 1),
            (7, None, "g", "Lune", 1, 1, "adult", None, None, 0), (8, None, "h", "Lune", 1, 1, "adult", None, [], None),
            (9, None, "i", None, 1, 1, "adult", None, None, None)]
    asked = spark.createDataFrame(rows, TEMPLATES)
    references = templates.expand_references(asked, held)
    found = [(r.template_id, r.store_reference, r.outcome) for r in references.orderBy("template_id", "copy_index").collect()]
    assert found == [
        (1, "X-1", "created"), (1, "", "blank"), (1, None, "blank"), (1, "x-1", "repeated"), (1, "ABC-1", "taken"),
        (2, "X-1", "repeated"), (2, "LUN-3-1", "created"), (2, "X-2", "created"),
        (3, "LUN-00002-01", "created"), (3, "LUN-00002-02", "created"), (4, "LUN-00004-01", "created"),
        (5, "PRD-00001-01", "created"), (6, "PRD-00002-01", "created")]
    brands = spark.createDataFrame([(4, "LUNE "), (3, "x")], "id bigint, name string")
    made = templates.expand_products(asked, references, held, brands).orderBy("product_id").collect()
    assert [(r.product_id, r.template_id, r.brand_id) for r in made] == [
        (8, 1, 4), (9, 2, None), (10, 2, None), (11, 3, 4), (12, 3, 4), (13, 4, None), (14, 5, None), (15, 6, None)]
    assert {r.variants for r in made if r.template_id == 1} == {"[]"}


def test_free_numbers_equal_trying_one_after_the_other(spark):
    used = {n for n in range(1, 60_000) if n % 7 in (1, 2, 4)} | {10 ** 9}
    held = spark.createDataFrame([(f"LUN-{n:05d}-{i}",) for n in used for i in (1, 2)] + [("LUN-x",), ("LUN-0-1",)], "key string")
    wanted = spark.range(1, 3000).select("id", F.timestamp_seconds(F.col("id") * 50_000).alias("created_at"), F.lit("LUN").alias("prefix"))
    free = (n for n in range(1, 60_000) if n not in used)
    found = templates.free_numbers(wanted, held).orderBy("id").collect()
    assert [r.number for r in found] == [next(free) for _ in found] and len(found) == 2999


def test_names_are_listed_in_french_order(spark):
    names = ["_a", "-a", "1", "a", "A", "à", "ab", "a b", "eau", "Écru", "écru", "été", "Été", "zut", "œuf", "oeuf", "of"]
    expected = ["_a", "-a", "1", "a", "A", "à", "a b", "ab", "eau", "écru", "Écru", "été", "Été", "oeuf", "œuf", "of", "zut"]
    brands = spark.createDataFrame(list(enumerate(names)), "id bigint, name string")
    editorial = spark.createDataFrame([(i, "archive", f"n{i}", i != 4, d) for i, d in enumerate([None, "2020-01-01", "2021-01-01", "2020-01-01", "2022-01-01"])],
                                      "id bigint, kind string, name string, is_active boolean, date string").withColumn("date", F.col("date").cast("date"))
    twins = spark.createDataFrame([(2, "b"), (1, "b")], "id bigint, name string")
    shelf = spark.createDataFrame([("sneakers", 1, "b", None, True), ("kids", 2, "b", None, True), ("kids", 1, "é", None, True), ("main", 3, "a", "kids", True)],
                                  "store string, product_id bigint, name string, store_type string, active boolean")
    lists = {}
    for r in catalog.list_records(editorial, brands, twins, shelf).orderBy("list", "position").collect():
        lists.setdefault(r.list, []).append(r)
        assert r.position == len(lists[r.list])
    assert [r.name for r in lists["brands"]] == expected
    assert [r.record_id for r in lists["archives"]] == [2, 1, 3, 0] and [r.record_id for r in lists["categories"]] == [1, 2]
    assert [(r.store, r.record_id) for r in lists["products"]] == [("kids", 2), ("sneakers", 1), ("kids", 1)]


def test_one_name_on_most_rows_is_numbered_without_gaps(spark):
    rows = spark.range(20_000).select("id", F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise("same").alias("name"),
                                      (F.col("id") % 2).alias("part")).repartition(7)
    found = add_sorted_positions(rows, [F.col("name"), F.col("id")], ["part"]).collect()
    for part in (0, 1):
        mine = sorted((r for r in found if r.part == part), key=lambda r: (r.name, r.id))
        assert [r.position for r in mine] == list(range(1, len(mine) + 1))
