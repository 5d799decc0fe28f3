"""Tables that jobs write, and small cases that earlier rows or settings once changed."""

from etalage.operators import catalog, variants


def test_only_listed_stores_resolve_a_product(spark):
    held = spark.createDataFrame([("kids", 1), ("corner", 1), ("kids", 2)], "store string, product_id bigint")
    refs = spark.createDataFrame([(None, 1), (None, 2), ("kids", 2)], "hint string, product_id bigint")
    found = {(r.hint, r.product_id): r.store for r in catalog.resolve_products(refs, held, ("main", "corner")).collect()}
    assert found == {(None, 1): "corner", (None, 2): None, ("kids", 2): "kids"}


def test_written_variants_keep_labels_and_missing_stock(spark):
    own = '[{"size":"M","color":"Noir","colorLabel":"N","stock":2}]'
    shelf = spark.createDataFrame([("main", 1, own), ("kids", 2, "[]"), ("kids", 3, "cut off")],
                                  "store string, product_id bigint, variants string")
    rows = spark.createDataFrame([(9, "kids", 2, "34", "Bleu", None, True)],
                                 "id bigint, store string, product_id bigint, taille string, couleur string, stock int, active boolean")
    nested = variants.nest_variants(shelf, rows)
    written = {r.product_id: r.variants for r in variants.with_nested_variants(shelf, nested, rows).collect()}
    assert written == {1: own, 2: '[{"size":"34","color":"Bleu","stock":null}]', 3: "[]"}
