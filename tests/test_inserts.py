"""Insert requests agree with taking them one at a time."""

import datetime as dt

from etalage.operators.inserts import insert_checked


def test_only_accepted_rows_block_later_ones(spark):
    def at(hour):
        return None if hour is None else dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc)

    # Made-up accounts. 2 shares its email with 1, 3 its username with the refused 2, and 4 both with 3.
    people = [(1, "a@x", "a", 1), (2, "a@x", "b", 2), (3, "c@x", "b", 3), (4, "c@x", "b", 4), (5, "A@x", "e", None),
              (6, "f@x", "e", 1)]
    accounts = spark.createDataFrame([(i, e, u, at(h)) for i, e, u, h in people],
                                     "id bigint, email string, username string, created_at timestamp")
    codes = spark.createDataFrame([(1, "HIVER", at(2)), (2, "HIVER", at(1)), (3, "hiver", at(3))],
                                  "id bigint, code string, created_at timestamp")
    catalog = spark.createDataFrame([("main", 1), ("corner", 2)], "store string, product_id bigint")
    favorites = spark.createDataFrame(
        [(1, 1, 1, False, at(2)), (2, 1, 1, None, at(1)), (3, 2, 1, False, at(1)), (4, 1, 2, False, at(1)), (5, 3, 2, True, at(1))],
        "id bigint, user_id bigint, product_id bigint, is_corner_product boolean, created_at timestamp")
    found = {(r.table_name, r.row_id): r.outcome for r in insert_checked(favorites, accounts, codes, catalog).collect()}

    taken, expected = set(), {}
    for i, email, user, hour in sorted(people, key=lambda p: (p[3] is not None, p[3] or 0, p[0])):
        free = not {("e", email), ("u", user)} & taken
        expected["accounts", i] = "accepted" if free else "duplicate"
        taken |= {("e", email), ("u", user)} if free else set()
    expected |= {("discount_codes", 1): "duplicate", ("discount_codes", 2): "accepted", ("discount_codes", 3): "accepted",
                 ("favorites", 1): "duplicate", ("favorites", 2): "accepted", ("favorites", 3): "no_user",
                 ("favorites", 4): "no_product", ("favorites", 5): "accepted"}
    assert found == expected


def test_no_requests(spark):
    accounts = spark.createDataFrame([], "id bigint, email string, username string, created_at timestamp")
    codes = spark.createDataFrame([], "id bigint, code string, created_at timestamp")
    catalog = spark.createDataFrame([], "store string, product_id bigint")
    favorites = spark.createDataFrame([], "id bigint, user_id bigint, product_id bigint, is_corner_product boolean, created_at timestamp")
    assert insert_checked(favorites, accounts, codes, catalog).isEmpty()
