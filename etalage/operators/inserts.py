"""Rows as insert requests: which ones the shop's unique and parent rules let in.

Requests are taken in (created_at, id) order, nulls first, and only accepted
rows block later ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etalage.session import checkpoint_dir


def accepted_accounts(accounts: DataFrame) -> DataFrame:
    """Ids of the accounts that get in: none may have the email or username of an accepted one.

    A refused account blocks nobody, so the answer is found in rounds. In each, an open
    account that comes first for both its email and its username is accepted, and
    those who share either with it are refused. The first open account always gets
    in, and only accounts in conflict reach a second round.
    """
    checkpoint_dir(accounts.sparkSession)
    open_rows = accounts.select("id", "email", "username", F.struct("created_at", "id").alias("place"))
    rounds = []
    while not open_rows.isEmpty():
        ranked = open_rows
        for column in ("email", "username"):
            first = open_rows.groupBy(column).agg(F.min("place").alias(f"_{column}"))
            ranked = ranked.join(first, column, "left")
        leads = [F.col(column).isNull() | (F.col("place") == F.col(f"_{column}")) for column in ("email", "username")]
        ranked = ranked.select(*open_rows.columns, (leads[0] & leads[1]).alias("_in")).checkpoint()
        taken = ranked.filter("_in")
        rounds.append(taken.select("id"))
        open_rows = ranked.filter("NOT _in").drop("_in")
        for column in ("email", "username"):
            open_rows = open_rows.join(taken.select(column), column, "left_anti")
        open_rows = open_rows.select("id", "email", "username", "place").checkpoint()
    return reduce(DataFrame.unionByName, rounds, accounts.select("id").limit(0))


def insert_checked(favorites: DataFrame, accounts: DataFrame, codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """(table_name, row_id, outcome): accepted, duplicate, no_user or no_product for each row of the three tables."""
    users = accepted_accounts(accounts)
    known = F.when(F.col("_ok"), F.lit("accepted")).otherwise(F.lit("duplicate"))
    account_rows = (accounts.select("id").join(users.withColumn("_ok", F.lit(True)), "id", "left")
                    .select(F.lit("accounts").alias("table_name"), F.col("id").alias("row_id"), known.alias("outcome")))

    place = F.struct("created_at", "id")
    first_codes = codes.groupBy("code").agg(F.min(place).alias("_first"))
    code_rows = (codes.join(first_codes, "code")
                 .select(F.lit("discount_codes").alias("table_name"), F.col("id").alias("row_id"),
                         F.when(place == F.col("_first"), F.lit("accepted")).otherwise(F.lit("duplicate")).alias("outcome")))

    store = F.when(F.col("is_corner_product"), F.lit("corner")).otherwise(F.lit("main"))
    checked = (favorites.select("id", "user_id", store.alias("store"), "product_id", "created_at")
               .join(users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user")), "user_id", "left")
               .join(catalog.select("store", "product_id", F.lit(True).alias("_product")), ["store", "product_id"], "left"))
    key = ["user_id", "store", "product_id"]
    first = checked.filter("_user AND _product").groupBy(*key).agg(F.min(place).alias("_first"))
    outcome = (F.when(F.col("_user").isNull(), F.lit("no_user")).when(F.col("_product").isNull(), F.lit("no_product"))
               .when(place == F.col("_first"), F.lit("accepted")).otherwise(F.lit("duplicate")))
    favorite_rows = (checked.join(first, key, "left")
                     .select(F.lit("favorites").alias("table_name"), F.col("id").alias("row_id"), outcome.alias("outcome")))
    return account_rows.unionByName(code_rows).unionByName(favorite_rows)
