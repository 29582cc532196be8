"""Items bought by the same customers.

Only items that enough customers bought can be in a reported pair, so the
others go before pairs are formed.  What is left is a fixed share of customers
for each item, which keeps the number of pairs near the square of a small
item list however many customers there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marquee.plans.physical import cut_lineage, fixed_partitions


def items_bought_together(purchases: DataFrame, customers_per_hundred: int = 1) -> DataFrame:
    """``item_id, other_item_id, n_customers, confidence, lift`` for pairs that enough customers bought.

    Refunds (negative amounts) are not purchases; a null amount is one.  Each
    pair appears in both directions.  ``confidence`` is the share of the item's
    buyers who also bought the other; ``lift`` compares that with chance.
    """
    bought = purchases.where(F.col("amount").isNull() | (F.col("amount") >= 0))
    buyers = cut_lineage(bought.select("customer_id", "item_id").distinct())
    total = buyers.select("customer_id").distinct().count()
    enough = F.lit(100) * F.col("n") >= F.lit(total * customers_per_hundred)
    items = cut_lineage(buyers.groupBy("item_id").agg(F.count("*").alias("n")).where(enough))

    baskets = fixed_partitions(buyers.join(items, "item_id", "left_semi"), "customer_id")
    a, b = baskets.alias("a"), baskets.alias("b")
    same_customer = (F.col("a.customer_id") == F.col("b.customer_id")) & (F.col("a.item_id") < F.col("b.item_id"))
    pairs = (a.join(b, same_customer).groupBy(F.col("a.item_id").alias("i"), F.col("b.item_id").alias("j"))
             .agg(F.count("*").alias("n")).where(enough).withColumnRenamed("n", "n_customers"))
    sides = F.array(F.struct(F.col("i").alias("item_id"), F.col("j").alias("other_item_id")),
                    F.struct(F.col("j").alias("item_id"), F.col("i").alias("other_item_id")))
    counted = (pairs.select(F.explode(sides).alias("side"), "n_customers").select("side.*", "n_customers")
               .join(items.withColumnRenamed("n", "n_item"), "item_id")
               .join(items.select(F.col("item_id").alias("other_item_id"), F.col("n").alias("n_other")), "other_item_id"))
    return counted.select(
        "item_id", "other_item_id", "n_customers", (F.col("n_customers") / F.col("n_item")).alias("confidence"),
        (F.col("n_customers") * F.lit(float(total)) / (F.col("n_item") * F.col("n_other"))).alias("lift"))
