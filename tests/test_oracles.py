"""Each report compared with its SQL statement over the sf0.01 tables."""

import pytest
from sellerflow.plans import  reporting, stores


def test_active_listings(spark, sf_dir):
    rows = {name: {r["id"]: r for r in spark.read.parquet(f"{sf_dir}/{name}.parquet").collect()} for name in ("listings", "products", "stores")}
    expected = set()
    for listing in rows["listings"].values():
        product, store = rows["products"].get(listing["product_id"]), rows["stores"].get(listing["store_id"])
        if product and store and product["is_active"] and listing["status"] == "active":
            expected.add((listing["id"], product["sku"], product["title"], store["store_name"], store["platform"], listing["price"],
                          listing["quantity"], listing["status"], listing["last_sync"]))
    found = [tuple(r) for r in reporting.active_listings(spark, sf_dir).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected
