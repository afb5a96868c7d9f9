"""A small hand-made landing dataset with answers worked out by hand.

All ids, dates and amounts are made up for the tests.
"""

from tests.conftest import ms

AS_OF = "2021-03-15"
STAMP = ms("2021-03-02")


def item(code, price, qty, **extra):
    out = {"finalPrice": price, "quantityPurchased": qty, **extra}
    if code is not None:
        out["brandCode"] = code
    if price is None:
        out.pop("finalPrice")
    if qty is None:
        out.pop("quantityPurchased")
    return out


def receipt(rid, user, status, purchased, total, count, items):
    doc = {"_id": {"$oid": rid}, "userId": user, "rewardsReceiptStatus": status,
           "createDate": {"$date": STAMP}, "dateScanned": {"$date": STAMP},
           "modifyDate": {"$date": STAMP}}
    if purchased:
        doc["purchaseDate"] = {"$date": ms(purchased)}
    if total is not None:
        doc["totalSpent"] = total
    if count is not None:
        doc["purchasedItemCount"] = count
    if items is not None:
        doc["rewardsReceiptItemList"] = items
    return doc


RECEIPTS = [
    receipt("r1", "u1", "FINISHED", "2021-03-02", "15.00", 2, [item("A", "10.00", 1), item("A", "5.00", 2)]),
    receipt("r2", "u2", "FINISHED", "2021-03-10", "30.00", 3, [item("B", "20.00", 2), item(None, "4.00", 1)]),
    receipt("r3", "u3", "REJECTED", "2021-02-15", "3.00", 2, [item("A", "1.00", 1), item(None, "2.00", 1)]),
    receipt("r4", "u9", "REJECTED", "2021-02-14", "7.00", 1, [item("B", None, None)]),
    receipt("r5", "u1", "FINISHED", "2021-03-05", "9.00", 0, None),
    receipt("r6", "u2", "SUBMITTED", "2021-03-06", None, None, []),
    receipt("r7", "u1", "FINISHED", "2021-04-01", "0.01", 1, [item("C", "0.01", 1, deleted=True)]),
    receipt("r8", "u2", "SUBMITTED", "2021-03-12", "8.00", 2, [item("B", "6.00", 1), item("D", "2.00", 1)]),
]


def user(uid, created):
    return {"_id": {"$oid": uid}, "state": "WI", "createdDate": {"$date": ms(created)},
            "role": "consumer", "active": True, "signUpSource": "Email"}


USERS = [user("u1", "2020-01-10"), user("u1", "2020-01-10"), user("u2", "2021-01-20"),
         user("u3", "2020-09-15")]

BRANDS = [
    {"_id": {"$oid": "b1"}, "barcode": "000000000001", "brandCode": "A", "name": "Alpha",
     "category": "Snacks", "cpg": {"$id": {"$oid": "c1"}, "$ref": "cpgs"}},
    {"_id": {"$oid": "b2"}, "barcode": "000000000002", "brandCode": "B", "name": "Beta",
     "category": "Drinks", "cpg": {"$id": {"$oid": "c1"}, "$ref": "cpgs"}},
    {"_id": {"$oid": "b3"}, "barcode": "000000000003", "name": "Gamma",
     "category": "Dairy", "cpg": {"$id": {"$oid": "c2"}, "$ref": "cogs"}},
]


def feeds():
    return {
        "receipts": [("landing/receipts/a.json", "2021-03-03T00:00:00", r) for r in RECEIPTS],
        "users": [("landing/users/a.json", "2021-03-01T00:00:00", u) for u in USERS],
        "brands": [("landing/brands/a.json", "2021-03-01T00:00:00", b) for b in BRANDS],
    }
