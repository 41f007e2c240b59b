"""The nested schemas of landed order and customer documents.

Only the fields the jobs read are declared; their declared types are what
makes a document well-formed (objects where objects are declared, numbers
where amounts are).  Undeclared fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, B = T.StringType(), T.DoubleType(), T.BooleanType()
CORRUPT = "_corrupt_record"


def _f(name, dtype):
    return T.StructField(name, dtype)


OPTION = T.StructType([
    _f("id", S), _f("externalCode", S), _f("index", D), _f("name", S), _f("quantity", D),
    _f("price", D), _f("unitPrice", D), _f("totalPrice", D),
])

ITEM = T.StructType([
    _f("id", S), _f("externalCode", S), _f("index", D), _f("name", S), _f("quantity", D),
    _f("price", D), _f("unitPrice", D), _f("optionsPrice", D), _f("totalPrice", D),
    _f("options", T.ArrayType(OPTION)),
])

PAYMENT_METHOD = T.StructType([
    _f("method", S), _f("type", S), _f("value", D), _f("currency", S), _f("prepaid", B),
    _f("cash", T.StructType([_f("changeFor", D)])),
])

ACTION = T.StructType([_f("status", S), _f("user", S), _f("createdAt", S)])

ORDER_DOCUMENT = T.StructType([
    _f("id", S), _f("displayId", S), _f("createdAt", S), _f("updatedAt", S), _f("status", S),
    _f("salesChannel", S), _f("orderType", S), _f("orderTiming", S), _f("scheduled", B), _f("isTest", B),
    _f("merchant", T.StructType([_f("id", S), _f("name", S)])),
    _f("total", T.StructType([
        _f("benefits", D), _f("deliveryFee", D), _f("orderAmount", D), _f("subTotal", D), _f("additionalFees", D),
    ])),
    _f("items", T.ArrayType(ITEM)),
    _f("customer", T.StructType([
        _f("id", S), _f("name", S), _f("email", S), _f("documentNumber", S), _f("ordersCountOnMerchant", D),
        _f("phone", T.StructType([_f("number", S)])),
    ])),
    _f("delivery", T.StructType([
        _f("deliveryAddress", T.StructType([
            _f("city", S), _f("state", S), _f("postalCode", S),
            _f("coords", T.StructType([_f("latitude", D), _f("longitude", D)])),
        ])),
    ])),
    _f("payments", T.StructType([_f("pending", D), _f("prepaid", D), _f("methods", T.ArrayType(PAYMENT_METHOD))])),
    _f("actions", T.ArrayType(ACTION)),
    _f(CORRUPT, S),
])

CUSTOMER_DOCUMENT = T.StructType([
    _f("id", S), _f("name", S), _f("taxId", S), _f("gender", S), _f("dateOfBirth", S), _f("status", S),
    _f("createdAt", S), _f("updatedAt", S),
    _f("customerPhone", T.ArrayType(T.StructType([_f("countryCode", S), _f("areaCode", S), _f("phoneNumber", S)]))),
    _f("customerEmail", T.ArrayType(T.StructType([_f("email", S)]))),
    # A segment stays JSON text, so one of another shape does not spoil the document.
    _f("segmentCustomer", T.ArrayType(T.StructType([_f("segment", S)]))),
    _f("customerStore", T.ArrayType(T.StructType([_f("storeId", S)]))),
    _f(CORRUPT, S),
])
