"""The shop's request log: tracked events (JSON) and visitor sign-ups (form posts).

Both parsers are plain column expressions, so the same code serves a batch
over the whole log and each micro-batch of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import strip_ws

TRACK_ENDPOINT = "/api/track_event"
SIGNUP_ENDPOINT = "/recommendations"

GENDERS = ("Male", "Female", "Other")
MIN_AGE, MAX_AGE = 1, 120


def _json_object(body) -> tuple[F.Column, F.Column]:
    """(variant, is_object): the parsed body and whether it is a JSON object."""
    v = F.try_parse_json(body)
    # The parser stops after the object; inside an array, anything that follows is an error or a second item.
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    is_object = v.isNotNull() & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)) \
        & alone.isNotNull() & F.try_variant_get(alone, "$[1]", "variant").isNull()
    return v, is_object


def _field(v: F.Column, name: str, kind: str = "string") -> F.Column:
    return F.try_variant_get(v, f"$.{name}", kind)


def track_events(requests: DataFrame) -> DataFrame:
    """Tracked-event requests as interaction rows, with defaults, or rejected with a reason.

    ``event_ts`` is the payload's ISO timestamp when present and valid, else
    the arrival time; ``session_id`` is ``S`` plus the arrival time.
    """
    rows = requests.where(F.col("endpoint") == TRACK_ENDPOINT)
    v, is_object = _json_object(F.col("body"))
    parsed = rows.select(
        "request_id", "received_at", is_object.alias("_ok"),
        strip_ws(_field(v, "customer_id")).alias("_c"),
        strip_ws(_field(v, "product_id")).alias("_p"),
        strip_ws(_field(v, "event_type")).alias("_t"),
        _field(v, "category").alias("_cat"),
        _field(v, "dwell_time", "double").alias("_dwell"),
        # A time without a date would be taken as today's.
        F.when(_field(v, "timestamp").rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), F.try_to_timestamp(_field(v, "timestamp"))).alias("_ts"),
    )
    missing = (F.coalesce(F.col("_c"), F.lit("")) == "") | (F.coalesce(F.col("_p"), F.lit("")) == "") \
        | (F.coalesce(F.col("_t"), F.lit("")) == "")
    reason = F.when(~F.col("_ok"), "bad_json").when(missing, "missing_field")
    ok = reason.isNull()
    return parsed.select(
        F.col("request_id").alias("interaction_id"),
        F.when(ok, F.col("_c")).alias("customer_id"),
        F.when(ok, F.col("_p")).alias("product_id"),
        F.when(ok, F.col("_t")).alias("event_type"),
        F.when(ok, F.coalesce("_ts", "received_at")).alias("event_ts"),
        F.when(ok, F.coalesce("_dwell", F.lit(0.0))).alias("dwell_time"),
        F.when(ok, F.concat(F.lit("S"), F.date_format("received_at", "yyyyMMddHHmmss"))).alias("session_id"),
        F.when(ok, F.coalesce("_cat", F.lit("unknown"))).alias("category"),
        F.when(ok, "accepted").otherwise("rejected").alias("status"),
        reason.alias("reject_reason"),
    )


def resolve_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct customer ids named by tracked events, and whether the customer table holds them."""
    rows = requests.where(F.col("endpoint") == TRACK_ENDPOINT)
    v, is_object = _json_object(F.col("body"))
    ids = rows.select(F.when(is_object, strip_ws(_field(v, "customer_id"))).alias("customer_id")) \
        .where(F.col("customer_id").isNotNull() & (F.col("customer_id") != "")).distinct()
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    return ids.join(known, "customer_id", "left").select(
        "customer_id", F.coalesce("_known", F.lit(False)).alias("found"))


def _form_value(pairs: F.Column, key: str) -> F.Column:
    """Value of the first ``key=value`` pair with that key, URL-decoded and trimmed."""
    hit = F.filter(pairs, lambda p: p["k"] == key)
    return F.when(F.size(hit) > 0, strip_ws(hit[0]["v"]))


def register_visitors(requests: DataFrame) -> DataFrame:
    """Sign-up forms as new customer rows, or rejected with the first failing rule.

    Accepted visitors get ``V`` plus 24 hex digits of SHA-256 of the request
    id: unique per request and the same on every run.
    """
    rows = requests.where(F.col("endpoint") == SIGNUP_ENDPOINT)
    pairs = F.transform(
        F.split(F.coalesce(F.col("body"), F.lit("")), "&"),
        lambda x: F.struct(
            F.try_url_decode(F.substring_index(x, "=", 1)).alias("k"),
            F.try_url_decode(F.when(F.instr(x, "=") > 0, F.substring(x, F.instr(x, "=") + 1, 1 << 30))
                             .otherwise(F.lit(""))).alias("v"),
        ),
    )
    form = rows.select(
        "request_id", "received_at", F.col("body").isNull().alias("_null_body"),
        _form_value(pairs, "age").alias("_age"),
        _form_value(pairs, "gender").alias("gender"),
        _form_value(pairs, "location").alias("_loc"),
        _form_value(pairs, "interests").alias("_int"),
    )
    age = F.when(F.col("_age").rlike(r"^[+-]?[0-9]{1,9}$"), F.col("_age").cast("int"))
    interests = F.filter(F.transform(F.split(F.coalesce("_int", F.lit("")), ","), lambda x: strip_ws(x)),
                         lambda x: x != "")
    location = F.when(F.coalesce(F.col("_loc"), F.lit("")) != "", F.col("_loc"))
    reason = (
        F.when(F.col("_null_body") | age.isNull() | (age < MIN_AGE) | (age > MAX_AGE), "bad_age")
        .when(~F.coalesce(F.col("gender").isin(*GENDERS), F.lit(False)), "bad_gender")
        .when(location.isNull(), "no_location")
        .when(F.size(interests) == 0, "no_interests")
    )
    return form.select(
        "request_id",
        F.when(reason.isNull(), F.concat(F.lit("V"), F.substring(F.sha2("request_id", 256), 1, 24)))
        .alias("customer_id"),
        age.alias("age"),
        "gender",
        location.alias("location"),
        interests.alias("interests"),
        F.to_date("received_at").alias("registration_date"),
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reject_reason"),
    )
