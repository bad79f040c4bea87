"""Parsers for the payloads carried by the topic feeds.

Each parser adds typed columns and a status column naming the first check a record fails,
so jobs can keep good rows and route the others to a reject output in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import with_columns_once
from rivulet.functions.text import has_visible, is_int32_digits, is_int64_text, jvm_split

# The JSON parser ignores what follows the first value. A message is therefore parsed as the first
# element of an array that ends in this marker: more text would displace or hide the marker.
_END = "~end~"


def parse_behaviour(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Parse ``ts<TAB>user<TAB>item`` payloads.

    Adds ``status`` ('no_value', 'too_few_fields', 'bad_ts', 'bad_item' or 'ok') and, for 'ok'
    rows only, ``ts_ms`` (epoch milliseconds as written; a value in seconds is not detected),
    ``user_id`` (as written) and ``item``. Fields beyond the third are ignored.
    """
    v = F.col(value)
    staged = with_columns_once(df, {"_fields": jvm_split(v, "\t")})
    f = F.col("_fields")
    ts, user, item = F.get(f, 0), F.get(f, 1), F.get(f, 2)
    status = (F.when(v.isNull() | (v == ""), "no_value")
              .when(F.size(f) < 3, "too_few_fields")
              .when(~is_int64_text(ts), "bad_ts")
              .when(~is_int64_text(item), "bad_item")
              .otherwise("ok"))
    staged = with_columns_once(staged, {"status": status})
    ok = F.col("status") == "ok"
    return (staged
            .withColumn("ts_ms", F.when(ok, ts.try_cast("bigint")))
            .withColumn("user_id", F.when(ok, user))
            .withColumn("item", F.when(ok, item.try_cast("bigint")))
            .drop("_fields"))


def behaviour_events(df: DataFrame) -> DataFrame:
    """Only the records that parse as behaviour events."""
    return parse_behaviour(df).filter(F.col("status") == "ok")


def parse_contact(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Parse ``name<TAB>payload<TAB>tag`` payloads.

    Adds ``name``, ``payload``, ``tag`` and ``kind`` ('address' for tag '0', 'phone' for tag '1',
    null for other tags) plus ``status`` ('too_few_fields' or 'ok'). Nothing is trimmed.
    """
    staged = with_columns_once(df, {"_fields": jvm_split(F.col(value), "\t")})
    f = F.col("_fields")
    ok = F.coalesce(F.size(f) >= 3, F.lit(False))
    return (staged
            .withColumn("status", F.when(ok, "ok").otherwise("too_few_fields"))
            .withColumn("name", F.when(ok, F.get(f, 0)))
            .withColumn("payload", F.when(ok, F.get(f, 1)))
            .withColumn("tag", F.when(ok, F.get(f, 2)))
            .withColumn("kind", F.when(F.col("tag") == "0", "address").when(F.col("tag") == "1", "phone"))
            .drop("_fields"))


def validate_reviews(df: DataFrame, value: str = "msg_value") -> DataFrame:
    """Validate raw review messages ``{"gameId": "<digits>", "review": "<text>"}``.

    Adds ``status``, the first failing check: 'bad_json' (null or not valid JSON), 'not_object',
    'bad_fields' (gameId or review missing or not a JSON string), 'bad_game_id' (not ASCII
    digits within 32-bit range), 'blank_review' (nothing above U+0020), else 'ok'; ``game_id``
    and ``review`` (set for 'ok' rows); ``is_message`` (an object whose gameId and review are
    both strings, whatever their contents) and ``raw_review`` (the review of such messages).
    The message is parsed once per row into a variant that the checks share.
    """
    raw = F.col(value)
    staged = with_columns_once(df, {"_all": F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_END}"]')))})
    staged = with_columns_once(staged, {
        "_v": F.try_variant_get("_all", "$[0]", "variant"),
        "_whole": (F.try_variant_get("_all", "$[1]", "string") == _END)
        & F.try_variant_get("_all", "$[2]", "variant").isNull()})
    v = F.col("_v")
    staged = with_columns_once(staged, {
        "_kind": F.schema_of_variant(v),
        "_gid_kind": F.schema_of_variant(F.try_variant_get(v, "$.gameId", "variant")),
        "_rev_kind": F.schema_of_variant(F.try_variant_get(v, "$.review", "variant")),
        "_gid": F.try_variant_get(v, "$.gameId", "string"),
        "_rev": F.try_variant_get(v, "$.review", "string")})
    kind = F.col("_kind")
    is_obj = kind.startswith("OBJECT")
    well_formed = F.coalesce(F.col("_whole"), F.lit(False))
    strings = F.coalesce((F.col("_gid_kind") == "STRING") & (F.col("_rev_kind") == "STRING"), F.lit(False))
    status = (F.when(~well_formed, "bad_json")
              .when(~is_obj, "not_object")
              .when(~strings, "bad_fields")
              .when(~is_int32_digits(F.col("_gid")), "bad_game_id")
              .when(~has_visible(F.col("_rev")), "blank_review")
              .otherwise("ok"))
    staged = with_columns_once(staged, {
        "status": status, "is_message": F.coalesce(well_formed & is_obj & strings, F.lit(False))})
    ok = F.col("status") == "ok"
    return (staged.withColumn("game_id", F.when(ok, F.col("_gid").try_cast("int")))
            .withColumn("review", F.when(ok, F.col("_rev")))
            .withColumn("raw_review", F.when(F.col("is_message"), F.col("_rev")))
            .drop("_all", "_whole", "_v", "_kind", "_gid_kind", "_rev_kind", "_gid", "_rev"))


def accepted_reviews(df: DataFrame) -> DataFrame:
    """Only the review messages that pass validation."""
    return validate_reviews(df).filter(F.col("status") == "ok")
