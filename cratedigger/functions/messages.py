"""Feed messages: ``{"0": user_id, "1": [release ids]}`` as JSON text.

A message is valid when the value is a JSON object whose ``"0"`` is a non-empty ASCII-only string and
whose ``"1"`` is an array of integers (possibly empty). Extra fields, key order and spacing do not
matter. Parsing goes through the VARIANT type so that the JSON type of each field can be checked: a
numeric ``"0"`` or a string inside ``"1"`` must be rejected, not coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Envelope columns of a feed table, and the declared schema streams read it with.
FEED_SCHEMA = "seq BIGINT, sent_at TIMESTAMP, msg_key STRING, value STRING"

_ASCII = r"\A\p{ASCII}+\z"

# Messages as producers write them. If the list of such a message parses, the message is valid: there is no other
# field, no escape and no text around it.
_PLAIN = r'\A\{"0": ?"[ !#-\[\]-~]++", ?"1": ?\[[-0-9, ]*+\]\}\z'

# The message fields as declared types; "0" is only read once its JSON type is known to be a string.
VALUE_SCHEMA = "struct<`0`: string, `1`: array<bigint>>"


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$['{key}']", "variant")


def decode_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``user_id, collection, reason, is_valid`` (``reason`` NULL for a valid message).

    The values come from ``from_json`` with a declared schema. Ordinary messages need no other parse. For all
    others the JSON types are read from a VARIANT parse (``from_json`` would turn a number into a string). Each
    step is its own projection, so the optimizer keeps one parse of each kind per message.
    """
    v, rest = F.col("_v"), F.col("_rest")
    whole = F.col("_j.`1`").isNotNull() & ~F.exists("_j.`1`", lambda x: x.isNull())
    read = df.withColumn("_j", F.from_json(F.col(value), VALUE_SCHEMA))
    read = read.withColumn("_plain", F.coalesce(F.col(value).rlike(_PLAIN) & whole, F.lit(False)))
    read = read.withColumn("_rest", F.when(~F.col("_plain"), F.col(value)))
    # The parser ignores text after a complete value. Such text breaks at least one of two wrappings.
    in_list = F.try_parse_json(F.concat(F.lit("["), rest, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), rest, F.lit("}")))
    parsed = read.withColumns({"_v": _field(in_object, "v"), "_whole": in_list.isNotNull()})
    typed = parsed.withColumns({
        "_t": F.schema_of_variant(v),
        "_t0": F.schema_of_variant(_field(v, "0")),
        "_t1": F.schema_of_variant(_field(v, "1")),
        "_u": F.col("_j.`0`"),
        "_ids": F.col("_j.`1`"),
    })
    t0, t1, user_id, ids = F.col("_t0"), F.col("_t1"), F.col("_u"), F.col("_ids")
    reason = (F.when(F.col("_plain"), F.lit(None))
              .when(F.col(value).isNull(), F.lit("null_value"))
              .when(v.isNull() | ~F.col("_whole"), F.lit("not_json"))
              .when(~F.col("_t").startswith("OBJECT"), F.lit("not_object"))
              .when(t0.isNull(), F.lit("missing_user"))
              .when(t0 == "VOID", F.lit("null_user"))
              .when(t0 != "STRING", F.lit("user_not_string"))
              .when(user_id == "", F.lit("empty_user"))
              .when(~user_id.rlike(_ASCII), F.lit("user_not_ascii"))
              .when(t1.isNull(), F.lit("missing_list"))
              .when(t1 == "VOID", F.lit("null_list"))
              .when(~t1.isin("ARRAY<BIGINT>", "ARRAY<VOID>") | ids.isNull(), F.lit("list_not_integers"))
              .when(F.exists(ids, lambda x: x.isNull()), F.lit("list_not_integers")))
    checked = typed.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    decoded = F.struct("reason", F.when(ok, user_id).alias("user_id"), F.when(ok, ids).alias("collection"), ok.alias("is_valid"))
    # A filter on the result would be moved below the steps above and repeat them; it stays behind a generator.
    return checked.select(*df.columns, F.inline_outer(F.array(decoded)))


def encoded(user_id: Column, collection: Column) -> Column:
    """The feed encoding of a user's collection, as the producers publish it."""
    return F.to_json(F.struct(user_id.alias("0"), collection.alias("1")))
