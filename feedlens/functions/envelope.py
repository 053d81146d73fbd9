"""The envelope every record travels in, and its attribute rules.

An envelope is ``id, topic, data, attributes``: the payload as UTF-8 bytes and a
string-to-string attribute map. Users publish their name with attribute
``age``; posts their text with ``user``; direct messages their text with
``fromUser`` and ``toUser``. Attribute keys are matched exactly, so ``User``
does not stand in for ``user``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import col_of


USER, POST, MESSAGE = "user", "post", "message"
TOPICS = (POST, MESSAGE, USER)

# Attribute keys each topic must carry.
REQUIRED_ATTRIBUTES = {POST: ("user",), MESSAGE: ("fromUser", "toUser"), USER: ("age",)}

INT_TEXT = r"^-?[0-9]+\z"
UNSIGNED_TEXT = r"^[0-9]+\z"


def attribute_map(**values: Column) -> Column:
    """A string map of the given attributes, leaving out keys whose value is null."""
    pairs = []
    for key, value in values.items():
        pairs += [F.lit(key), value.cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def to_envelope(df: DataFrame, id_col: str, topic: str, payload: str, attributes: Column) -> DataFrame:
    """Wrap rows as envelopes of one topic; rows with a null payload are not wrapped."""
    return df.where(F.col(payload).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.lit(topic).alias("topic"),
        F.encode(F.col(payload), "UTF-8").alias("data"),
        attributes.alias("attributes"),
    )


def encode_users(members: DataFrame) -> DataFrame:
    """Member records as 'user' envelopes: payload the name, attribute age as a decimal string."""
    return to_envelope(members, "member_id", USER, "name", attribute_map(age=F.col("age")))


def encode_posts(posts: DataFrame) -> DataFrame:
    """Posts as 'post' envelopes: payload the text, attribute user the author."""
    return to_envelope(posts, "post_id", POST, "text", attribute_map(user=F.col("from_user")))


def encode_messages(messages: DataFrame) -> DataFrame:
    """Direct messages as 'message' envelopes: payload the text, attributes fromUser and toUser."""
    attrs = attribute_map(fromUser=F.col("from_user"), toUser=F.col("to_user"))
    return to_envelope(messages, "dm_id", MESSAGE, "text", attrs)


def parse_int(text: Column) -> Column:
    """An INT from an optional '-' and ASCII digits only; anything else, or overflow, is null."""
    return F.when(text.rlike(INT_TEXT), text.try_cast("int"))


def parse_unsigned_long(text: Column) -> Column:
    """A BIGINT from ASCII digits only; anything else, or overflow, is null."""
    return F.when(text.rlike(UNSIGNED_TEXT), text.try_cast("long"))


def author(topic: Column | str, attrs: Column | str) -> Column:
    """The author of a post ('user') or direct message ('fromUser')."""
    t = col_of(topic)
    a = col_of(attrs)
    return F.when(t == POST, a.getItem("user")).when(t == MESSAGE, a.getItem("fromUser"))


def wire_record(data: Column | str, attrs: Column | str) -> tuple[Column, Column]:
    """The outbound JSON record a broker accepts: base64 payload plus attribute object.

    Spark's base64 breaks long output into lines; the wire form has none.
    Null fields are left out of the JSON object.
    """
    b64 = F.regexp_replace(F.base64(col_of(data)), "[\\r\\n]", "")
    wire = F.to_json(F.struct(b64.alias("data"), col_of(attrs).alias("attributes")))
    return b64, wire

